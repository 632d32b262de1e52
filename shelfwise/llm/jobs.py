"""The operators applied to the stored tables, with the settings used in production.

Each job takes a session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (ball_tree, hnsw, packing, quality_cnn, site_lines, site_templates, surrogates,
                           token_files, trie_bpe, weighted_minhash)
from shelfwise.sources.tables import read_table

#: The secret of the surrogates comes from this environment variable where it is set.
SURROGATE_KEY = "SURROGATE_KEY"


def surrogate_key() -> str:
    return os.environ.get(SURROGATE_KEY, "shelfwise")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without its site's template."""
    pages = site_templates.extract(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences that mix sources and keep copies apart."""
    docs = read_table(spark, root, "documents")
    # Known by their text, copies are found among repeated ids and rows without an id too.
    texts = docs.select(F.xxhash64("text").alias("content"), "text")
    groups = weighted_minhash.near_duplicates(texts, id_column="content").distinct()
    counted = token_files.count_tokens(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", "n_tokens", F.xxhash64("text").alias("content"))
    return packing.pack(counted.join(groups.withColumnRenamed("group_id", "cluster"), "content").drop("content"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack texts without near copies by their token counts.

    Texts that differ at most in case are one cluster.
    """
    counted = token_files.count_tokens(docs.select("doc_id", "source", "text"))
    return packing.pack(counted.select("doc_id", "source", "n_tokens",
                                       F.xxhash64(F.lower("text")).alias("cluster")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings by cosine of every fiftieth one, by graph search."""
    return hnsw.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the lines that many sites share."""
    docs = site_lines.remove_shared_lines(read_table(spark, root, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """The documents with personal data replaced by surrogates."""
    docs = surrogates.replace_entities(read_table(spark, root, "documents"), surrogate_key())
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = trie_bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"))
    decoded = trie_bpe.decode(encoded.select("doc_id", "ids"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and sum them up."""
    stored = token_files.write_and_read(read_table(spark, root, "documents"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    return weighted_minhash.near_duplicates(read_table(spark, root, "documents"))


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    return ball_tree.top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, from a network fitted on labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality_cnn.score(docs, quality_cnn.train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", F.coalesce(quality_cnn.held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
