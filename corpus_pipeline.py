"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the
columns of the documents table; the last returns each document's place in the sequences.
``run`` stores the result of each stage in the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jobs, quality_cnn, site_lines, surrogates, weighted_minhash
from shelfwise.session import new_run_dir
from shelfwise.sources.tables import read_table, write_snapshot


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_cnn.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_length(site_lines.remove_shared_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return weighted_minhash.keep_one(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_length(surrogates.replace_entities(docs, jobs.surrogate_key()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jobs.pack_texts(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last stage's result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_snapshot(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
