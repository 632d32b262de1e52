"""Searching vectors shard by shard: every shard has its own index, results are merged.

Rows are dealt to shards by a hash of their id, so equal vectors spread out and a shard
stays near its intended size. One task builds one shard's index from flat arrays, which is
stored in the shared folder. Query rows travel in blocks, one per shard of origin, to every
shard; a shard with very many blocks is copied to several tasks.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.session import new_run_dir

BLOCKS_PER_TASK = 64
Arrays = dict[str, np.ndarray]


def pack(arrays: Arrays) -> bytes:
    """Flat arrays as one binary value."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(data: bytes) -> Arrays:
    with np.load(io.BytesIO(data)) as stored:
        return dict(stored)


def finite(vector: Column) -> Column:
    """True for a non-empty vector whose components are all finite numbers."""
    limit = F.lit(float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))


@dataclass
class Shards:
    """``rows`` has ``shard, index, queries``; shards that got no vector have no row."""

    rows: DataFrame
    count: int


def build(vectors: DataFrame, is_query: Column, index: Callable[[np.ndarray, np.ndarray], Arrays],
          job: str, shard_rows: int) -> Shards:
    """Store one row per shard: its ``index`` and its own ``queries`` (``ids``, ``vectors``).

    ``vectors`` has ``id`` and ``vector`` alone. ``index`` gets a shard's ids in rising order
    with their vectors as a matrix.
    """
    stored = vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    n_shards = max(1, -(-vectors.count() // shard_rows))

    def build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        ids, matrix = rows["id"].to_numpy("i8"), np.stack(rows["vector"])
        asked = rows["is_query"].to_numpy(bool)
        return pd.DataFrame({"shard": [key[0]], "index": [pack(index(ids, matrix))],
                             "queries": [pack({"ids": ids[asked], "vectors": matrix[asked]})]})

    folder = new_run_dir(vectors.sparkSession, job)
    (stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int"))
     .repartition(2 * n_shards, "shard").groupBy("shard")
     .applyInPandas(build_shard, "shard int, index binary, queries binary")
     .write.parquet(folder))
    return Shards(vectors.sparkSession.read.parquet(folder), n_shards)


def search(shards: Shards, blocks: DataFrame, find: Callable[[Arrays, Arrays], Arrays],
           score_type: str) -> DataFrame:
    """Let blocks of queries search shards: ``query_id, vec_id, score`` rows.

    ``blocks`` has ``origin`` (the block's own shard), ``shard`` (the one to search) and
    ``queries``. ``find`` takes an index and a block and returns those three columns.
    """
    copies = -(-shards.count // BLOCKS_PER_TASK)
    parts = 2 * shards.count * copies

    def find_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for index, queries in zip(batch["index"], batch["queries"]):
                queries = unpack(queries)
                if len(queries["ids"]):
                    yield pd.DataFrame(find(unpack(index), queries))

    targets = shards.rows.select(
        "shard", "index", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    return (blocks.withColumn("copy", F.col("origin") % copies).repartition(parts, "shard", "copy")
            .join(targets.repartition(parts, "shard", "copy"), ["shard", "copy"])
            .select("index", "queries")
            .mapInPandas(find_all, f"query_id long, vec_id long, score {score_type}"))


def every_shard(shards: Shards) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(shards.count - 1)))


def best(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of every query, ties to the smaller id, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
