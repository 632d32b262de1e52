"""Batch-named snapshots with commit markers, for exactly-once results from
``foreachBatch`` (which itself is at-least-once).

Every attempt at a batch writes its tables under fresh paths named by the batch id;
the marker ``_commits/batch=<id>`` is written last and names those paths. A batch
whose marker exists is skipped when delivered again, and readers only follow
markers, so a half-written attempt is never seen. A marker is a single file that appears
at once. Where a writer died before that, the next attempt simply adds its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import path_exists


def marker_path(store: str, batch_id: int) -> str:
    return f"{store}/_commits/batch={batch_id:012d}"


def markers(spark: SparkSession, store: str) -> DataFrame:
    """``batch_id, name, path`` of every committed table, one row per batch and name."""
    schema = "batch_id bigint, name string, path string"
    if not path_exists(spark, f"{store}/_commits"):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{store}/_commits")
    return stored.groupBy("batch_id", "name").agg(F.max("path").alias("path"))


def is_committed(spark: SparkSession, store: str, batch_id: int) -> bool:
    return not markers(spark, store).where(F.col("batch_id") == batch_id).isEmpty()


def attempt_path(store: str, table: str, batch_id: int) -> str:
    return f"{store}/{table}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, store: str, batch_id: int, paths: dict[str, str]) -> None:
    rows = [(batch_id, name, path) for name, path in sorted(paths.items())]
    (spark.createDataFrame(rows, "batch_id bigint, name string, path string")
     .coalesce(1).write.mode("append").parquet(marker_path(store, batch_id)))


def latest_paths(spark: SparkSession, store: str) -> dict[str, str] | None:
    """Paths named by the newest commit marker, or None before the first commit."""
    newest = latest_batch(spark, store)
    if newest is None:
        return None
    return {r["name"]: r["path"] for r in
            markers(spark, store).where(F.col("batch_id") == newest).collect()}


def read_latest(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    paths = latest_paths(spark, store)
    if not paths or name not in paths:
        return None
    return spark.read.parquet(paths[name])


def all_markers(spark: SparkSession, store: str) -> list[tuple[str, str]]:
    """``(name, path)`` of every table written by every committed batch."""
    return sorted((r["name"], r["path"]) for r in markers(spark, store).collect())


def latest_batch(spark: SparkSession, store: str) -> int | None:
    value = markers(spark, store).agg(F.max("batch_id")).first()[0]
    return None if value is None else int(value)
