"""The per-host fetch rollup kept current on Structured Streaming.

Each micro-batch removes attempts already seen (an anti-join against the committed
attempt ids), reduces its rows to one partial aggregate per host and merges it into
the committed per-host state. Every part of the rollup merges exactly: counts add,
and the latest attempt, the latest failure and the latest success are maxima of
``(ts, attempt_id, ...)`` structs. So a late row still counts and can still change a
host's latest status, whatever its lateness. Attempt ids are kept for the whole
stream by default; ``id_retention`` keeps only those within that event-time span of
the newest attempt (at least the three-day lateness bound of the log). The state is
small: one row per host plus the id table. Each batch commits its outputs under
batch-named paths with a marker written last, so a restart or a replayed batch
gives the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.proxies import outcome_flag
from shelfwise.streaming import commits

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("host", T.StringType()), T.StructField("port", T.IntegerType()),
    T.StructField("book_id", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("detail", T.StringType()),
])


def partial_rollup(attempts: DataFrame) -> DataFrame:
    """One mergeable row per host: counts and the latest attempt, failure and success."""
    failed = F.col("outcome") != "ok"
    return attempts.groupBy("host").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(failed).alias("err_total"),
        F.max(F.struct("ts", "attempt_id", "outcome")).alias("latest"),
        F.max(F.when(failed, F.struct("ts", "attempt_id", "detail"))).alias("latest_failure"),
        F.max(F.when(~failed, F.col("ts"))).alias("time"))


def merge_rollups(parts: DataFrame) -> DataFrame:
    return parts.groupBy("host").agg(
        F.sum("total").alias("total"), F.sum("err_total").alias("err_total"),
        F.max("latest").alias("latest"), F.max("latest_failure").alias("latest_failure"),
        F.max("time").alias("time"))


def finish(state: DataFrame) -> DataFrame:
    """The rollup columns from the merged state."""
    return state.select("host", F.col("total").cast("bigint").alias("total"),
                        F.col("err_total").cast("bigint").alias("err_total"),
                        outcome_flag(F.col("latest.outcome")).alias("flag"),
                        F.col("latest_failure.detail").alias("error_info"), "time")


def _seen_ids(spark: SparkSession, store: str, id_retention: dt.timedelta | None):
    paths = [p for name, p in commits.all_markers(spark, store) if name == "ids"]
    if not paths:
        return None
    ids = spark.read.parquet(*paths)
    if id_retention is not None:
        newest = ids.agg(F.max("ts")).first()[0]
        if newest is not None:
            ids = ids.where(F.col("ts") >= F.lit(newest - id_retention))
    return ids.select("attempt_id")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                id_retention: dt.timedelta | None = None) -> None:
    if commits.is_committed(spark, store, batch_id):
        return
    paths = {t: commits.attempt_path(store, t, batch_id) for t in ("ids", "state")}
    fresh = batch.dropDuplicates(["attempt_id"])
    seen = _seen_ids(spark, store, id_retention)
    if seen is not None:
        fresh = fresh.join(seen, "attempt_id", "left_anti")
    fresh.select("attempt_id", "ts", "host", "outcome", "detail").write.parquet(paths["ids"])
    fresh = spark.read.parquet(paths["ids"])
    state = partial_rollup(fresh)
    previous = commits.read_latest(spark, store, "state")
    if previous is not None:
        state = merge_rollups(previous.unionByName(state))
    state.write.parquet(paths["state"])
    commits.commit(spark, store, batch_id, paths)


def start(spark: SparkSession, log_dir: str, store: str, checkpoint: str,
          max_files_per_trigger: int = 1, available_now: bool = True,
          id_retention: dt.timedelta | None = None):
    stream = (spark.readStream.schema(FETCH_LOG_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(log_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: apply_batch(spark, df, bid, store, id_retention))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_rollup(spark: SparkSession, store: str) -> DataFrame | None:
    state = commits.read_latest(spark, store, "state")
    return None if state is None else finish(state)


def run_to_end(spark: SparkSession, log_dir: str, store: str, checkpoint: str,
               max_files_per_trigger: int = 1,
               id_retention: dt.timedelta | None = None) -> DataFrame | None:
    query = start(spark, log_dir, store, checkpoint, max_files_per_trigger, True, id_retention)
    query.awaitTermination()
    return current_rollup(spark, store)
