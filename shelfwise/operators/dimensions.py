"""Dimension tables: stable dense ids for new names, id backfill, insert-if-absent.

New ids are ``max(existing id) + 1, + 2, ...`` in ascending code-point order of the
new names. Numbering runs without a global single-task window: the names are range
partitioned and sorted, each partition numbers its own rows, and the partition
sizes (one row per partition) give the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir, shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_number(df: DataFrame, order_col: str, id_col: str, start: int) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... in ascending order of a unique column.

    The range-partitioned, sorted rows are stored once in the shared folder together with
    their row numbers. Partition sizes and ids both come from that copy: partitioning the
    input a second time could draw other bounds and so repeat or skip ids.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "dense-numbers")
    (df.repartitionByRange(n_parts, F.col(order_col))
     .sortWithinPartitions(order_col)
     .withColumn("_mono", F.monotonically_increasing_id()).write.parquet(path))
    ordered = spark.read.parquet(path)
    with_part = ordered.withColumn("_part", F.shiftright("_mono", _LOCAL_BITS))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is a tiny single-partition window.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_mono") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (with_part.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(id_col, (F.lit(start) + F.col("_offset") + local).cast("bigint"))
            .drop("_mono", "_part", "_offset"))


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id of a dimension (0 for an empty one); a single scalar reaches the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def extend_with_new_names(existing: DataFrame, candidates: DataFrame, *, id_col: str,
                          name_col: str) -> DataFrame:
    """Existing rows unchanged plus one row per candidate name not yet present.

    ``candidates`` holds one row per distinct name with the other columns of
    ``existing`` except the id; names are matched exactly, so case, blanks and
    Unicode all count.
    """
    shared_dir(existing.sparkSession)
    new = (candidates.join(existing.select(name_col).where(F.col(name_col).isNotNull())
                           .distinct(), name_col, "left_anti")
           .checkpoint(eager=True))
    if new.isEmpty():
        return existing
    numbered = dense_number(new, name_col, id_col, max_id(existing, id_col) + 1)
    return existing.unionByName(numbered.select(*existing.columns))


def build_user_dim(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Give every new non-null rater name a stable integer id; existing ids never change."""
    names = (ratings.select("user_name").where(F.col("user_name").isNotNull()).distinct())
    return extend_with_new_names(users.select("user_id", "user_name"), names,
                                 id_col="user_id", name_col="user_name")


def backfill_user_ids(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Set each rating's user id from the user table by exact name match.

    When several users share the name the largest id wins; unmatched rows and rows
    without a name keep their old id. The user side is reduced to one row per name
    before the join, so repeated names never multiply ratings. Rows without a name
    bypass the join, so they never pile up on the one task that null keys hash to.
    """
    by_name = (users.where(F.col("user_name").isNotNull())
               .groupBy("user_name").agg(F.max("user_id").alias("_new_user_id")))
    cols = ratings.columns
    named = ratings.where(F.col("user_name").isNotNull()).join(by_name, "user_name", "left")
    updated = named.select(*[F.coalesce(F.col("_new_user_id"), F.col("user_id")).alias(c)
                             if c == "user_id" else F.col(c) for c in cols])
    return updated.unionByName(ratings.where(F.col("user_name").isNull()).select(*cols))


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str,
                     order_cols: list[str]) -> DataFrame:
    """Add incoming rows whose key is unseen; existing rows win, then the first incoming.

    The first incoming row per key is chosen with ``min_by`` over the order columns,
    an aggregate with a map-side partial step, so a key repeated many times is
    reduced before the shuffle.
    """
    value_cols = [c for c in incoming.columns if c != key]
    order = F.struct(*[F.col(c) for c in order_cols])
    first = (incoming.groupBy(key)
             .agg(F.min_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_v"))
             .select(key, "_v.*"))
    new = first.join(target.select(key), key, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)
