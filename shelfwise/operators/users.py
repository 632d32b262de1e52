"""Merging users that were inserted more than once, and finding users alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.topk import top_k


def kept_ids(reader: DataFrame) -> DataFrame:
    """Each reader row's ``user_id``, ``kept_id`` and ``user_name``.

    Rows with exactly the same name are one user, who keeps the smallest id. A row without a
    name is a user of its own.
    """
    names = reader.where("user_name is not null").groupBy("user_name").agg(F.min("user_id").alias("kept_id"))
    return (reader.where("user_name is not null").join(names, "user_name").select("user_id", "kept_id", "user_name")
            .unionByName(reader.where("user_name is null").select("user_id", F.col("user_id").alias("kept_id"), "user_name")))


def merged_users(ids: DataFrame) -> DataFrame:
    """One row for each user of ``kept_ids``, with the number of rows merged."""
    return ids.groupBy("kept_id").agg(F.first("user_name").alias("user_name"), F.count(F.lit(1)).alias("n_ids")).select(
        F.col("kept_id").alias("user_id"), "user_name", "n_ids")


def with_kept_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """``table`` with the kept id of each row's user, if there is one.

    Where the table has a ``user_name``, a name that a user has decides, whatever the row's id.
    """
    by_id = ids.select("user_id", F.col("kept_id").alias("_by_id"))
    # Rows without an id have nothing to look up; they would all meet in one task.
    found = table.where("user_id is not null").join(by_id, "user_id", "left").unionByName(
        table.where("user_id is null"), allowMissingColumns=True)
    if "user_name" in table.columns:
        by_name = ids.where("user_name is not null").groupBy("user_name").agg(F.first("kept_id").alias("_by_name"))
        found = found.where("user_name is not null").join(by_name, "user_name", "left").unionByName(
            found.where("user_name is null"), allowMissingColumns=True)
    else:
        found = found.withColumn("_by_name", F.lit(None))
    kept = F.coalesce("_by_name", "_by_id", "user_id").cast(table.schema["user_id"].dataType)
    return found.select(*[kept.alias(c) if c == "user_id" else c for c in table.columns])


def add_row_counts(users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Users with the number of their rows in each table, in a column of the given name."""
    for name, table in tables.items():
        counts = table.where("user_id is not null").groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
        users = users.join(counts, "user_id", "left").fillna(0, [name])
    return users


def similar_users(users: DataFrame, k: int = 50, decimals: int = 6) -> DataFrame:
    """The k users nearest each user by cosine of their vectors, the user included.

    ``users`` holds ``id, features``. Many users share a vector, so the search compares
    distinct vectors, each under its smallest id. Only the k smallest ids of a vector can be
    in any list, since ties go to the smaller id. Zero and null vectors take no part. Returns
    ``query_id, rank, user_id, similarity``.
    """
    first = Window.partitionBy("features").orderBy("id")
    members = (users.where("features is not null").withColumn("_place", F.row_number().over(first))
               .where(F.col("_place") <= k).groupBy("features").agg(F.min("id").alias("vector_id"),
                                                                     F.collect_list("id").alias("members")))
    members = members.checkpoint()
    vectors = members.select(F.col("vector_id").alias("id"), "features")
    near = top_k(vectors, vectors, k, cosine=True, decimals=decimals, query_col="vector_id", cand_col="near_id")
    best_first = Window.partitionBy("vector_id").orderBy(F.desc("similarity"), "user_id")
    lists = (near.join(members.select(F.col("vector_id").alias("near_id"), "members"), "near_id")
             .select("vector_id", "similarity", F.explode("members").alias("user_id"))
             .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
             .groupBy("vector_id").agg(F.array_sort(F.collect_list(F.struct("rank", "user_id", "similarity"))).alias("near")))
    lists = members.select("vector_id", "features").join(lists, "vector_id").drop("vector_id")
    return users.join(lists, "features").select(F.col("id").alias("query_id"), F.inline("near"))
