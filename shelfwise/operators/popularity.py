"""Books by number of readers, and the first ones that a user has not read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.dimensions import dense_number


def by_readers(ratings: DataFrame) -> DataFrame:
    """Rated books with their ``place`` from 1, most distinct users first, ties by ``book_id``."""
    counts = ratings.select("user_id", "book_id").distinct().groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.select(F.struct((-F.col("n")).alias("minus_n"), "book_id").alias("order"))
    return dense_number(ordered, "order", "place", 1).select("order.book_id", "place")


def first_unread(users: DataFrame, read: DataFrame, ranking: DataFrame, n: int) -> DataFrame:
    """The first n books of ``ranking`` that each user has not read.

    ``read`` holds ``user_id, book_id``. A user who has read m ranked books finds n unread ones
    among the first n + m places, so no user meets the whole ranking. Returns ``user_id, rank,
    book_id``, fewer than n rows only where fewer books are left.
    """
    places = (read.select("user_id", "book_id").distinct().join(ranking, "book_id")
              .groupBy("user_id").agg(F.collect_list("place").alias("taken")))
    taken = F.coalesce("taken", F.array().cast("array<bigint>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1).cast("bigint"), F.size(taken) + F.lit(n).cast("bigint")), taken), 1, n)
    return (users.select("user_id").distinct().join(places, "user_id", "left")
            .select("user_id", F.posexplode(free).alias("rank", "place")).join(ranking, "place")
            .select("user_id", (F.col("rank") + 1).alias("rank"), "book_id"))


def full_pages(users: DataFrame, pred: DataFrame, ratings: DataFrame, ranking: DataFrame, n: int = 10) -> DataFrame:
    """n unread books for every user: their best predictions, then the most-read books.

    ``ratings`` names the books a user has read. Predictions without a book or a number do not
    count, and of a repeated pair the highest does. Ties go to the smaller ``book_id``. Returns
    ``user_id, rank, book_id, source`` with ``source`` 'pred' or 'popular'.
    """
    read = ratings.select("user_id", "book_id").distinct()
    best_first = Window.partitionBy("user_id").orderBy(F.desc("rating"), "book_id")
    predicted = (pred.where("book_id is not null and rating is not null and not isnan(rating)")
                 .groupBy("user_id", "book_id").agg(F.max("rating").alias("rating"))
                 .join(users.select("user_id"), "user_id", "left_semi").join(read, ["user_id", "book_id"], "left_anti")
                 .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
                 .select("user_id", "rank", "book_id", F.lit("pred").alias("source")))
    filled = first_unread(users, read.unionByName(predicted.select("user_id", "book_id")), ranking, n)
    rest = filled.select("user_id", (F.col("rank") + n).alias("rank"), "book_id", F.lit("popular").alias("source"))
    in_order = Window.partitionBy("user_id").orderBy("rank")
    return (predicted.unionByName(rest).withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= n))


def ranking_quality(lists: dict[str, DataFrame], relevant: DataFrame, n: int = 10) -> DataFrame:
    """Precision, recall and NDCG of top-n lists, averaged over the users of ``relevant``.

    ``relevant`` holds each user's relevant books once (``user_id, book_id``), and a list
    ``user_id, rank, book_id``. One row: ``n_users`` and three columns for each list, named
    after it. Users without a list count with 0; without users all measures are null.
    """
    users = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))

    def gain(rank):
        return 1 / F.log2(rank + 1.0)

    measures = []
    for name, books in lists.items():
        hits = books.join(relevant, ["user_id", "book_id"]).groupBy("user_id").agg(
            F.count(F.lit(1)).alias(f"{name}_hits"), F.sum(gain(F.col("rank"))).alias(f"{name}_gain"))
        users = users.join(hits, "user_id", "left").fillna(0)
        best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(n), F.col("n_relevant")).cast("int")), F.lit(0.0),
                           lambda total, rank: total + gain(rank))
        measures += [F.avg(F.col(f"{name}_hits") / n).alias(f"{name}_precision"),
                     F.avg(F.col(f"{name}_hits") / F.col("n_relevant")).alias(f"{name}_recall"),
                     F.avg(F.col(f"{name}_gain") / best).alias(f"{name}_ndcg")]
    return users.agg(F.count(F.lit(1)).alias("n_users"), *measures)
