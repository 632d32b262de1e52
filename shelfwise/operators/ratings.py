"""Rating preparation: validity, the reproducible train/test split and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
# Key-hash split: a pair is held out when the first four hex digits of
# md5('<seed>:<user_id>:<book_id>') are at least this value (about 20% of pairs).
TEST_THRESHOLD = "cccd"
DEFAULT_SEED = 2


def valid_ratings(rating: DataFrame) -> DataFrame:
    """Rows usable for training: ids and rating present, rating 1 to 5."""
    return rating.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
                        & F.col("rating").isNotNull() & F.col("rating").between(1, 5))


def split_hash(seed: int = DEFAULT_SEED, user_col: str = "user_id", book_col: str = "book_id"):
    """The first four hex digits of a pair's hash, which decide on its part."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(user_col).cast("string"), F.lit(":"),
                                      F.col(book_col).cast("string"))), 1, 4)


def split_label(seed: int = DEFAULT_SEED, user_col: str = "user_id",
                book_col: str = "book_id"):
    """'train' or 'test' from a hash of the pair, so every copy of a pair agrees and the
    result never depends on partitioning or order."""
    return F.when(split_hash(seed, user_col, book_col) >= F.lit(TEST_THRESHOLD), F.lit(TEST)) \
        .otherwise(F.lit(TRAIN))


def split_ratings(ratings: DataFrame, seed: int = DEFAULT_SEED, method: str = "hash",
                  weights=(0.8, 0.2)) -> DataFrame:
    """Label each rating 'train' or 'test'.

    ``method='hash'`` (default) is reproducible under any partitioning. ``'random'``
    uses ``randomSplit`` with the given weights and seed, which only repeats on the
    same partitioning.
    """
    if method == "hash":
        return ratings.withColumn("split", split_label(seed))
    if method == "random":
        train, test = ratings.randomSplit(list(weights), seed=seed)
        return (train.withColumn("split", F.lit(TRAIN))
                .unionByName(test.withColumn("split", F.lit(TEST))))
    raise ValueError(f"unknown split method {method!r}")


def split_rows(rating: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid ratings with ``rating_id``, the rating as a double and the split label."""
    return (split_ratings(valid_ratings(rating), seed)
            .select(F.col("id").alias("rating_id"), "user_id", "book_id",
                    F.col("rating").cast("double").alias("rating"), "split"))


def train_test(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (labelled.where(F.col("split") == TRAIN).drop("split"),
            labelled.where(F.col("split") == TEST).drop("split"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Row count and exact distinct users and books, in one aggregation."""
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("book_id").alias("n_books"))


def approx_rating_summary(ratings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact row count with HyperLogLog++ distinct estimates.

    The sketch hashes values, so the estimate does not depend on order or
    partitioning, and each task sends one small sketch instead of its distinct ids.
    """
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.approx_count_distinct("user_id", rsd).alias("n_users_approx"),
                       F.approx_count_distinct("book_id", rsd).alias("n_books_approx"))


def split_sizes(labelled: DataFrame) -> DataFrame:
    """Exactly one row for each side of the split, 0 when a side is empty."""
    counts = labelled.agg(F.count_if(F.col("split") == TRAIN).alias(TRAIN),
                          F.count_if(F.col("split") == TEST).alias(TEST))
    return counts.select(F.inline(F.array(
        F.struct(F.lit(TRAIN).alias("split"), F.col(TRAIN).cast("bigint").alias("n")),
        F.struct(F.lit(TEST).alias("split"), F.col(TEST).cast("bigint").alias("n")))))


def distinct_ids(rating: DataFrame, column: str = "book_id") -> DataFrame:
    """Distinct non-null values of ``column`` over all rating rows."""
    return rating.select(column).where(F.col(column).isNotNull()).distinct()


def item_universe(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct books of the bag union of both sides."""
    return train.select("book_id").unionByName(test.select("book_id")).distinct()


def user_seen_items(train: DataFrame, test: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user, book) pairs of the chosen users over both sides."""
    chosen = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    both = train.select("user_id", "book_id").unionByName(test.select("user_id", "book_id"))
    return both.join(chosen, "user_id", "left_semi").distinct()


def book_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per-book counts, distinct raters, mean, minimum and maximum rating.

    The distinct count is planned as a (book, user) de-duplication first, so the
    hot book reaches its final task as one row per distinct rater, not per rating.
    """
    return ratings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.min("rating").cast("int").alias("min_rating"),
        F.max("rating").cast("int").alias("max_rating"))


def most_rated(ratings: DataFrame, column: str) -> DataFrame:
    """The id with the most rows, ties by the smallest id (one row)."""
    counts = ratings.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(column)).limit(1).select(column)
