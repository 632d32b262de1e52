"""Rating jobs over a folder of tables (``rating``, ``pred``, ``saved_list``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import evaluation as ev
from shelfwise.operators import ratings as rt
from shelfwise.sources.tables import read_table


def _valid(spark, root):
    return rt.valid_ratings(read_table(spark, root, "rating"))


def _labelled(spark, root):
    return rt.split_rows(read_table(spark, root, "rating"))


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return rt.rating_summary(_valid(spark, root))


def approx_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return rt.approx_rating_summary(_valid(spark, root))


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    return rt.split_sizes(_labelled(spark, root))


def distinct_ids(spark: SparkSession, root: str, column: str = "book_id") -> DataFrame:
    return rt.distinct_ids(read_table(spark, root, "rating"), column)


def item_universe(spark: SparkSession, root: str) -> DataFrame:
    train, test = rt.train_test(_labelled(spark, root))
    return rt.item_universe(train, test)


def user_seen_items(spark: SparkSession, root: str) -> DataFrame:
    train, test = rt.train_test(_labelled(spark, root))
    return rt.user_seen_items(train, test, read_table(spark, root, "saved_list"))


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    return ev.mean_baseline(_labelled(spark, root))


def pred_rmse(spark: SparkSession, root: str) -> DataFrame:
    preds = ev.one_prediction_per_pair(read_table(spark, root, "pred"))
    test = _labelled(spark, root).where(F.col("split") == rt.TEST)
    return ev.rmse(ev.join_predictions(test, preds))


def baseline_improvement(spark: SparkSession, root: str) -> DataFrame:
    preds = ev.one_prediction_per_pair(read_table(spark, root, "pred"))
    return ev.baseline_improvement(_labelled(spark, root), preds)


def join_predictions(spark: SparkSession, root: str) -> DataFrame:
    labels = _valid(spark, root).select(F.col("id").alias("rating_id"), "user_id", "book_id",
                                        F.col("rating").cast("double").alias("rating"))
    preds = ev.one_prediction_per_pair(read_table(spark, root, "pred"))
    return ev.join_predictions(labels, preds).select("rating_id", "user_id", "book_id",
                                                     "rating", "prediction")


def book_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return rt.book_rating_stats(_valid(spark, root))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs
# above return; the tests compare each job with its statement.
VALID_RATINGS_SQL = ("SELECT * FROM rating WHERE user_id IS NOT NULL AND book_id IS NOT NULL "
                     "AND rating BETWEEN 1 AND 5")
SPLIT_RATINGS_SQL = f"""
SELECT id AS rating_id, user_id, book_id, CAST(rating AS DOUBLE) AS rating,
       CASE WHEN substr(md5(concat('2:', user_id, ':', book_id)), 1, 4) >= 'cccd'
            THEN 'test' ELSE 'train' END AS split
FROM ({VALID_RATINGS_SQL})
"""
PREDICTION_PER_PAIR_SQL = """
SELECT user_id, book_id, arg_min(rating, id) AS prediction FROM pred
WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id, book_id
"""
RATING_SUMMARY_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT book_id) AS n_books
FROM ({VALID_RATINGS_SQL})
"""
SPLIT_SIZES_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL})
SELECT 'train' AS split, count(*) FILTER (WHERE split = 'train') AS n FROM s
UNION ALL
SELECT 'test' AS split, count(*) FILTER (WHERE split = 'test') AS n FROM s
"""
DISTINCT_IDS_SQL = "SELECT DISTINCT book_id FROM rating WHERE book_id IS NOT NULL"
ITEM_UNIVERSE_SQL = f"SELECT DISTINCT book_id FROM ({SPLIT_RATINGS_SQL})"
USER_SEEN_ITEMS_SQL = f"""
SELECT DISTINCT user_id, book_id FROM ({SPLIT_RATINGS_SQL})
WHERE user_id IN (SELECT user_id FROM saved_list WHERE user_id IS NOT NULL)
"""
MEAN_BASELINE_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL}),
m AS (SELECT avg(rating) FILTER (WHERE split = 'train') AS mean_rating,
             count(*) FILTER (WHERE split = 'train') AS n_train,
             count(*) FILTER (WHERE split = 'test') AS n_test FROM s)
SELECT m.mean_rating,
       (SELECT sqrt(avg((s.rating - m.mean_rating) * (s.rating - m.mean_rating)))
        FROM s WHERE s.split = 'test') AS baseline_rmse,
       m.n_train, m.n_test
FROM m
"""
PRED_RMSE_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL}), p AS ({PREDICTION_PER_PAIR_SQL})
SELECT sqrt(avg((s.rating - p.prediction) * (s.rating - p.prediction))) AS rmse,
       count(*) AS n
FROM s JOIN p USING (user_id, book_id) WHERE s.split = 'test'
"""
BASELINE_IMPROVEMENT_SQL = f"""
WITH b AS ({MEAN_BASELINE_SQL}), r AS ({PRED_RMSE_SQL})
SELECT b.baseline_rmse, r.rmse,
       CASE WHEN b.baseline_rmse <> 0
            THEN CAST(round(CAST(CAST((b.baseline_rmse - r.rmse) / b.baseline_rmse * 100
                                      AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) END
           AS improvement_pct,
       b.n_test AS n_baseline, r.n AS n_model
FROM b, r
"""
JOIN_PREDICTIONS_SQL = f"""
SELECT v.id AS rating_id, v.user_id, v.book_id, CAST(v.rating AS DOUBLE) AS rating,
       p.prediction
FROM ({VALID_RATINGS_SQL}) v JOIN ({PREDICTION_PER_PAIR_SQL}) p USING (user_id, book_id)
"""
BOOK_RATING_STATS_SQL = f"""
SELECT book_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, CAST(min(rating) AS INTEGER) AS min_rating,
       CAST(max(rating) AS INTEGER) AS max_rating
FROM ({VALID_RATINGS_SQL}) GROUP BY book_id
"""
