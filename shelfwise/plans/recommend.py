"""Recommendation jobs: fit factor models, evaluate them and publish rankings.

Fits run on Spark ML ALS with fixed seeds. Evaluation scores held-out rows with
``ALSModel.transform`` (unknown users and books dropped) and aggregates on the
cluster; only scalar metrics reach the driver, where they become one-row tables.
"""

from __future__ import annotations

import itertools
import math
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import evaluation as ev
from shelfwise.operators import factorization as fz
from shelfwise.operators import ratings as rt
from shelfwise.operators import topk
from shelfwise.operators.factorization import PRESETS, Preset
from shelfwise.session import new_run_dir
from shelfwise.sources import rating_lines as rl
from shelfwise.sources import sinks
from shelfwise.sources.tables import read_table, write_snapshot


@dataclass
class FitReport:
    """A fitted model with its metrics table and its main output."""
    model: ALSModel
    metrics: DataFrame
    output: DataFrame


def _metrics(spark: SparkSession, values: dict) -> DataFrame:
    schema = ", ".join(f"{k} {'bigint' if isinstance(v, int) else 'double'}"
                       for k, v in values.items())
    return spark.createDataFrame([tuple(values.values())], schema)


def holdout_rmse(model: ALSModel, test: DataFrame) -> tuple[float | None, int]:
    """RMSE over test rows the model can score, and how many those are."""
    row = ev.rmse(fz.model_predictions(model, test)).first()
    return row["rmse"], int(row["n"])


def training_mse(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """Mean squared error of a fitted model on its own training ratings."""
    return ev.mse(fz.model_predictions(model, ratings))


def _valid_ratings(spark, root):
    return rt.valid_ratings(read_table(spark, root, "rating")).select(
        "user_id", "book_id", F.col("rating").cast("double").alias("rating"))


def _flat(recs: DataFrame) -> DataFrame:
    return recs.select(F.col("user_id").cast("int").alias("user_id"), "rank",
                       F.col("book_id").cast("bigint").alias("book_id"),
                       F.col("rating").cast("float").alias("rating"))


def als_explicit(spark: SparkSession, root: str) -> DataFrame:
    """Both factor tables of an explicit fit of the stored ratings (wide preset)."""
    return fz.factor_table(fz.fit(_valid_ratings(spark, root), "explicit_wide"))


def als_implicit(spark: SparkSession, root: str) -> DataFrame:
    """Both factor tables of an implicit fit of the stored ratings (publish preset)."""
    return fz.factor_table(fz.fit(_valid_ratings(spark, root), "publish"))


def top_books_with_covers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Fit the publish model on all valid ratings; every user's n books with covers."""
    model = fz.fit(_valid_ratings(spark, root), "publish")
    recs = fz.recommend_for_all_users(model, n)
    book = read_table(spark, root, "book").select("book_id", "title", "image")
    return (recs.select(F.col("user_id").cast("bigint").alias("user_id"), "rank",
                        F.col("book_id").cast("bigint").alias("book_id"),
                        F.col("rating").cast("float").alias("rating"))
            .join(book, "book_id", "left")
            .select("user_id", "rank", "book_id", "rating", "title", "image"))


def train_and_publish_report(spark: SparkSession, root: str, n: int = 10,
                             mode: str = rl.REJECT, out_dir: str | None = None,
                             save_mode: str = "append") -> FitReport:
    """Nightly job: hold out 20%, fit, report error, refit on all, publish top n.

    The published lists are appended to the recommendation table under ``out_dir``, in a
    partition named by the run, and only this run's lists are returned. Input lines that
    were set aside are stored beside them with their reason.
    """
    lines = read_table(spark, root, "rating_line")
    valid = rl.read_ratings_csv(lines, mode).select("user_id", "book_id", "rating")
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    labelled = rt.split_ratings(valid)
    train, test = rt.train_test(labelled)
    preset = PRESETS["publish"]
    model = fz.fit(train, preset)
    err, n_scored = holdout_rmse(model, test)
    n_test = test.count()
    final = fz.fit(valid, preset)
    recs = _flat(fz.recommend_for_all_users(final, n))
    out_dir = out_dir or new_run_dir(spark, "train_and_publish")
    run_id = uuid.uuid4().hex
    stored = lambda df, name: df.withColumn("run_id", F.lit(run_id)).write.mode(save_mode).partitionBy(
        "run_id").parquet(f"{out_dir}/{name}")
    stored(recs, "als_rating")
    stored(rl.rating_line_rejects(lines), "rejects")
    metrics = _metrics(spark, {"rmse": err, "n_scored": n_scored, "n_test": n_test})
    metrics.write.mode(save_mode).parquet(f"{out_dir}/metrics")
    valid.unpersist()
    published = spark.read.parquet(f"{out_dir}/als_rating").where(F.col("run_id") == run_id).drop("run_id")
    return FitReport(final, metrics, published)


def train_and_publish(spark: SparkSession, root: str) -> DataFrame:
    return train_and_publish_report(spark, root).output


def _train_test_files(spark, root):
    lines = read_table(spark, root, "rating_line")
    train, test = rl.split_files(rl.read_ratings_lenient(lines))
    cols = ["user_id", "book_id", "rating"]
    return (train.select(*cols).persist(StorageLevel.MEMORY_AND_DISK),
            test.select(*cols).persist(StorageLevel.MEMORY_AND_DISK))


def similarity_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Data sizes, hold-out error of the similarity model and its gain over the mean."""
    train, test = _train_test_files(spark, root)
    both = train.unionByName(test)
    sizes = rt.rating_summary(both).first()
    model = fz.fit(train, "similarity")
    err, n_scored = holdout_rmse(model, test)
    labelled = (train.withColumn("split", F.lit(rt.TRAIN))
                .unionByName(test.withColumn("split", F.lit(rt.TEST))))
    base = ev.mean_baseline(labelled).first()
    baseline = base["baseline_rmse"]
    gain = None
    if baseline is not None and err is not None and baseline != 0:
        gain = spark.range(1).select(ev.improvement_pct(F.lit(baseline), F.lit(err))).first()[0]
    row = {"n_ratings": int(sizes["n_ratings"]), "n_users": int(sizes["n_users"]),
           "n_books": int(sizes["n_books"]), "n_train": int(base["n_train"]),
           "n_test": int(base["n_test"]), "n_scored": n_scored}
    schema = ("n_ratings bigint, n_users bigint, n_books bigint, n_train bigint, "
              "n_test bigint, n_scored bigint, rmse double, baseline_rmse double, "
              "improvement_pct double")
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame([tuple(row.values()) + (err, baseline, gain)], schema)


def fit_similar_books(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k books closest by cosine to the most-rated train book, itself included."""
    train, test = _train_test_files(spark, root)
    test.unpersist()
    model = fz.fit(train, "similarity")
    query = rt.most_rated(train, "book_id")
    return topk.similar_items(fz.item_factors(model), query, k)


def _dat_split(spark, root):
    lines = read_table(spark, root, "rating_line")
    valid = rl.read_ratings_dat(lines, rl.REJECT).select("user_id", "book_id", "rating")
    return rt.train_test(rt.split_ratings(valid))


def explicit_model_publish_report(spark: SparkSession, root: str, n: int = 10,
                                  out_dir: str | None = None) -> FitReport:
    """Fit the wide explicit model on 80%, report error, write every user's top n.

    Each run writes to a folder of its own below ``out_dir``, so a run can be repeated.
    """
    train, test = _dat_split(spark, root)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    model = fz.fit(train, "explicit_wide")
    err, n_scored = holdout_rmse(model, test)
    out_dir = f"{out_dir}/run-{uuid.uuid4().hex}" if out_dir else new_run_dir(spark, "explicit_model_publish")
    recs = write_snapshot(_flat(fz.recommend_for_all_users(model, n)), f"{out_dir}/lists")
    sinks.write_recs_csv(recs, f"{out_dir}/csv")
    nested = fz.nest_recs(recs.select(F.col("user_id").cast("bigint").alias("user_id"), "rank",
                                      "book_id", F.col("rating").cast("double").alias("rating")))
    sinks.write_recs_nested(nested, f"{out_dir}/nested-parquet", "parquet")
    sinks.write_recs_nested(nested, f"{out_dir}/nested-json", "json")
    metrics = _metrics(spark, {"rmse": err, "n_scored": n_scored})
    metrics.write.parquet(f"{out_dir}/metrics")
    train.unpersist()
    return FitReport(model, metrics, recs)


def explicit_model_publish(spark: SparkSession, root: str) -> DataFrame:
    return explicit_model_publish_report(spark, root).output


def explicit_model_basic_report(spark: SparkSession, root: str, n: int = 10,
                                out_dir: str | None = None) -> FitReport:
    """Fit the basic explicit model; every book's n most likely users (and users' books)."""
    train, test = _dat_split(spark, root)
    model = fz.fit(train, "explicit_basic")
    err, n_scored = holdout_rmse(model, test)
    out_dir = out_dir or new_run_dir(spark, "explicit_model_basic")
    _flat(fz.recommend_for_all_users(model, n)).write.parquet(f"{out_dir}/user_recs")
    _metrics(spark, {"rmse": err, "n_scored": n_scored}).write.parquet(f"{out_dir}/metrics")
    items = fz.recommend_for_all_items(model, n).select(
        F.col("book_id").cast("bigint").alias("book_id"), "rank",
        F.col("user_id").cast("int").alias("user_id"),
        F.col("rating").cast("float").alias("rating"))
    return FitReport(model, _metrics(spark, {"rmse": err, "n_scored": n_scored}), items)


def explicit_model_basic(spark: SparkSession, root: str) -> DataFrame:
    return explicit_model_basic_report(spark, root).output


def explicit_model_export(spark: SparkSession, root: str, out_dir: str | None = None,
                          chosen_users: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Fit the full explicit model on every lenient CSV line and export its vectors."""
    lines = read_table(spark, root, "rating_line")
    valid = rl.read_ratings_lenient(lines).select("user_id", "book_id", "rating")
    model = fz.fit(valid, "explicit_full")
    out_dir = out_dir or new_run_dir(spark, "explicit_model_export")
    rt.rating_summary(valid).write.parquet(f"{out_dir}/summary")
    sinks.export_factors(fz.user_factors(model), fz.item_factors(model), f"{out_dir}/factors")
    chosen = chosen_users if chosen_users is not None else (
        read_table(spark, root, "saved_list").select("user_id")
        .where(F.col("user_id").isNotNull()))
    _flat(fz.recommend_for_users(model, chosen, n)).write.parquet(f"{out_dir}/chosen_recs")
    return sinks.read_factor_export(spark, f"{out_dir}/factors")


GRID_RANKS = (6, 8)
GRID_ITERS = (5, 15)
GRID_REGS = (0.02, 1.0)
GRID_ALPHA = 1.5
#: Pairs whose hash starts with at least this, and below the test rows, are for validation.
VALIDATION_THRESHOLD = "999a"


def grid_search_report(spark: SparkSession, root: str) -> tuple[DataFrame, ALSModel]:
    """One implicit fit per grid point; the lowest validation RMSE wins.

    Ties go to the first point in (rank, iterations, regularization) order and a
    NaN or null error never wins. Each fit is a distributed job on the cached split.
    """
    labelled = rt.split_rows(read_table(spark, root, "rating"))
    train, valid = rt.train_test(labelled)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    trials, best, best_model = [], None, None
    for rank in GRID_RANKS:
        for iters in GRID_ITERS:
            for reg in GRID_REGS:
                preset = Preset("grid", implicit=True, rank=rank, max_iter=iters, reg=reg,
                                alpha=GRID_ALPHA)
                model = fz.fit(train, preset)
                err, n_scored = holdout_rmse(model, valid)
                trials.append((rank, iters, float(reg), err, n_scored))
                if err is not None and err == err and (best is None or err < best):
                    best, best_model = err, model
    rows = [t + (t[3] is not None and t[3] == best and
                 all(not (p[3] == best) for p in trials[:i]),)
            for i, t in enumerate(trials)]
    df = spark.createDataFrame(rows, "rank int, max_iter int, reg double, rmse double, "
                                     "n_scored bigint, best boolean")
    train.unpersist()
    valid.unpersist()
    return df, best_model


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    return grid_search_report(spark, root)[0]


@dataclass
class TuningReport:
    """The one-row report of a tuning run, the error of every trial, and where the best model lies."""
    report: DataFrame
    trials: DataFrame
    model_path: str


def tune_and_test(ratings: DataFrame, ranks: list[int], max_iters: list[int], regs: list[float], out_dir: str,
                  alpha: float = GRID_ALPHA) -> TuningReport:
    """Fit an implicit model for every combination, keep the best, and test it on untouched rows.

    ``ratings`` holds ``user_id, book_id, rating``. A hash of the pair deals 60% of them to
    training, 20% to validation and 20% to the test. The lowest validation RMSE wins, ties go to
    the first in ascending (rank, iterations, regularization) order. Trials, report and the best
    model are written under ``out_dir``. Without validation rows to score, no model wins: its
    settings and errors are null and ``model_path`` names no model.
    """
    spark = ratings.sparkSession
    rest, test = rt.train_test(rt.split_ratings(ratings))
    parts = rest.withColumn("_validate", rt.split_hash() >= VALIDATION_THRESHOLD).persist(StorageLevel.MEMORY_AND_DISK)
    train, validation = (parts.where(condition).drop("_validate") for condition in ("not _validate", "_validate"))
    trials, best, best_model = [], None, None
    for rank, max_iter, reg in itertools.product(sorted(ranks), sorted(max_iters), sorted(regs)):
        model = fz.fit(train, Preset("tuning", implicit=True, rank=rank, max_iter=max_iter, reg=reg, alpha=alpha))
        error, _ = holdout_rmse(model, validation)
        trials.append((rank, max_iter, float(reg), error))
        if error is not None and not math.isnan(error) and (best is None or error < best[3]):
            best, best_model = trials[-1], model
    settings = "rank int, max_iter int, reg double, validation_rmse double"
    stored_trials = write_snapshot(spark.createDataFrame(trials, settings), f"{out_dir}/trials")
    test_error, n_scored = (None, 0)
    if best_model is not None:
        best_model.write().save(f"{out_dir}/model")
        test_error, n_scored = holdout_rmse(best_model, test)
    base = ev.mean_baseline(train.withColumn("split", F.lit(rt.TRAIN)).unionByName(
        test.withColumn("split", F.lit(rt.TEST)))).first()
    row = spark.createDataFrame(
        [(*(best or (None,) * 4), int(base["n_train"]), validation.count(), int(base["n_test"]), n_scored, test_error,
          base["baseline_rmse"])],
        f"{settings}, n_train bigint, n_validation bigint, n_test bigint, n_scored bigint, test_rmse double, baseline_rmse double")
    gain = F.when(F.col("baseline_rmse") != 0, ev.improvement_pct(F.col("baseline_rmse"), F.col("test_rmse")))
    report = write_snapshot(row.withColumn("improvement_pct", gain), f"{out_dir}/report")
    parts.unpersist()
    return TuningReport(report, stored_trials, f"{out_dir}/model")


def tune_and_test_model(spark: SparkSession, root: str) -> DataFrame:
    """Tune the implicit model on the stored ratings and report its test error."""
    return tune_and_test(_valid_ratings(spark, root), GRID_RANKS, GRID_ITERS, GRID_REGS,
                         new_run_dir(spark, "tune_and_test_model")).report
