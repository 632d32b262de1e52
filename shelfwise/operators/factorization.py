"""Matrix factorization with Spark ML ALS, and operators that use factor tables.

A model is handled as two factor DataFrames, ``(id, features)`` for users and for
books. Operators that only use a model (scoring, lookup, ranking) take factor
tables, so they work the same on fitted and on given factors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import dot
from shelfwise.operators import topk
from shelfwise.session import shared_dir

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# About this many ratings per factor block; fewer blocks cut per-iteration overhead on
# small inputs, more blocks spread large ones over the cluster.
#: Factor blocks per side. Every block is seeded by itself, so another number gives another
#: model; large clusters should set a larger one and keep it.
BLOCKS = 10


@dataclass(frozen=True)
class Preset:
    """One set of ALS settings."""
    name: str
    implicit: bool
    rank: int
    max_iter: int
    reg: float
    alpha: float = 1.0
    seed: int = 2


# The settings the recommendation jobs have always used.
PRESETS = {
    "publish": Preset("publish", implicit=True, rank=6, max_iter=5, reg=0.02, alpha=1.0),
    "similarity": Preset("similarity", implicit=True, rank=8, max_iter=15, reg=1.0, alpha=1.5),
    "explicit_wide": Preset("explicit_wide", implicit=False, rank=20, max_iter=5, reg=0.1),
    "explicit_basic": Preset("explicit_basic", implicit=False, rank=10, max_iter=5, reg=0.01),
    "explicit_full": Preset("explicit_full", implicit=False, rank=10, max_iter=10, reg=0.2),
}


def validated_for_als(ratings: DataFrame, user_col: str = "user_id", item_col: str = "book_id",
                      rating_col: str = "rating") -> DataFrame:
    """Ids cast to 32-bit ints and ratings to float, failing the job on a bad row.

    The check sits in a ``where`` so that it runs even when the action only counts.
    An id outside 32 bits or a null rating raises a clear error instead of being
    dropped or wrapped around.
    """
    u, i, r = F.col(user_col), F.col(item_col), F.col(rating_col)
    ok = (u.isNotNull() & i.isNotNull() & r.isNotNull()
          & u.between(INT_MIN, INT_MAX) & i.between(INT_MIN, INT_MAX))
    message = F.format_string("invalid rating for factorization: user=%s book=%s rating=%s",
                              u, i, r)
    guarded = ratings.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    return guarded.select(u.cast("int").alias(user_col), i.cast("int").alias(item_col),
                          r.cast("float").alias(rating_col))


def make_als(preset: Preset, user_col: str = "user_id", item_col: str = "book_id",
             rating_col: str = "rating", blocks: int = BLOCKS) -> ALS:
    return ALS(rank=preset.rank, maxIter=preset.max_iter, regParam=preset.reg,
               implicitPrefs=preset.implicit, alpha=preset.alpha, seed=preset.seed,
               userCol=user_col, itemCol=item_col, ratingCol=rating_col,
               numUserBlocks=blocks, numItemBlocks=blocks, nonnegative=False,
               checkpointInterval=5, coldStartStrategy="drop")


def fit(ratings: DataFrame, preset: Preset | str, blocks: int = BLOCKS,
        user_col: str = "user_id", item_col: str = "book_id",
        rating_col: str = "rating") -> ALSModel:
    """Validate and fit.

    The model depends on the ratings, the preset and ``blocks``, not on the cluster.
    Iterations are checkpointed to the shared folder, so a lost executor does not
    replay the whole lineage.
    """
    if isinstance(preset, str):
        preset = PRESETS[preset]
    spark = ratings.sparkSession
    shared_dir(spark)
    data = validated_for_als(ratings, user_col, item_col, rating_col)
    return make_als(preset, user_col, item_col, rating_col, blocks).fit(data)


def factor_table(model: ALSModel, item_side: str = "item") -> DataFrame:
    """Both factor tables as ``side, id, features``."""
    users = model.userFactors.select(F.lit("user").alias("side"),
                                     F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit(item_side).alias("side"),
                                     F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def user_factors(model: ALSModel) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def item_factors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def score_pairs(users: DataFrame, items: DataFrame, pairs: DataFrame,
                user_col: str = "user_id", item_col: str = "book_id",
                decimals: int | None = None) -> DataFrame:
    """Pairs with ``prediction`` = dot product of their factors, unclipped.

    Pairs whose user or book has no factors are dropped (two inner joins), the same
    as ``ALSModel.transform`` with ``coldStartStrategy='drop'``.
    """
    u = users.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    i = items.select(F.col("id").alias(item_col), F.col("features").alias("_if"))
    scored = pairs.join(u, user_col).join(i, item_col)
    pred = dot(F.col("_uf"), F.col("_if"))
    if decimals is not None:
        pred = F.round(pred, decimals)
    return scored.withColumn("prediction", pred).drop("_uf", "_if")


def model_predictions(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``ALSModel.transform`` on pairs with 32-bit ids, dropping unknown users and books."""
    data = pairs.withColumn("user_id", F.col("user_id").cast("int")) \
        .withColumn("book_id", F.col("book_id").cast("int"))
    return model.transform(data)


def lookup_factors(factors: DataFrame, ids: DataFrame, id_col: str = "user_id") -> DataFrame:
    """The vectors of the chosen ids as ``(id, pos, value)`` rows, pos from 1."""
    chosen = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return (factors.join(chosen, "id", "left_semi")
            .select("id", F.posexplode("features").alias("pos", "value"))
            .select("id", (F.col("pos") + 1).cast("int").alias("pos"),
                    F.col("value").cast("double").alias("value")))


def _best_of_model(queries: DataFrame, candidates: DataFrame, n: int, query_col: str, cand_col: str) -> DataFrame:
    """The n best candidates of each query, in the types of ALS. Twelve places keep close scores apart."""
    best = topk.top_k(queries, candidates, n, decimals=12, query_col=query_col, cand_col=cand_col, score_col="rating")
    return best.select(F.col(query_col).cast("int").alias(query_col), "rank", F.col(cand_col).cast("int").alias(cand_col),
                       F.col("rating").cast("float").alias("rating"))


def recommend_for_all_users(model: ALSModel, n: int) -> DataFrame:
    """The model's n best books per user, flat: ``user_id, rank, book_id, rating``."""
    return _best_of_model(user_factors(model), item_factors(model), n, "user_id", "book_id")


def recommend_for_all_items(model: ALSModel, n: int) -> DataFrame:
    """The model's n best users per book, flat: ``book_id, rank, user_id, rating``."""
    return _best_of_model(item_factors(model), user_factors(model), n, "book_id", "user_id")


def recommend_for_users(model: ALSModel, users: DataFrame, n: int) -> DataFrame:
    subset = users.select(F.col("user_id").cast("int").alias(model.getUserCol())).distinct()
    return flatten_recs(model.recommendForUserSubset(subset, n).withColumnRenamed(
        model.getUserCol(), "user_id"), "user_id", model.getItemCol(), "book_id")


def flatten_recs(nested: DataFrame, key: str = "user_id", elem_id: str = "book_id",
                 out_id: str | None = None, list_col: str = "recommendations") -> DataFrame:
    """One row per list element with its 1-based position as ``rank``."""
    out_id = out_id or elem_id
    return (nested.select(key, F.posexplode(list_col).alias("_pos", "_e"))
            .select(key, (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col(f"_e.{elem_id}").alias(out_id), F.col("_e.rating").alias("rating")))


def nest_recs(flat: DataFrame, key: str = "user_id", elem_id: str = "book_id") -> DataFrame:
    """Per key, the ordered list of ``(elem_id, rating)`` by rank (at most k per key)."""
    return (flat.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("rank", elem_id, "rating"))).alias("_l"))
            .select(key, F.transform("_l", lambda e: F.struct(
                e[elem_id].alias(elem_id), e["rating"].alias("rating"))).alias("recommendations")))


def recs_of_user(nested: DataFrame, user_id: int | DataFrame, key: str = "user_id") -> DataFrame:
    """One user's list out of the nested lists, as flat ranked rows."""
    if isinstance(user_id, DataFrame):
        chosen = nested.join(user_id.select(key), key, "left_semi")
    else:
        chosen = nested.where(F.col(key) == F.lit(user_id))
    return flatten_recs(chosen, key)
