"""Exact top-k by dot product or cosine between two factor tables.

The k best candidates come from ``packed_topk``, which skips candidates that cannot be among
them. Searches within groups, and scores for all pairs, cut both sides into blocks of at most
``block_size`` vectors. Each pair of blocks meets once in a co-group, and a vectorized task
multiplies the two blocks with NumPy. Work per task is bounded by the block size, and nothing
passes through the driver except the row counts that size the blocks.

Scores are rounded to ``decimals`` places before ranking and ties go to the
smaller candidate id, so results are deterministic. The selection inside a block
rounds exactly as Spark's ``round`` does; the final score is Spark's own rounding of
the same raw value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rounding import round_half_up
from shelfwise.functions.vectors import norm
from shelfwise.operators import packed_topk
from shelfwise.session import default_parallelism, ship_to_workers

# Largest block of vectors per side, and the query rows scored at once inside a block.
MAX_BLOCK = 8192
CHUNK_ROWS = 1024
MIN_BLOCK = 256


def block_counts(n_q: int, n_c: int, slots: int, max_block: int = MAX_BLOCK) -> tuple[int, int]:
    """Blocks per side: as few as the block limit allows (each vector is copied once
    per block of the other side), then split further, down to ``MIN_BLOCK`` vectors,
    until there are at least two block pairs per task slot."""
    nqb, ncb = math.ceil(n_q / max_block), math.ceil(n_c / max_block)
    while nqb * ncb < 2 * slots:
        if n_q / nqb >= n_c / ncb and n_q / (nqb + 1) >= MIN_BLOCK:
            nqb += 1
        elif n_c / (ncb + 1) >= MIN_BLOCK:
            ncb += 1
        elif n_q / (nqb + 1) >= MIN_BLOCK:
            nqb += 1
        else:
            break
    return max(1, nqb), max(1, ncb)


def _matrix(features: pd.Series) -> np.ndarray:
    if len(features) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(f, dtype=np.float64) for f in features])


def block_top_k(q_ids, q_vecs, q_excl, c_ids, c_vecs, k, cosine=False, exclude_self=False,
                decimals=6, chunk=CHUNK_ROWS):
    """Top-k of one query block against one candidate block, as three flat arrays.

    Candidates are sorted by id first, so among equal rounded scores the leftmost
    columns are the smaller ids. Query rows are scored ``chunk`` at a time, so the
    score matrix in memory is at most chunk x candidates.
    """
    order = np.argsort(c_ids, kind="stable")
    c_ids, c_vecs = c_ids[order], c_vecs[order]
    c_norm = np.sqrt(np.sum(c_vecs * c_vecs, axis=1)) if cosine else None
    out_q, out_c, out_s = [], [], []
    for start in range(0, len(q_ids), chunk):
        stop = min(start + chunk, len(q_ids))
        excl = q_excl[start:stop] if q_excl is not None else None
        a, b, v = _chunk_top_k(q_ids[start:stop], q_vecs[start:stop], excl, c_ids, c_vecs,
                               c_norm, k, exclude_self, decimals)
        out_q.append(a)
        out_c.append(b)
        out_s.append(v)
    return np.concatenate(out_q), np.concatenate(out_c), np.concatenate(out_s)


def _chunk_top_k(q_ids, q_vecs, q_excl, c_ids, c_vecs, c_norm, k, exclude_self, decimals):
    # Products accumulated one dimension at a time, left to right, in double.
    raw = np.zeros((len(q_ids), len(c_ids)))
    for d in range(q_vecs.shape[1]):
        raw += np.outer(q_vecs[:, d], c_vecs[:, d])
    if c_norm is not None:
        q_norm = np.sqrt(np.sum(q_vecs * q_vecs, axis=1))
        raw = raw / np.outer(q_norm, c_norm)
    rounded = round_half_up(raw, decimals)
    last = len(c_ids) - 1
    if exclude_self:
        pos = np.searchsorted(c_ids, q_ids)
        hit = (pos <= last) & (c_ids[np.minimum(pos, last)] == q_ids)
        rounded[np.nonzero(hit)[0], pos[hit]] = -np.inf
    if q_excl is not None:
        for i, ex in enumerate(q_excl):
            if ex is not None and len(ex):
                ex = np.asarray(ex, dtype=np.int64)
                pos = np.searchsorted(c_ids, ex)
                ok = (pos <= last) & (c_ids[np.minimum(pos, last)] == ex)
                rounded[i, pos[ok]] = -np.inf
    if k is None or k >= len(c_ids):
        rows, cols = np.nonzero(np.isfinite(rounded))
        return q_ids[rows], c_ids[cols], raw[rows, cols]
    rows, cols = _best_k_cells(rounded, k)
    return q_ids[rows], c_ids[cols], raw[rows, cols]


def _best_k_cells(rounded: np.ndarray, k: int):
    """(row, column) of the k best finite cells of each row, ties to smaller columns.

    Only the set matters (the merge step orders it), so no row is sorted: the k-th
    value comes from ``np.partition``; every cell above it is kept, and among cells
    equal to it the leftmost ones fill the remaining places.
    """
    thr = -np.partition(-rounded, k - 1, axis=1)[:, k - 1]
    greater = rounded > thr[:, None]
    need = k - greater.sum(axis=1)
    equal = rounded == thr[:, None]
    take = greater | (equal & (np.cumsum(equal, axis=1) <= need[:, None]))
    take &= np.isfinite(rounded)
    return np.nonzero(take)


def _pair_scorer(k, cosine, exclude_self, decimals, with_exclude):
    def score(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(c) == 0:
            return pd.DataFrame({"qid": pd.Series([], dtype="int64"),
                                 "cid": pd.Series([], dtype="int64"),
                                 "raw": pd.Series([], dtype="float64")})
        excl = list(q["exclude"]) if with_exclude else None
        a, b, s = block_top_k(q["qid"].to_numpy(np.int64), _matrix(q["qf"]), excl,
                              c["cid"].to_numpy(np.int64), _matrix(c["cf"]), k,
                              cosine, exclude_self, decimals)
        return pd.DataFrame({"qid": a, "cid": b, "raw": s})
    return score


def _replicated(vectors: DataFrame, prefix: str, own: str, own_blocks, other: str,
                other_blocks, extra: list[str]) -> DataFrame:
    """Vectors tagged with their own block and sent to each block of the other side.

    Block counts are literals, or columns when they differ per group. Columns get
    side-specific names, so that both sides may come from one table.
    """
    own_n = own_blocks if not isinstance(own_blocks, int) else F.lit(own_blocks)
    other_n = other_blocks if not isinstance(other_blocks, int) else F.lit(other_blocks)
    return (vectors.select(F.col("id").alias(f"{prefix}id"),
                           F.col("features").cast("array<double>").alias(f"{prefix}f"),
                           *extra)
            .withColumn(own, F.pmod(F.xxhash64(f"{prefix}id"), own_n.cast("bigint")))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                    (other_n - 1).cast("bigint"))))
            .drop(*[c for c in ("_nqb", "_ncb") if c in extra]))


def top_k(queries: DataFrame, candidates: DataFrame, k: int | None, *, cosine: bool = False,
          exclude_self: bool = False, decimals: int = 6, block_size: int = MAX_BLOCK,
          query_col: str = "query_id", cand_col: str = "book_id",
          score_col: str = "similarity", group_col: str | None = None) -> DataFrame:
    """For each query vector, the k best candidates (all of them when k is None).

    ``queries`` and ``candidates`` have ``id`` and ``features``; ``queries`` may also
    carry ``exclude``, a list of candidate ids never to return for that query.
    Zero vectors are dropped for cosine. Output: query, rank, candidate, score.

    Each query block meets each candidate block in one co-group, so a task holds at
    most ``block_size`` vectors per side and emits at most k rows per query per
    candidate block. With
    ``group_col``, a query meets only the candidates of its own groups (a query may
    sit in several groups), and blocks are cut within each group.
    """
    spark = queries.sparkSession
    ship_to_workers(round_half_up.__module__)
    ship_to_workers(__name__)
    with_exclude = "exclude" in queries.columns
    q = queries.where(F.col("features").isNotNull())
    c = candidates.where(F.col("features").isNotNull())
    if cosine:
        q = q.where(norm(F.col("features")) > 0)
        c = c.where(norm(F.col("features")) > 0)
    if group_col is None and k is not None:
        found = packed_topk.top_k(q, c, k, cosine, exclude_self, decimals,
                                  block_size if block_size != MAX_BLOCK else None)
        return found.select(F.col("qid").alias(query_col), "rank", F.col("cid").alias(cand_col),
                            F.round("raw", decimals).alias(score_col))
    extra = ["exclude"] if with_exclude else []
    if group_col is None:
        n_q, n_c = q.count(), c.count()
        if n_q == 0 or n_c == 0:
            schema = f"{query_col} bigint, rank int, {cand_col} bigint, {score_col} double"
            return spark.createDataFrame([], schema)
        nqb, ncb = block_counts(n_q, n_c, default_parallelism(spark), block_size)
        qv = _replicated(q, "q", "_qb", nqb, "_cb", ncb, extra)
        cv = _replicated(c, "c", "_cb", ncb, "_qb", nqb, [])
        keys = ["_qb", "_cb"]
        n_parts = nqb * ncb
    else:
        # One row per group with its block counts on each side.
        sizes = (q.groupBy(group_col).agg(F.count(F.lit(1)).alias("_nq"))
                 .join(c.groupBy(group_col).agg(F.count(F.lit(1)).alias("_nc")), group_col)
                 .select(group_col, F.ceil(F.col("_nq") / block_size).alias("_nqb"),
                         F.ceil(F.col("_nc") / block_size).alias("_ncb")))
        qg = q.join(sizes, group_col)
        cg = c.join(sizes, group_col)
        qv = _replicated(qg, "q", "_qb", F.col("_nqb"), "_cb", F.col("_ncb"),
                         extra + [group_col, "_nqb", "_ncb"])
        cv = _replicated(cg, "c", "_cb", F.col("_ncb"), "_qb", F.col("_nqb"),
                         [group_col, "_nqb", "_ncb"])
        keys = [group_col, "_qb", "_cb"]
        n_parts = 2 * default_parallelism(spark)
    # Block pairs are few and small in bytes but heavy in CPU, so the partition count
    # is set here: AQE would otherwise merge them into a handful of tasks. Both sides
    # use the same hash partitioning, so the co-group adds no further shuffle.
    n_parts = max(1, min(n_parts, 8 * default_parallelism(spark)))
    qv = qv.repartition(n_parts, *keys)
    cv = cv.repartition(n_parts, *keys)
    scored = (qv.groupBy(*keys).cogroup(cv.groupBy(*keys))
              .applyInPandas(_pair_scorer(k, cosine, exclude_self, decimals, with_exclude),
                             "qid bigint, cid bigint, raw double"))
    score = F.round(F.col("raw"), decimals)
    if k is not None:
        w = Window.partitionBy("qid").orderBy(score.desc(), F.col("cid"))
        ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    else:
        ranked = scored.withColumn("rank", F.lit(None).cast("int"))
    return ranked.select(F.col("qid").alias(query_col), F.col("rank").cast("int").alias("rank"),
                         F.col("cid").alias(cand_col), score.alias(score_col))


def top_items_per_user(users: DataFrame, items: DataFrame, n: int = 10,
                       decimals: int = 6) -> DataFrame:
    """Every user's n best books by dot product, rated books included."""
    return top_k(users, items, n, query_col="user_id", cand_col="book_id", score_col="rating",
                 decimals=decimals)


def top_users_per_item(users: DataFrame, items: DataFrame, n: int = 10,
                       decimals: int = 6) -> DataFrame:
    """Every book's n best users by dot product."""
    return top_k(items, users, n, query_col="book_id", cand_col="user_id", score_col="rating",
                 decimals=decimals)


def top_items_for_users(users: DataFrame, items: DataFrame, chosen: DataFrame, n: int = 50,
                        decimals: int = 6) -> DataFrame:
    """The n best books of the chosen users (a ``user_id`` column)."""
    ids = chosen.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return top_items_per_user(users.join(ids, "id", "left_semi"), items, n, decimals)


def top_unseen_items(users: DataFrame, items: DataFrame, chosen: DataFrame, seen: DataFrame,
                     n: int = 50, decimals: int = 6) -> DataFrame:
    """The n best books each chosen user has not rated.

    Rated books are removed before the cut, inside the block product, so every list
    is full whenever the user has at least n unrated candidates. ``seen`` holds
    ``user_id, book_id``; a user's exclusion list holds each rated book once.
    """
    ids = chosen.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    rated = (seen.select(F.col("user_id").alias("id"), "book_id").distinct()
             .join(ids, "id", "left_semi")
             .groupBy("id").agg(F.collect_list("book_id").alias("exclude")))
    q = (users.join(ids, "id", "left_semi").join(rated, "id", "left")
         .withColumn("exclude", F.coalesce("exclude", F.array().cast("array<bigint>"))))
    return top_k(q, items, n, query_col="user_id", cand_col="book_id", score_col="rating",
                 decimals=decimals)


def similar_items(items: DataFrame, query_ids: DataFrame, k: int = 50, include_self=True,
                  decimals: int = 6) -> DataFrame:
    """The k nearest books by cosine for each query book (a ``book_id`` column)."""
    ids = query_ids.select(F.col("book_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return top_k(items.join(ids, "id", "left_semi"), items, k, cosine=True,
                 exclude_self=not include_self, decimals=decimals)


def cosine_scores(items: DataFrame, query_ids: DataFrame, decimals: int = 6) -> DataFrame:
    """Cosine between each query book and every book with a non-zero vector."""
    ids = query_ids.select(F.col("book_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return top_k(items.join(ids, "id", "left_semi"), items, None, cosine=True,
                 decimals=decimals).drop("rank")
