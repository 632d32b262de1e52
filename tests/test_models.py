"""Factor models and rankings: fitted-model laws, planted structure, exact top-k."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfwise.operators import factorization as fz
from shelfwise.operators import topk
from shelfwise.operators.factorization import Preset


def planted(spark, users=60, books=40):
    """Rank-2 ratings: 5 when user and book parity agree, else 1."""
    rows = [(u, b, 5.0 if u % 2 == b % 2 else 1.0) for u in range(users) for b in range(books)]
    return spark.createDataFrame(rows, "user_id bigint, book_id bigint, rating double")


def _factors(model):
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    return users, items


def _rows(df):
    return [(int(r.user_id), int(r.book_id), float(r.rating)) for r in df.collect()]


def test_explicit_normal_equations(spark):
    ratings = planted(spark).where("(user_id + book_id) % 3 <> 0")
    preset = Preset("t", implicit=False, rank=3, max_iter=5, reg=0.1)
    users, items = _factors(fz.fit(ratings, preset, blocks=2))
    by_user = {}
    for u, b, r in _rows(ratings):
        by_user.setdefault(u, []).append((b, r))
    for u, rated in by_user.items():
        ys = np.array([items[b] for b, _ in rated])
        rs = np.array([r for _, r in rated])
        lhs = ys.T @ ys + preset.reg * len(rated) * np.eye(preset.rank)
        x = np.linalg.solve(lhs, ys.T @ rs)
        assert np.linalg.norm(x - users[u]) <= 1e-3 * max(1.0, np.linalg.norm(x))


def test_implicit_normal_equations(spark):
    ratings = planted(spark).where("(user_id * 7 + book_id) % 4 = 0")
    preset = Preset("t", implicit=True, rank=3, max_iter=5, reg=0.02, alpha=1.0)
    users, items = _factors(fz.fit(ratings, preset, blocks=2))
    y_all = np.array(list(items.values()))
    gram = y_all.T @ y_all
    by_user = {}
    for u, b, r in _rows(ratings):
        by_user.setdefault(u, []).append((b, r))
    for u, rated in by_user.items():
        lhs = gram + preset.reg * len(rated) * np.eye(preset.rank)
        rhs = np.zeros(preset.rank)
        for b, r in rated:
            y = items[b]
            lhs += preset.alpha * r * np.outer(y, y)
            rhs += (1 + preset.alpha * r) * y
        x = np.linalg.solve(lhs, rhs)
        assert np.linalg.norm(x - users[u]) <= 1e-3 * max(1.0, np.linalg.norm(x))


def test_validation_rejects_wide_ids_and_null_ratings(spark):
    wide = spark.createDataFrame([(3_000_000_000, 1, 4.0)], "user_id bigint, book_id bigint, "
                                                           "rating double")
    with pytest.raises(Exception, match="invalid rating"):
        fz.validated_for_als(wide).count()
    null = spark.createDataFrame([(1, 1, None)], "user_id bigint, book_id bigint, rating double")
    with pytest.raises(Exception, match="invalid rating"):
        fz.validated_for_als(null).count()


def _random_vectors(spark, n, dim, seed, id_offset=0, zero_ids=()):
    rng = np.random.default_rng(seed)
    vals = np.round(rng.normal(size=(n, dim)), 3)
    rows = []
    for i in range(n):
        vec = [0.0] * dim if i + id_offset in zero_ids else [float(v) for v in vals[i]]
        rows.append((i + id_offset, vec))
    return spark.createDataFrame(rows, "id bigint, features array<double>"), rows


def _brute(queries, cands, k, cosine=False, exclude_self=False, exclude=None):
    out = {}
    for qid, qv in queries:
        q = np.array(qv)
        scored = []
        for cid, cv in cands:
            c = np.array(cv)
            if exclude_self and cid == qid:
                continue
            if exclude and cid in exclude.get(qid, ()):
                continue
            if cosine:
                if not q.any() or not c.any():
                    continue
                s = float(q @ c) / (np.linalg.norm(q) * np.linalg.norm(c))
            else:
                s = float(q @ c)
            scored.append((-round(s, 6), cid))
        if cosine and not q.any():
            continue
        out[qid] = [cid for _, cid in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize("block", [3, 7, 2048])
def test_top_k_matches_brute_force(spark, block):
    users, urows = _random_vectors(spark, 23, 4, 1)
    items, irows = _random_vectors(spark, 31, 4, 2, id_offset=100)
    got = topk.top_k(users, items, 5, block_size=block, query_col="user_id",
                     cand_col="book_id", score_col="rating")
    lists = {}
    for r in got.orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r.book_id)
    assert lists == _brute(urows, irows, 5)


def test_top_k_ties_go_to_smaller_ids(spark):
    rows = [(i, [1.0, 0.0]) for i in range(10)]
    items = spark.createDataFrame(rows, "id bigint, features array<double>")
    users = spark.createDataFrame([(1, [1.0, 1.0])], "id bigint, features array<double>")
    got = [r.book_id for r in topk.top_items_per_user(users, items, 3).orderBy("rank").collect()]
    assert got == [0, 1, 2]


def test_lists_of_a_model_rank_by_score_then_smaller_id(spark):
    vectors = "id int, features array<float>"
    model = SimpleNamespace(userFactors=spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.0, 1.0])], vectors),
                            itemFactors=spark.createDataFrame([(9, [1.0, 0.0]), (5, [1.0, 0.0]), (7, [0.0, 3.0])], vectors))
    users = fz.recommend_for_all_users(model, 2)
    assert users.dtypes == [("user_id", "int"), ("rank", "int"), ("book_id", "int"), ("rating", "float")]
    assert sorted(map(tuple, users.collect())) == [(1, 1, 7, 1.5), (1, 2, 5, 1.0), (2, 1, 7, 3.0), (2, 2, 5, 0.0)]
    items = fz.recommend_for_all_items(model, 1)
    assert sorted(map(tuple, items.collect())) == [(5, 1, 1, 1.0), (7, 1, 2, 3.0), (9, 1, 1, 1.0)]


def test_unseen_excludes_rated_and_fills(spark):
    users, urows = _random_vectors(spark, 5, 3, 3)
    items, irows = _random_vectors(spark, 20, 3, 4, id_offset=100)
    seen_rows = [(0, 100 + j) for j in range(0, 20, 2)] + [(0, 100)]
    seen = spark.createDataFrame(seen_rows, "user_id bigint, book_id bigint")
    chosen = spark.createDataFrame([(0,), (1,), (None,)], "user_id bigint")
    got = topk.top_unseen_items(users, items, chosen, seen, n=6, decimals=6)
    lists = {}
    for r in got.orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r.book_id)
    excl = {0: {b for _, b in seen_rows}}
    want = _brute([r for r in urows if r[0] in (0, 1)], irows, 6, exclude=excl)
    assert lists == want and len(lists[0]) == 6


def test_similar_items_twin_zero_and_self(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0]), (4, [2.0, -1.0]), (5, [1.0, 1.0])]
    items = spark.createDataFrame(rows, "id bigint, features array<double>")
    q = spark.createDataFrame([(1,), (3,)], "book_id bigint")
    with_self = topk.similar_items(items, q, 3, include_self=True).orderBy("rank").collect()
    assert [(r.query_id, r.book_id) for r in with_self] == [(1, 1), (1, 2), (1, 5)]
    assert abs(with_self[0].similarity - 1.0) < 1e-9
    others = topk.similar_items(items, q, 10, include_self=False).orderBy("rank").collect()
    assert [r.book_id for r in others] == [2, 5, 4]


def test_cosine_scores_cover_all_pairs(spark):
    items, irows = _random_vectors(spark, 12, 3, 5, zero_ids={4})
    q = spark.createDataFrame([(0,), (1,), (4,)], "book_id bigint")
    got = topk.cosine_scores(items, q, decimals=6)
    assert got.count() == 2 * 11
    assert got.where(F.col("book_id") == 4).count() == 0


def test_block_rounding_matches_spark(spark):
    vals = np.array([0.1234565, 0.0000005, -2.5e-7, 1.0000005, 0.3333333333])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    want = [r[0] for r in df.select(F.round("x", 6)).collect()]
    assert list(topk.round_half_up(vals, 6)) == want


def test_nested_and_flat_recs_round_trip(spark):
    flat = spark.createDataFrame([(1, 1, 10, 0.5), (1, 2, 11, 0.4), (2, 1, 10, 0.9)],
                                 "user_id bigint, rank int, book_id bigint, rating double")
    nested = fz.nest_recs(flat)
    back = sorted(tuple(r) for r in fz.flatten_recs(nested).collect())
    assert back == sorted(tuple(r) for r in flat.collect())
    one = fz.recs_of_user(nested, 1).collect()
    assert [r.book_id for r in one] == [10, 11]


def test_grouped_top_k_matches_brute_force(spark):
    users, urows = _random_vectors(spark, 30, 3, 7)
    items, irows = _random_vectors(spark, 40, 3, 8, id_offset=100)
    q_groups = spark.createDataFrame([(u, g) for u in range(30) for g in (u % 3, (u + 1) % 3)
                                      if g != 2 or u % 2 == 0], "id bigint, g bigint")
    c_groups = spark.createDataFrame([(100 + i, i % 3) for i in range(40)], "id bigint, g bigint")
    got = topk.top_k(users.join(q_groups, "id"), items.join(c_groups, "id"), 4, cosine=True,
                     group_col="g", block_size=5, query_col="user_id", cand_col="book_id")
    lists = {}
    for r in got.orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r.book_id)
    groups = {}
    for u, g in q_groups.collect():
        groups.setdefault(u, set()).add(g)
    item_group = {i: g for i, g in c_groups.collect()}
    for u, vec in urows:
        cands = [(i, v) for i, v in irows if item_group[i] in groups.get(u, set())]
        assert lists.get(u, []) == _brute([(u, vec)], cands, 4, cosine=True).get(u, [])
