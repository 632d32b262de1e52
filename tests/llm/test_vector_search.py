"""Vector searches against brute force over all pairs, with ties, copies and unusable vectors."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import ball_tree, hnsw

NAN, INF = float("nan"), float("inf")
UNUSABLE = [(9001, None), (9002, []), (9003, [NAN] * 8), (9004, [1.0, INF] + [0.0] * 6), (9005, [None] * 8), (None, [1.0] * 8)]


def vectors(spark, n=1500):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 8))
    points = (centres[draw.integers(0, 20, n)] + 0.3 * draw.normal(size=(n, 8))).astype("f4")
    points[n // 2:n // 2 + 40] = points[0]
    rows = [(i, p) for i, p in enumerate(points.tolist())]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + UNUSABLE],
                                  "vec_id long, embedding array<float>, shard int, queries string")
    return points, table


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_inner_products_equal_brute_force(spark):
    points, table = vectors(spark)
    whole = np.floor(points.astype("f8") * 256).astype("i8")
    got = found(ball_tree.top_inner_products(table, F.col("vec_id") % 50 == 0, shard_rows=400))
    assert sorted(got) == list(range(0, 1500, 50))
    for query, best in got.items():
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:5]
        assert best == [(i, scores[i]) for i in order]


def test_graph_search_finds_nearly_all_neighbours(spark):
    points, table = vectors(spark)
    table = table.unionAll(table.limit(1).select(F.lit(9100).cast("long"), F.array_repeat(F.lit(0.0).cast("float"), 8), "shard", "queries"))
    exact = points.astype("f8")
    lengths = np.sqrt((exact ** 2).sum(axis=1))
    got = found(hnsw.nearest(table, F.col("vec_id") % 50 == 0, shard_rows=400))
    assert sorted(got) == list(range(0, 1500, 50))
    hits = 0
    for query, best in got.items():
        cosines = np.round(exact @ exact[query] / lengths / lengths[query], 12)
        order = [i for i in np.lexsort((np.arange(len(cosines)), -cosines)) if i != query][:5]
        hits += len(set(order) & {i for i, _ in best})
        assert all(abs(score - cosines[i]) < 1e-9 for i, score in best)
        assert best == sorted(best, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.95 * 5 * len(got)


def test_few_rows_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (50, [1.0, 0.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<float>")
    is_query = F.col("vec_id") % 50 == 0
    assert found(hnsw.nearest(table, is_query)) == {0: [(50, 1.0), (3, 0.0)], 50: [(0, 1.0), (3, 0.0)]}
    assert found(ball_tree.top_inner_products(table, is_query)) == {0: [(50, 65536), (3, 0)], 50: [(0, 65536), (3, 0)]}
    assert hnsw.nearest(table.limit(0), is_query).count() == 0
    assert ball_tree.top_inner_products(table.limit(0), is_query).count() == 0
