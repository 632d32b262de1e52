"""Ids, payload text, scores, commits and published tables stay exact; all rows are made up."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions import payload_json as pj
from shelfwise.functions.rounding import round_half_up
from shelfwise.operators import catalog, dimensions, neighbours, packed_topk, topk
from shelfwise.plans import recommend
from shelfwise.sources.saved_lists import parse_saved_lists
from shelfwise.streaming import commits


def test_many_new_names_get_dense_ids_in_name_order(spark):
    names = spark.range(60_000).select(F.md5(F.col("id").cast("string")).alias("name"), F.lit("t").alias("title"))
    tag = spark.createDataFrame([(7, "known", None)], "id bigint, name string, title string")
    got = dimensions.extend_with_new_names(tag, names, id_col="id", name_col="name").where("name != 'known'")
    rows = sorted((r.name, r.id) for r in got.collect())
    assert [i for _, i in rows] == list(range(8, 60_008))


def parsed(spark, bodies):
    rows = [(i, f"{i}.txt", None, body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "book_id bigint, file_name string, fetched_at timestamp, body string")
    return {r.book_id: r for r in catalog.parse_payloads(table).collect()}


def test_only_a_single_object_is_a_payload(spark):
    bodies = ['{"title":"a"}', ' {"title":"a"}\n', '{"title":"a"} {"x":1}', '{"title":"a"} junk }', '{"title":"a"},"#end"',
              '{"title":"a"},"#end",{}', '{"title":"a"}] }', '{"title":"a","x":1,"x":2}', '{"title":"a"', '[{"title":"a"}]']
    outcomes = [parsed(spark, bodies)[i].outcome for i in range(len(bodies))]
    assert outcomes == [pj.OK, pj.OK, *[pj.MALFORMED] * 5, pj.OK, *[pj.MALFORMED] * 2]


def test_numbers_keep_their_text(spark):
    summary = 'say \\"12\\" or -3.50 \\\\' * 9000
    body = '{"title":"7.10","price":12.50,"pages":1e3,"pubdate":-45.00,"tags":[{"count":3,"name":"n"}],"summary":"%s"}'
    row = parsed(spark, [body % summary])[0]
    assert (row.title, row.price, row.pages, row.pubdate, row.tags[0]["count"]) == ("7.10", "12.50", "1e3", "-45.00", "3")
    assert row.summary == json.loads(f'"{summary}"')
    assert parsed(spark, ['{"title":"a","price":01}'])[0].outcome == pj.MALFORMED


def test_saved_scores_may_have_exponents(spark):
    lists = spark.createDataFrame([(1, "[7,9.1E-4]\n(8,1e2)\n[9,e5]")], "list_id bigint, body string")
    assert [r.score for r in parse_saved_lists(lists).collect()] == [9.1e-4, 100.0, None]


def test_half_written_marker_neither_counts_nor_blocks(spark, tmp_path):
    store = str(tmp_path)
    os.makedirs(f"{commits.marker_path(store, 3)}/_temporary/0")
    assert commits.latest_paths(spark, store) is None and not commits.is_committed(spark, store, 3)
    commits.commit(spark, store, 3, {"book": "here"})
    assert commits.is_committed(spark, store, 3) and commits.latest_paths(spark, store) == {"book": "here"}


def test_approximate_search_finds_nine_in_ten(spark):
    draw = lambda i: F.array(*[F.randn(i * 10 + j) for j in range(6)])
    items = spark.range(5000).select("id", draw(1).alias("features")).checkpoint()
    queries = items.where("id % 100 = 0").select(F.col("id").alias("book_id"))
    near = neighbours.approx_similar_items(items, queries, 10)
    exact = topk.top_k(items.join(queries, items.id == queries.book_id).select("id", "features"), items, 10,
                       cosine=True, exclude_self=True, decimals=6)
    pairs = near.columns[:1] + [c for c in near.columns if c not in (near.columns[0], "rank")][:1]
    assert near.count() == 500 and near.select(pairs).intersect(exact.select(pairs)).count() >= 450


def test_published_runs_add_up_but_only_the_latest_is_returned(spark, tmp_path):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    counts = [recommend.train_and_publish_report(spark, root, n=2, out_dir=str(tmp_path)).output.count() for _ in range(2)]
    assert counts[0] == counts[1] > 0
    assert spark.read.parquet(f"{tmp_path}/als_rating").count() == sum(counts)
    assert spark.read.parquet(f"{tmp_path}/rejects").count() > 0
    runs = [recommend.explicit_model_publish_report(spark, root, n=2, out_dir=f"{tmp_path}/wide").output for _ in range(2)]
    assert runs[0].count() == runs[1].count() > 0
    assert runs[0].groupBy("user_id").agg(F.countDistinct("book_id").alias("n")).where("n != 2").count() == 0


def _search_block(n, seed=0):
    """Star profiles, many of them equal, as one block of candidates and a group of queries."""
    rng = np.random.default_rng(seed)
    counts = rng.integers(1, 30, n)
    vectors = rng.multinomial(counts, [0.1, 0.1, 0.2, 0.3, 0.3]) / counts[:, None]
    ids = rng.permutation(n)
    pack = {"ids": ids.tobytes(), "vectors": vectors.tobytes()}
    return ids, vectors, pack


@pytest.mark.parametrize("cosine", [False, True])
def test_search_by_leaves_equals_brute_force(cosine):
    ids, vectors, pack = _search_block(20_000)
    excluded_rows, excluded = np.repeat(np.arange(50), 40), np.tile(np.arange(40), 50)
    for away_rows, away in ((excluded_rows[:0], excluded[:0]), (excluded_rows, excluded)):
        block = packed_topk._Candidates([pack], 10, cosine, 6, len(away) > 0)
        rows, found, _, _ = block.best(vectors[:50], away_rows, away)
        for row in range(50):
            score = sum(vectors[row, at] * vectors[:, at] for at in range(5))
            if cosine:
                score = score / (np.sqrt(np.sum(vectors[row] ** 2)) * np.sqrt(np.sum(vectors ** 2, axis=1)))
            score = round_half_up(score, 6)
            score[np.isin(ids, away)] = -np.inf
            assert found[rows == row].tolist() == ids[np.lexsort((ids, -score))[:10]].tolist()


def test_search_looks_at_few_candidates(monkeypatch):
    _, vectors, pack = _search_block(100_000)
    block = packed_topk._Candidates([pack], 10, False, 6, True)
    seen, visit = [], packed_topk._Candidates._visit
    monkeypatch.setattr(packed_topk._Candidates, "_visit",
                        lambda self, leaves, *rest: (seen.extend(leaves), visit(self, leaves, *rest)))
    block.best(vectors[:1], np.zeros(0, np.int64), np.zeros(0, np.int64))
    assert len(seen) < 0.1 * len(block.first_ids)
