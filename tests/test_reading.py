"""Neighbour lists, recommendations from them, user merging and archiving, on small made-up tables."""

import datetime as dt
import math
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.operators import catalog as cat
from shelfwise.operators import  popularity
from shelfwise.operators import ratings as rt
from shelfwise.operators import users as us
from shelfwise.plans.catalog import archive_only, load_archive
from shelfwise.plans.recommend import tune_and_test

RATINGS = "id bigint, user_id bigint, book_id bigint, rating int"


def made_up_ratings(seed=1):
    """Sixty readers of ninety books; one reads nearly all, and all read one book."""
    draw = random.Random(seed)
    rows = []
    for user in range(60):
        for book in draw.sample(range(1, 90), 80 if user == 7 else draw.randint(1, 12)) + [0]:
            rows += [(user, book, draw.randint(1, 5))] * draw.choice([1, 1, 1, 2])
    return [(number, user, book, draw.randint(1, 5)) for number, (user, book, _) in enumerate(rows)]


def neighbours_by_pairs(rows, k):
    readers = defaultdict(set)
    for _, user, book, _ in rows:
        readers[book].add(user)
    result = {}
    for book, own in readers.items():
        near = [(-round(len(own & other) / math.sqrt(len(own) * len(other)), 6), name, len(own & other))
                for name, other in readers.items() if name != book and own & other]
        result[book] = [(name, -score, common) for score, name, common in sorted(near)[:k]]
    return result


def test_ranking_quality_by_hand(spark):
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10)], "user_id bigint, rank int, book_id bigint")
    relevant = spark.createDataFrame([(1, 11), (1, 99), (2, 7), (3, 10)], "user_id bigint, book_id bigint")
    row = popularity.ranking_quality({"own": lists}, relevant, 10).first()
    second = 1 / math.log2(3)
    assert row.n_users == 3
    assert math.isclose(row.own_precision, 0.1 / 3) and math.isclose(row.own_recall, 0.5 / 3)
    assert math.isclose(row.own_ndcg, second / (1 + second) / 3)
    empty = popularity.ranking_quality({"own": lists}, relevant.limit(0), 10).first()
    assert empty.n_users == 0 and empty.own_precision is None and empty.own_ndcg is None


def test_first_unread_books_reach_past_a_heavy_readers_bestsellers(spark):
    rows = made_up_ratings()
    ratings = spark.createDataFrame(rows, RATINGS)
    ranking = popularity.by_readers(ratings)
    places = {row.book_id: row.place for row in ranking.collect()}
    users = spark.createDataFrame([(7,), (8,), (1000,), (7,)], "user_id bigint")
    got = defaultdict(list)
    for row in popularity.first_unread(users, ratings, ranking, 6).orderBy("rank").collect():
        got[row.user_id].append(row.book_id)
    for user in (7, 8, 1000):
        read = {book for _, reader, book, _ in rows if reader == user}
        assert got[user] == sorted(set(places) - read, key=places.get)[:6]
    assert places[0] == 1 and sorted(places.values()) == list(range(1, len(places) + 1))


def test_similar_users_with_many_twins(spark):
    draw = random.Random(3)
    shapes = [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [0.6, 0.8], [0.6000001, 0.8], [0.0, 0.0]]
    vectors = {user: draw.choice(shapes) for user in range(200)}
    users = spark.createDataFrame([*vectors.items(), (999, None)], "id bigint, features array<double>")
    got = defaultdict(list)
    for row in us.similar_users(users, 30).orderBy("rank").collect():
        got[row.query_id].append((row.user_id, row.similarity))
    nonzero = {user: np.array(vector) for user, vector in vectors.items() if any(vector)}
    assert set(got) == set(nonzero)
    for user, own in nonzero.items():
        near = sorted((-round(float(own @ other / math.sqrt(own @ own) / math.sqrt(other @ other)), 6), name)
                      for name, other in nonzero.items())
        assert got[user] == [(name, -score) for score, name in near[:30]]


def test_unified_users_stay_the_same_in_a_second_run(spark):
    reader = spark.createDataFrame([(5, "Ann"), (3, "Ann"), (4, "ann"), (7, None), (8, None)], "user_id bigint, user_name string")
    rating = spark.createDataFrame([(1, 5, None), (2, 9, "Ann"), (3, None, "ann"), (4, None, None), (5, 99, "x"), (6, 7, "Ann")],
                                   "id bigint, user_id bigint, user_name string")
    counts = []
    for _ in range(2):
        ids = us.kept_ids(reader)
        reader, rating = us.merged_users(ids), us.with_kept_ids(rating, ids)
        counts.append(sorted(tuple(row)[:2] + (row.n_ratings,) for row in us.add_row_counts(reader, {"n_ratings": rating}).collect()))
        assert {row.id: row.user_id for row in rating.collect()} == {1: 3, 2: 3, 3: 4, 4: None, 5: 99, 6: 3}
    assert counts[0] == counts[1] == [(3, "Ann", 3), (4, "ann", 1), (7, None, 0), (8, None, 0)]
    assert {row.n_ids for row in reader.collect()} == {1}


def test_archive_only_run_can_be_repeated_and_loaded(spark):
    folder = tempfile.mkdtemp(prefix="shelfwise-archive-")
    book = spark.createDataFrame([(book_id, flag) + (None,) * 12 for book_id, flag in ((1, 0), (2, 0), (3, 1), (4, None), (5, 0))],
                                 ", ".join(f"{c} {dict(book_id='bigint', flag='int').get(c, 'string')}" for c in cat.BOOK_COLUMNS))
    day = [dt.datetime(2024, 1, n) for n in range(1, 9)]
    # Payload bodies made up for the test.
    payloads = spark.createDataFrame(
        [(1, "a", '{"title": "old"}', day[0]), (1, "a", '{"title": "new", "tags": [{"name": "t"}]}', day[2]), (1, "a", "<html>", day[4]),
         (1, "a", None, day[5]), (2, "b", "{}", day[1]), (2, "b", "{}", day[1]), (3, "c", '{"title": "x"}', day[1]),
         (5, "e", "cut {", day[1]), (77, "f", '{"title": "x"}', day[1])],
        "book_id bigint, file_name string, body string, fetched_at timestamp")
    first = archive_only(book, payloads, f"{folder}/1")
    assert {row.book_id: row.body for row in first["archive"].collect()} == {1: '{"title": "new", "tags": [{"name": "t"}]}', 2: "{}"}
    assert {row.book_id: row.flag for row in first["book"].collect()} == {1: 2, 2: 2, 3: 1, 4: None, 5: 0}
    second = archive_only(first["book"], payloads, f"{folder}/2", first["archive"])
    for name in ("archive", "book"):
        assert sorted(map(str, second[name].collect())) == sorted(map(str, first[name].collect()))
    assert second["latest"].count() == 0
    # A book that became pending again gets the newer body.
    newer = spark.createDataFrame([(2, "b", '{"title": "late"}', day[7])], payloads.schema)
    third = archive_only(book, newer, f"{folder}/3", first["archive"])
    assert {row.book_id: row.fetched_at for row in third["archive"].collect()} == {1: day[2], 2: day[7]}

    tag = spark.createDataFrame([(4, "s", None)], "id bigint, name string, title string")
    loaded = load_archive(first["book"], first["archive"], tag, f"{folder}/4")
    assert {row.book_id: (row.flag, row.title) for row in loaded["book"].collect()} == {
        1: (1, "new"), 2: (3, None), 3: (1, None), 4: (None, None), 5: (0, None)}
    assert {row.name: row.id for row in loaded["tag"].collect()} == {"s": 4, "t": 5}
    again = load_archive(loaded["book"], first["archive"], loaded["tag"], f"{folder}/5")
    assert sorted(map(str, again["book"].collect())) == sorted(map(str, loaded["book"].collect()))


def test_missing_books_are_registered_once(spark):
    book = spark.createDataFrame([(1, 1, "x"), (2, None, None)], "book_id bigint, flag int, title string")
    ids = spark.createDataFrame([(1,), (3,), (3,), (None,)], "book_id int")
    once = cat.register_missing(book, ids)
    assert sorted(map(tuple, once.collect()), key=lambda row: row[0]) == [(1, 1, "x"), (2, None, None), (3, 0, None)]
    assert cat.register_missing(once, ids).count() == 3


def test_tuning_keeps_the_best_trial(spark):
    folder = tempfile.mkdtemp(prefix="shelfwise-tuning-")
    ratings = spark.createDataFrame(made_up_ratings(), RATINGS).select("user_id", "book_id", "rating")
    tuned = tune_and_test(ratings, [2, 3], [2], [0.5, 0.1], folder)
    row, trials = tuned.report.first(), tuned.trials.collect()
    assert len(trials) == 4 and row.n_train + row.n_validation + row.n_test == ratings.count()
    best = min(trials, key=lambda trial: (trial.validation_rmse, trial.rank, trial.max_iter, trial.reg))
    assert tuple(row)[:4] == tuple(best)
    assert row.improvement_pct == round((row.baseline_rmse - row.test_rmse) / row.baseline_rmse * 100, 2)


def test_approximate_summary_is_near_the_exact_one(spark):
    ratings = spark.range(60_000).selectExpr("id % 20011 AS user_id", "id % 7001 AS book_id")
    row = rt.approx_rating_summary(ratings).first()
    assert row.n_ratings == 60_000
    assert abs(row.n_users_approx - 20011) < 0.02 * 20011 and abs(row.n_books_approx - 7001) < 0.02 * 7001
