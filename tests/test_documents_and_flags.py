"""User documents, proxy flags and the seeded split, on small rows with known results."""

from __future__ import annotations

import json

from shelfwise.operators import proxies, ratings, serving


def test_history_documents_keep_nulls_order_and_repeats(spark):
    rows = spark.createDataFrame(
        [(1, 9, 4, 12, "B", None), (1, 5, None, 13, None, None), (1, 9, 2, 11, "B", None), (1, 9, 4, 10, "B", None),
         (2, 5, 3, 14, "quote \" and 书", "x.jpg")],
        "user_id long, book_id long, rating int, rating_id long, title string, image string")
    got = {r.user_id: json.loads(r.doc) for r in serving.history_documents(rows).collect()}
    book = lambda book_id, rating, title, image=None: {
        "book_id": book_id, "rating": rating, "title": title, "image": image}
    assert got == {
        1: {"result": True, "readedBook": [book(5, None, None), book(9, 2, "B"), book(9, 4, "B"), book(9, 4, "B")]},
        2: {"result": True, "readedBook": [book(5, 3, "quote \" and 书", "x.jpg")]}}
    assert serving.history_documents(rows.limit(0)).count() == 0


def test_chosen_proxies_are_marked_in_use(spark):
    table = spark.createDataFrame(
        [("a", 80, 3, proxies.AVAILABLE), ("b", 81, 1, proxies.AVAILABLE), ("c", 82, None, proxies.AVAILABLE),
         ("d", 83, 0, None)], "host string, port int, err_total int, flag int")
    chosen = proxies.lowest_error_hosts(table, 1)
    assert [r.host for r in chosen.collect()] == ["b"]
    marked = proxies.mark_in_use(table, chosen)
    assert marked.columns == table.columns
    assert {r.host: r.flag for r in marked.collect()} == {
        "a": proxies.AVAILABLE, "b": proxies.IN_USE, "c": proxies.AVAILABLE, "d": None}


def test_random_split_keeps_every_row_once_and_repeats(spark):
    table = spark.range(4000).selectExpr("id", "id % 50 as user_id", "id as book_id", "3 as rating")
    split = lambda: {r.id: r.split for r in ratings.split_ratings(table, 7, method="random").collect()}
    first = split()
    assert sorted(first) == list(range(4000)) and first == split()
    assert 0.17 < sum(side == ratings.TEST for side in first.values()) / 4000 < 0.23
