"""Edge cases of the operators, on small rows built here (odd rows included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_summary
from shelfwise.operators import catalog as cat
from shelfwise.operators import dimensions as dim
from shelfwise.operators import proxies as px
from shelfwise.operators import ratings as rt
from shelfwise.sources.saved_lists import parse_saved_lists

T0 = dt.datetime(2024, 1, 1)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_saved_list_forms(spark):
    # The list body is made up for the test.
    lists = spark.createDataFrame([(1, "[7,0.5]\n(8,0.25)\r\n 0 :9\njunk\n\n[x,1]")],
                                  "list_id bigint, body string")
    got = [(r.pos, r.book_id, r.score) for r in parse_saved_lists(lists).collect()]
    assert got == [(1, 7, 0.5), (2, 8, 0.25), (3, 9, None)]


PAYLOADS = [
    (1, None), (2, ""), (3, "<html>busy</html>"), (4, '{"title":"t","author":"x"}'),
    (5, "{}"), (6, '{"title":""}'), (7, '{"msg":"not found"}'), (8, '{"title":"a","summary":['),
    (9, '{"title":"b","author":["a",null],"tags":[{"count":12,"name":"n","title":"N"},'
        '{"name":null}],"pages":320}'),
    (10, '{"title":["x"]}'), (11, '{"title":"c","series":"s"}'), (12, '{"title":"d","tags":[1]}'),
]


def payload_df(spark, rows=PAYLOADS, fetched=None):
    data = [(b, f"payload/{b}.txt", body, fetched or T0 + dt.timedelta(hours=i), T0)
            for i, (b, body) in enumerate(rows)]
    return spark.createDataFrame(
        data, "book_id bigint, file_name string, body string, fetched_at timestamp, "
              "landed_at timestamp")


def test_classification_order(spark):
    got = {r.book_id: r.outcome for r in cat.classify_payloads(payload_df(spark)).collect()}
    assert got == {1: "fetch_error", 2: "malformed", 3: "malformed", 4: "malformed",
                   5: "no_title", 6: "ok", 7: "no_title", 8: "malformed", 9: "ok",
                   10: "malformed", 11: "malformed", 12: "malformed"}


def test_parsed_fields_and_lists(spark):
    parsed = cat.parse_payloads(payload_df(spark))
    row = parsed.where("book_id = 9").first()
    assert row.corrupt is False and row.pages == "320"
    assert row.author == ["a", None] and row.tags[0]["count"] == "12"
    flat = {r.book_id: (r.author, r.translator, r.tags)
            for r in cat.flatten_lists(parsed).collect()}
    assert flat[9] == ("a,null", "", "n,null")
    assert flat[6] == ("", "", "")
    corrupt = parsed.where("book_id = 4").first()
    assert corrupt.corrupt is True and corrupt.title is None


def test_summary_truncation_and_masking(spark):
    df = spark.createDataFrame([("x" * 10000,), ("x" * 10001,), ("a😀b☺𠀀",), ("",)], "s string")
    out = [r.c for r in df.select(clean_summary(F.col("s")).alias("c")).collect()]
    assert len(out[0]) == 10000
    assert len(out[1]) == 9996 and out[1].endswith("......")
    assert out[2] == "a#emoji#b☺#emoji#"
    assert out[3] == ""


def test_merge_catalog_rules(spark):
    book = spark.createDataFrame(
        [(9, 0, "old", "old summary"), (6, 0, "old6", "s6"), (5, 0, None, None),
         (1, 1, "kept", "k")],
        "book_id bigint, flag int, title string, summary string")
    for c in cat.BOOK_COLUMNS:
        if c not in book.columns:
            book = book.withColumn(c, F.lit(None).cast("string"))
    book = book.select(*cat.BOOK_COLUMNS)
    payloads = payload_df(spark, PAYLOADS + [(42, '{"title":"unknown"}')])
    parsed = cat.parse_payloads(payloads)
    merged = cat.merge_catalog(book, cat.decisive_payloads(parsed, ["fetched_at"]))
    got = {r.book_id: r for r in merged.collect()}
    assert len(got) == 4
    assert got[9].flag == 1 and got[9].title == "b" and got[9].summary == "old summary"
    assert got[9].author == "a,null" and got[9].translator == ""
    assert got[6].flag == 1 and got[6].title == ""
    assert got[5].flag == 3 and got[5].title is None
    assert got[1].flag == 1 and got[1].title == "kept"
    again = cat.merge_catalog(merged, cat.decisive_payloads(parsed, ["fetched_at"]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_archive_first_quarantine_last(spark):
    rows = [(1, '{"title":"first"}'), (1, '{"title":"second"}'), (2, "{}"), (2, '{"x":1}'),
            (3, "{}"), (3, '{"title":"late"}')]
    parsed = cat.parse_payloads(payload_df(spark, rows))
    archive = {r.book_id: r.body for r in cat.archive_payloads(parsed).collect()}
    assert archive == {1: '{"title":"first"}'}
    quarantine = {r.book_id: r.body for r in cat.quarantine_payloads(parsed).collect()}
    assert quarantine == {2: '{"x":1}', 3: "{}"}
    again = cat.archive_payloads(parsed, cat.archive_payloads(parsed))
    assert again.count() == 1


def test_tag_dim_is_stable(spark):
    tag = spark.createDataFrame([(5, "b", "B")], "id bigint, name string, title string")
    first = cat.parse_payloads(payload_df(spark, [
        (1, '{"title":"t","tags":[{"name":"d","title":"D1"},{"name":"c","title":null},'
            '{"name":"b","title":"x"}]}'),
        (2, '{"title":"t","tags":[{"name":"d","title":"D2"}]}')]))
    out1 = {r.name: (r.id, r.title) for r in cat.build_tag_dim(tag, first).collect()}
    assert out1 == {"b": (5, "B"), "c": (6, None), "d": (7, "D1")}
    tag1 = cat.build_tag_dim(tag, first)
    second = cat.parse_payloads(payload_df(spark, [(3, '{"title":"t","tags":[{"name":"a"}]}')]))
    out2 = {r.name: r.id for r in cat.build_tag_dim(tag1, second).collect()}
    assert out2 == {"b": 5, "c": 6, "d": 7, "a": 8}


def test_user_dim_and_backfill(spark):
    users = spark.createDataFrame([(10, "Ann"), (11, "Bob"), (12, "Bob")],
                                  "user_id bigint, user_name string")
    ratings = spark.createDataFrame(
        [(1, None, "Ann "), (2, 3, "ANN"), (3, 4, None), (4, 5, "Bob"), (5, 6, "Zed")],
        "id bigint, user_id bigint, user_name string")
    out = {r.user_name: r.user_id for r in dim.build_user_dim(ratings, users).collect()}
    rows = sorted((r.user_id, r.user_name) for r in dim.build_user_dim(ratings, users).collect())
    # Code-point order: 'ANN' < 'Ann ' < 'Zed'; repeated 'Bob' rows stay as they are.
    assert rows == [(10, "Ann"), (11, "Bob"), (12, "Bob"), (13, "ANN"), (14, "Ann "),
                    (15, "Zed")]
    assert len(out) == 5
    back = {r.id: r.user_id for r in dim.backfill_user_ids(ratings, users).collect()}
    assert back == {1: None, 2: 3, 3: 4, 4: 12, 5: 6}


def test_insert_if_absent(spark):
    target = spark.createDataFrame([("a", 1)], "host string, port int")
    incoming = spark.createDataFrame([("a", 9, 1), ("b", 2, 2), ("b", 3, 1)],
                                     "host string, port int, o int")
    out = dim.insert_if_absent(target, incoming.select("host", "port", "o"), "host", ["o"])
    assert {r.host: r.port for r in out.collect()} == {"a": 1, "b": 3}


def test_status_counts_and_resets(spark):
    book = spark.createDataFrame([(1, None), (2, None), (3, 3), (4, 1), (5, 2)],
                                 "book_id bigint, flag int")
    counts = {r.flag: r.total for r in cat.status_counts(book).collect()}
    assert counts == {None: 0, 3: 1, 1: 1, 2: 1}
    reset = {r.book_id: r.flag for r in cat.reset_status(book, from_flags=[3]).collect()}
    assert reset == {1: None, 2: None, 3: 0, 4: 1, 5: 2}
    proxies = {r.book_id: r.flag for r in cat.reset_status(book, all_but=1).collect()}
    assert proxies == {1: None, 2: None, 3: 0, 4: 1, 5: 0}


def test_split_ignores_partitioning(spark):
    rows = [(i, i % 7, i % 11, 1 + i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, book_id bigint, rating int")
    a = {r.rating_id: r.split for r in rt.split_rows(df).collect()}
    b = {r.rating_id: r.split for r in rt.split_rows(df.repartition(7)).collect()}
    assert a == b
    pairs = {}
    for r in rt.split_rows(df).collect():
        pairs.setdefault((r.user_id, r.book_id), set()).add(r.split)
    assert all(len(v) == 1 for v in pairs.values())
    sizes = {r.split: r.n for r in rt.split_sizes(rt.split_rows(df.where("false"))).collect()}
    assert sizes == {"train": 0, "test": 0}


def test_endpoints(spark):
    # Endpoint list made up for the test.
    pages = spark.createDataFrame(
        [(1, T0, "list\r\n a:80<br>b:x<br>c :81:81 \n:90\n\td\t:\t8080\t"),
         (2, T0, "a:99<br>e:1")], "page_id bigint, fetched_at timestamp, body string")
    got = [(r.page_id, r.pos, r.host, r.port) for r in px.extract_endpoints(pages).collect()]
    assert got == [(1, 1, "a", 80), (1, 2, "c", 81), (1, 3, "d", 8080), (2, 1, "a", 99),
                   (2, 2, "e", 1)]
    proxy = spark.createDataFrame([("a", 1, 2, None, 5, None, 1)],
                                  "host string, port int, flag int, time timestamp, total int, "
                                  "error_info string, err_total int")
    out = {r.host: (r.port, r.flag, r.total) for r in px.harvest_endpoints(pages, proxy).collect()}
    assert out == {"a": (1, 2, 5), "c": (81, 0, 0), "d": (8080, 0, 0), "e": (1, 0, 0)}


def test_fetch_log_rollup(spark):
    log = spark.createDataFrame(
        [(1, T0, "h", "ok", None), (2, T0 + dt.timedelta(days=2), "h", "malformed", "bad"),
         (2, T0 + dt.timedelta(days=2), "h", "malformed", "bad"),
         (3, T0 + dt.timedelta(days=1), "h", "fetch_error", None),
         (4, T0 - dt.timedelta(days=3), "g", "no_title", "x")],
        "attempt_id bigint, ts timestamp, host string, outcome string, detail string")
    got = {r.host: (r.total, r.err_total, r.flag, r.error_info, r.time)
           for r in px.fetch_log_stats(log).collect()}
    assert got["h"] == (3, 2, 3, "bad", T0)
    assert got["g"] == (1, 1, 0, "x", None)


def test_dense_numbering_across_partitions(spark):
    names = [f"n{i:05d}" for i in range(2000)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    out = dim.dense_number(df, "name", "id", 101).collect()
    got = sorted((r.id, r.name) for r in out)
    assert got == [(101 + i, n) for i, n in enumerate(sorted(names))]


def test_book_tag_bridge_exact_names(spark):
    book = spark.createDataFrame(
        [(1, 1, "a,b,a, c"), (2, 0, "a"), (3, 1, ""), (4, None, "b")],
        "book_id bigint, flag int, tags string")
    tag = spark.createDataFrame([(10, "a"), (11, "b"), (12, "c"), (13, " c"), (14, "a")],
                                "id bigint, name string")
    got = sorted(tuple(r) for r in cat.book_tag_bridge(book, tag).collect())
    assert got == [(1, 10), (1, 11), (1, 13), (1, 14)]


@pytest.mark.parametrize("job", [cat.clean_summaries, cat.quarantine_payloads, cat.archive_payloads, cat.flatten_lists])
def test_filters_on_the_outcome_do_not_repeat_the_parse(spark, job):
    plan = job(cat.parse_payloads(payload_df(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("parseJson") <= 6


@pytest.mark.parametrize("job", [cat.quarantine_payloads, lambda parsed: parsed.select("book_id", "outcome")])
def test_outcomes_take_one_parse(spark, job):
    plan = job(cat.parse_payloads(payload_df(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_odd_payload_rows_keep_their_place(spark):
    """Made-up payloads: null ids, null times, repeated rows and bodies that are no documents."""
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(None, early, '{"title":"a","summary":"s"}'), (1, early, '{"title":"a","summary":"s"}'),
            (1, early, '{"title":"a","summary":"s"}'), (2, None, '{"title":"a","summary":""}'), (3, early, '{"title":"a","summary":null}'),
            (None, early, '{"summary":"x"}'), (4, None, '{"summary":"x"}'), (5, early, '{"summary":"x"}'), (5, late, '{"title":null}'),
            (5, late, '{"title":null}'), (6, late, None), (7, late, ""), (8, late, '{"title":"a"} {'), (9, late, "[1]")]
    parsed = cat.parse_payloads(spark.createDataFrame(rows, "book_id bigint, fetched_at timestamp, body string"))
    assert sorted(map(str, (tuple(r) for r in cat.clean_summaries(parsed).collect()))) == sorted(map(str, [
        (None, early, "s"), (1, early, "s"), (1, early, "s"), (2, None, "")]))
    assert {r.book_id: (r.body, r.fetched_at) for r in cat.quarantine_payloads(parsed).collect()} == {
        None: ('{"summary":"x"}', early), 4: (None, None), 5: ('{"title":null}', late)}
