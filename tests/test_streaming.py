"""Streaming jobs equal their batch forms, across batch cuts, restarts and replays."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat
from shelfwise.operators import proxies as px
from shelfwise.streaming import commits, enrich_stream, fetch_log_stream

T0 = dt.datetime(2024, 1, 1)


def _land(spark, folder, rows, schema, index):
    """Write one landed file whose time orders it after the earlier ones."""
    path = os.path.join(folder, f"part-{index:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + ".tmp")
    name = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"file-{index:03d}.parquet")
    os.replace(os.path.join(path + ".tmp", name), target)
    os.utime(target, (1_700_000_000 + index, 1_700_000_000 + index))


PAYLOAD_SCHEMA = ("book_id bigint, file_name string, body string, fetched_at timestamp, "
                  "landed_at timestamp")


def _payload(book_id, hours, body):
    t = T0 + dt.timedelta(hours=hours)
    return (book_id, f"payload/{book_id}.txt", body, t, t)


BATCHES = [
    [_payload(1, 1, None), _payload(2, 2, "{}"), _payload(3, 3, '{"title":"c","tags":[{"name":"x"}]}')],
    [_payload(1, 4, '{"title":"a","author":["p","q"]}'), _payload(2, 5, '{"title":"b"}'),
     _payload(9, 6, '{"title":"unknown book"}')],
    [_payload(1, 7, '{"title":"later"}'), _payload(3, 8, '{"title":"again"}'),
     _payload(4, 9, '<html>')],
]


def _book(spark):
    rows = [(b, 0 if b != 4 else None) for b in (1, 2, 3, 4, 5)]
    book = spark.createDataFrame(rows, "book_id bigint, flag int")
    for c in cat.BOOK_COLUMNS:
        if c not in book.columns:
            book = book.withColumn(c, F.lit(None).cast("string"))
    return book.select(*cat.BOOK_COLUMNS)


def _tag(spark):
    return spark.createDataFrame([(1, "x", "X")], "id bigint, name string, title string")


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*cat.BOOK_COLUMNS).collect())


def test_enrich_stream_equals_batch_and_resumes(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    book, tag = _book(spark), _tag(spark)
    all_rows = [r for b in BATCHES for r in b]
    batch = cat.merge_catalog(book, cat.decisive_payloads(
        cat.parse_payloads(spark.createDataFrame(all_rows, PAYLOAD_SCHEMA)), ["fetched_at"]))
    store, ckpt = os.path.join(run, "store"), os.path.join(run, "ckpt")
    for i, rows in enumerate(BATCHES[:2]):
        _land(spark, landing, rows, PAYLOAD_SCHEMA, i)
    enrich_stream.run_to_end(spark, landing, book, tag, store, ckpt)
    # Stop, land more, restart from the same checkpoint.
    _land(spark, landing, BATCHES[2], PAYLOAD_SCHEMA, 2)
    out = enrich_stream.run_to_end(spark, landing, book, tag, store, ckpt)
    assert _sorted(out) == _sorted(batch)
    got = {r.book_id: (r.flag, r.title) for r in out.collect()}
    assert got[1] == (1, "a") and got[2] == (3, None) and got[3] == (1, "c")
    assert got[4] == (None, None) and got[5] == (0, None)
    # A batch delivered again is skipped.
    last = max(int(p.split("=")[1]) for p in os.listdir(os.path.join(store, "_commits")))
    again = spark.createDataFrame(BATCHES[2], PAYLOAD_SCHEMA)
    enrich_stream.apply_batch(spark, again, last, store, book, tag)
    assert _sorted(enrich_stream.current_book(spark, store, book)) == _sorted(batch)
    archive = {r.book_id for r in enrich_stream.current_archive(spark, store).collect()}
    assert archive == {1, 3, 9}
    quarantine = {r.book_id: r.body for r in
                  enrich_stream.current_quarantine(spark, store).collect()}
    assert quarantine == {2: "{}"}
    tags = {r.name: r.id for r in commits.read_latest(spark, store, "tag").collect()}
    assert tags == {"x": 1}


LOG_SCHEMA = ("attempt_id bigint, ts timestamp, host string, port int, book_id bigint, "
              "outcome string, detail string")


def test_book_snapshot_has_a_marker_and_is_written_once(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="shelfwise-stream-"), "store")
    book, tag = _book(spark), _tag(spark)
    assert enrich_stream.latest_book_snapshot(spark, store) is None
    enrich_stream.apply_batch(spark, spark.createDataFrame(BATCHES[0], PAYLOAD_SCHEMA), 0, store, book, tag)
    # A writer that died before its marker leaves a snapshot that nobody reads.
    book.limit(1).write.parquet(commits.attempt_path(store, "book", 0))
    assert enrich_stream.latest_book_snapshot(spark, store) is None
    first = enrich_stream.write_book_snapshot(spark, store, book)
    assert _sorted(first) == _sorted(enrich_stream.current_book(spark, store, book))
    assert enrich_stream.write_book_snapshot(spark, store, book).inputFiles() == first.inputFiles()
    enrich_stream.apply_batch(spark, spark.createDataFrame(BATCHES[1], PAYLOAD_SCHEMA), 1, store, book, tag)
    second = enrich_stream.write_book_snapshot(spark, store, book)
    assert _sorted(second) == _sorted(enrich_stream.latest_book_snapshot(spark, store)) != _sorted(first)


def _attempt(aid, hours, host, outcome, detail=None):
    return (aid, T0 + dt.timedelta(hours=hours), host, 80, 1, outcome, detail)


def test_fetch_log_stream_equals_batch(spark):
    run = tempfile.mkdtemp(prefix="logstream-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    batches = [
        [_attempt(1, 0, "h", "ok"), _attempt(2, 5, "h", "malformed", "bad"),
         _attempt(3, 6, "g", "no_title")],
        [_attempt(4, 80, "h", "ok"), _attempt(2, 5, "h", "malformed", "bad"),
         _attempt(5, 30, "g", "fetch_error", "late")],
        [_attempt(6, 70, "h", "fetch_error", None), _attempt(7, 90, "g", "ok"),
         # Twelve days later than the newest row seen so far: still counted.
         _attempt(8, -200, "g", "malformed", "very late")],
    ]
    for i, rows in enumerate(batches):
        _land(spark, landing, rows, LOG_SCHEMA, i)
    out = fetch_log_stream.run_to_end(spark, landing, os.path.join(run, "store"),
                                      os.path.join(run, "ckpt"))
    whole = spark.createDataFrame([r for b in batches for r in b], LOG_SCHEMA)
    want = sorted(tuple(r) for r in px.fetch_log_stats(whole).collect())
    got = sorted(tuple(r) for r in out.select("host", "total", "err_total", "flag",
                                              "error_info", "time").collect())
    assert got == want
    assert dict((r[0], r[1]) for r in got) == {"h": 4, "g": 4}
    store = os.path.join(run, "store")
    last = commits.latest_batch(spark, store)
    fetch_log_stream.apply_batch(spark, spark.createDataFrame(batches[2], LOG_SCHEMA), last,
                                 store)
    again = sorted(tuple(r) for r in fetch_log_stream.current_rollup(spark, store).collect())
    assert again == want
