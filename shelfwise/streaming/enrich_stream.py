"""Continuous catalog enrichment on Structured Streaming.

Payload files are read as a stream in arrival order. A book changes only while it is
pending, so its fate is fixed by its first decisive payload ('ok' or 'no_title') to
arrive (by ``landed_at``, then ``fetched_at``). Each micro-batch is parsed once and
writes only what it adds, under paths named by the batch:

* ``first``: the first decisive payload of every book seen decisive for the first
  time (found by an anti-join on the book id alone);
* ``archive``: the accepted bodies among those, appended (existing rows always win);
* ``quarantine``: the batch's latest title-less body per book (the latest one over
  all batches wins when read);
* ``tag``: the tag dimension extended with the batch's new names (a dimension, so it
  is rewritten whole).

A commit marker naming these paths is written last; a batch whose marker exists is
skipped when delivered again, and a restart resumes from the stream checkpoint. The
catalog snapshot is the stored book table merged with every committed first decisive
payload of a pending book. Its cost is one merge when read, not a rewrite per batch.
No watermark is needed, because the state is these committed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import catalog as cat
from shelfwise.streaming import commits

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("book_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])
ARRIVAL_ORDER = ["landed_at", "fetched_at"]
DELTA_TABLES = ("first", "archive", "quarantine")


def _committed(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """The union of one delta table over every committed batch, or None."""
    markers = commits.all_markers(spark, store)
    paths = [p for name, p in markers if name == table]
    return spark.read.parquet(*paths) if paths else None


def _first_decisive(parsed: DataFrame) -> DataFrame:
    """Per book, the first decisive payload of this batch in arrival order."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    cols = [c for c in parsed.columns if c != "book_id"]
    return (parsed.where(F.col("outcome").isin(cat.DECISIVE))
            .groupBy("book_id")
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_p"))
            .select("book_id", "_p.*"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                book: DataFrame, tag: DataFrame) -> None:
    """Apply one micro-batch of payloads and commit what it adds."""
    if commits.is_committed(spark, store, batch_id):
        return
    paths = {t: commits.attempt_path(store, t, batch_id) for t in DELTA_TABLES + ("tag",)}
    parsed_path = commits.attempt_path(store, "parsed", batch_id)
    # Parsed once; every step below reads the written table.
    cat.parse_payloads(batch).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    seen = _committed(spark, store, "first")
    first = _first_decisive(parsed)
    if seen is not None:
        first = first.join(seen.select("book_id"), "book_id", "left_anti")
    first.write.parquet(paths["first"])
    first = spark.read.parquet(paths["first"])
    (first.where(F.col("outcome") == "ok").select("book_id", "body", "fetched_at")
     .write.parquet(paths["archive"]))
    cat.quarantine_payloads(parsed).write.parquet(paths["quarantine"])
    current_tag = commits.read_latest(spark, store, "tag")
    tags = cat.build_tag_dim(current_tag if current_tag is not None else tag, parsed,
                             ARRIVAL_ORDER)
    tags.write.parquet(paths["tag"])
    commits.commit(spark, store, batch_id, paths)


def current_book(spark: SparkSession, store: str, book: DataFrame) -> DataFrame:
    """The catalog after every committed batch: pending books take their first decisive
    payload; every other row is unchanged."""
    first = _committed(spark, store, "first")
    if first is None:
        return book
    return cat.merge_catalog(book, cat.decisive_payloads(first, ARRIVAL_ORDER))


def current_archive(spark: SparkSession, store: str) -> DataFrame | None:
    return _committed(spark, store, "archive")


def current_quarantine(spark: SparkSession, store: str) -> DataFrame | None:
    rows = _committed(spark, store, "quarantine")
    return None if rows is None else cat.quarantine_payloads(
        rows.withColumn("outcome", F.lit("no_title")))


def start(spark: SparkSession, payload_dir: str, book: DataFrame, tag: DataFrame, store: str,
          checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the enrichment stream; returns the ``StreamingQuery``.

    With ``available_now`` the query processes everything that has landed and stops;
    otherwise it keeps running until ``stop()`` is called.
    """
    stream = (spark.readStream.schema(PAYLOAD_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(payload_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: apply_batch(spark, df, bid, store, book, tag))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(spark: SparkSession, payload_dir: str, book: DataFrame, tag: DataFrame,
               store: str, checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Process all landed payloads, stop, and return the catalog snapshot, written once
    under the store."""
    query = start(spark, payload_dir, book, tag, store, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return write_book_snapshot(spark, store, book)


def write_book_snapshot(spark: SparkSession, store: str, book: DataFrame) -> DataFrame:
    """Write the catalog after the newest committed batch, and a marker that names it last.

    Readers find it with ``latest_book_snapshot``. A snapshot that is there already for that
    batch is returned as it is, and one without a marker is never seen.
    """
    snapshots, batch_id = f"{store}/snapshots", commits.latest_batch(spark, store) or 0
    if not commits.is_committed(spark, snapshots, batch_id):
        path = commits.attempt_path(store, "book", batch_id)
        current_book(spark, store, book).write.parquet(path)
        commits.commit(spark, snapshots, batch_id, {"book": path})
    return latest_book_snapshot(spark, store)


def latest_book_snapshot(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest catalog snapshot with a marker, or None before the first one."""
    return commits.read_latest(spark, f"{store}/snapshots", "book")
