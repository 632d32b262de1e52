"""Catalog enrichment: classify landed payloads, clean their fields, merge them into
pending catalog rows, extend the tag dimension, archive and quarantine bodies.

Only books with ``flag = 0`` change. Per book, the earliest decisive payload ('ok'
or 'no_title') decides; the choice is a ``min_by`` aggregate, which combines map-side
so a book fetched many times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import payload_json as pj
from shelfwise.functions.text import clean_summary
from shelfwise.operators.dimensions import extend_with_new_names
from shelfwise.session import spread_for_cpu

# Book status flags.
PENDING, ENRICHED, ARCHIVED, NO_TITLE_FLAG, DISABLED = 0, 1, 2, 3, 4

BOOK_COLUMNS = ["book_id", "flag", "title", "author", "translator", "pubdate", "price", "tags",
                "publisher", "image", "author_intro", "pages", "summary", "catalog"]
# Scalar fields copied from an accepted document when present.
COPIED_FIELDS = ["title", "publisher", "pubdate", "pages", "price", "image", "author_intro",
                 "catalog"]
DECISIVE = [pj.OK, pj.NO_TITLE]


def _parsed_variant(payloads: DataFrame) -> DataFrame:
    """Payloads with their body parsed once into the ``_doc`` column.

    Parsing is CPU-heavy per row, so an input with fewer partitions than cores is
    spread over all of them first; large inputs already have many partitions.
    Documents may repeat a key, of which the last one counts.

    ``stack`` passes each row on as it is. Spark moves filters below computed columns and
    repeats the computation for every mention of them, but it never moves one below ``stack``.
    So a filter on the outcome doesn't parse a body again for each check of its shape.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = spread_for_cpu(payloads).withColumn("_listed", pj.parse_listed(F.col("body")))
    return listed.select("*", F.stack(F.lit(1), pj.only_object(F.col("_listed"))).alias("_doc")).drop("_listed")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse every payload once: its outcome, a corrupt flag and the typed fields."""
    keep = [c for c in payloads.columns if c != "body"]
    doc = _parsed_variant(payloads)
    labelled = doc.withColumn("outcome", pj.outcome(F.col("body"), F.col("_doc")))
    corrupt = F.col("outcome") == pj.MALFORMED
    no_fields = corrupt | F.col("body").isNull()
    exact = labelled.withColumn("_exact", F.try_parse_json(pj.quote_numbers(F.col("body"))))
    return exact.select(*keep, "body", "outcome", corrupt.alias("corrupt"),
                        *pj.document_columns(F.col("_exact"), no_fields))


def with_outcome(payloads: DataFrame) -> DataFrame:
    """Payloads with their ``outcome`` label."""
    return _parsed_variant(payloads).withColumn("outcome", pj.outcome(F.col("body"), F.col("_doc"))).drop("_doc")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload with its outcome label."""
    return with_outcome(payloads).select("book_id", "file_name", "fetched_at", "outcome")


def parsed_documents(parsed: DataFrame) -> DataFrame:
    """The typed document of each payload with a body (corrupt ones all null)."""
    fields = [name for name, _ in pj.DOCUMENT_FIELDS]
    return parsed.where(F.col("body").isNotNull()).select("book_id", "fetched_at", "corrupt",
                                                          *fields)


def flatten_lists(parsed: DataFrame) -> DataFrame:
    """Comma-joined author, translator and tag-name strings of accepted documents."""
    return parsed.where(F.col("outcome") == pj.OK).select(
        "book_id", "fetched_at",
        pj.join_list(F.col("author")).alias("author"),
        pj.join_list(F.col("translator")).alias("translator"),
        pj.join_tag_names(F.col("tags")).alias("tags"))


def clean_summaries(parsed: DataFrame) -> DataFrame:
    """Truncated and masked summaries of accepted documents that have one."""
    return (parsed.where((F.col("outcome") == pj.OK) & F.col("summary").isNotNull())
            .select("book_id", "fetched_at", clean_summary(F.col("summary")).alias("summary")))


def decisive_payloads(parsed: DataFrame, order_cols: list[str]) -> DataFrame:
    """Per book, the first decisive payload by ``order_cols`` with its catalog values."""
    values = F.struct(
        F.col("outcome"), F.col("fetched_at"),
        *[F.col(c) for c in COPIED_FIELDS],
        pj.join_list(F.col("author")).alias("author"),
        pj.join_list(F.col("translator")).alias("translator"),
        pj.join_tag_names(F.col("tags")).alias("tags"),
        clean_summary(F.col("summary")).alias("summary"))
    order = F.struct(*[F.col(c) for c in order_cols])
    return (parsed.where(F.col("outcome").isin(DECISIVE))
            .groupBy("book_id").agg(F.min_by(values, order).alias("d"))
            .select("book_id", "d.*"))


def merge_catalog(book: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply each pending book's deciding payload; never insert, never touch others."""
    d = decisions.select("book_id", *[F.col(c).alias(f"_d_{c}") for c in decisions.columns
                                      if c != "book_id"])
    joined = book.join(d, "book_id", "left")
    pending = (F.col("flag") == PENDING) & F.col("_d_outcome").isNotNull()
    ok = pending & (F.col("_d_outcome") == pj.OK)
    no_title = pending & (F.col("_d_outcome") == pj.NO_TITLE)
    out = []
    for c in BOOK_COLUMNS:
        if c == "book_id":
            out.append(F.col(c))
        elif c == "flag":
            out.append(F.when(ok, F.lit(ENRICHED)).when(no_title, F.lit(NO_TITLE_FLAG))
                       .otherwise(F.col("flag")).cast("int").alias("flag"))
        elif c in ("author", "translator", "tags"):
            out.append(F.when(ok, F.col(f"_d_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(ok, F.coalesce(F.col(f"_d_{c}"), F.col(c))).otherwise(F.col(c))
                       .alias(c))
    return joined.select(*out)


def tag_candidates(parsed: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per tag name of accepted documents with the title of its first use."""
    elems = (parsed.where(F.col("outcome") == pj.OK)
             .select(*order_cols, "book_id", F.posexplode("tags").alias("pos", "t"))
             .where(F.col("t.name").isNotNull()))
    order = F.struct(*[F.col(c) for c in order_cols], F.col("book_id"), F.col("pos"))
    return (elems.groupBy(F.col("t.name").alias("name"))
            .agg(F.min_by(F.col("t.title"), order).alias("title")))


def build_tag_dim(tag: DataFrame, parsed: DataFrame, order_cols=("fetched_at",)) -> DataFrame:
    """Existing tags unchanged plus new names with ids max + 1, ... in name order."""
    return extend_with_new_names(tag.select("id", "name", "title"),
                                 tag_candidates(parsed, list(order_cols)),
                                 id_col="id", name_col="name")


def archive_payloads(parsed: DataFrame, archive: DataFrame | None = None,
                     order_cols=("fetched_at",)) -> DataFrame:
    """One raw body per book whose first decisive payload is 'ok'; existing rows win."""
    order = F.struct(*[F.col(c) for c in order_cols])
    first = (parsed.where(F.col("outcome").isin(DECISIVE))
             .groupBy("book_id")
             .agg(F.min_by(F.struct("outcome", "body", "fetched_at"), order).alias("p"))
             .where(F.col("p.outcome") == pj.OK)
             .select("book_id", "p.body", "p.fetched_at"))
    if archive is None:
        return first
    return archive.select("book_id", "body", "fetched_at").unionByName(
        first.join(archive.select("book_id"), "book_id", "left_anti"))


def latest_usable_payloads(book: DataFrame, payloads: DataFrame) -> DataFrame:
    """The latest usable body of every pending book: ``book_id, body, fetched_at``.

    A body is usable if it is a book document, with a title or without. Only payloads of
    pending books are parsed. Copies of a payload change nothing.
    """
    pending = book.where(F.col("flag") == PENDING).select("book_id")
    usable = with_outcome(payloads.join(pending, "book_id", "left_semi")).where(F.col("outcome").isin(DECISIVE))
    return _newest(usable)


def _newest(bodies: DataFrame) -> DataFrame:
    return (bodies.groupBy("book_id").agg(F.max_by(F.struct("body", "fetched_at"), "fetched_at").alias("p"))
            .select("book_id", "p.body", "p.fetched_at"))


def merge_archive(archive: DataFrame, latest: DataFrame) -> DataFrame:
    """One body for each book, the newest of both; merging again changes nothing."""
    return _newest(archive.select("book_id", "body", "fetched_at").unionByName(latest))


def mark_archived(book: DataFrame, archived: DataFrame) -> DataFrame:
    """The book table with the flag of the pending books in ``archived`` set to archived."""
    ids = archived.select("book_id", F.lit(True).alias("_archived"))
    flag = F.when((F.col("flag") == PENDING) & F.col("_archived"), ARCHIVED).otherwise(F.col("flag")).cast("int")
    return book.join(ids, "book_id", "left").select(*[flag.alias(c) if c == "flag" else c for c in book.columns])


def load_archived(book: DataFrame, parsed_archive: DataFrame) -> DataFrame:
    """The book table after loading archived bodies into pending and archived books.

    ``parsed_archive`` is the archive after ``parse_payloads``. A body without a title marks
    its book as such; all other books stay as they are, so loading again changes nothing.
    """
    ids = parsed_archive.where(F.col("outcome").isin(DECISIVE)).select("book_id", F.lit(True).alias("_loaded"))
    reopened = F.when((F.col("flag") == ARCHIVED) & F.col("_loaded"), PENDING).otherwise(F.col("flag"))
    return merge_catalog(book.join(ids, "book_id", "left").withColumn("flag", reopened).drop("_loaded"),
                         decisive_payloads(parsed_archive, ["fetched_at"]))


def register_missing(book: DataFrame, ids: DataFrame) -> DataFrame:
    """The book table plus a pending row for every non-null ``book_id`` in ``ids`` that it lacks."""
    missing = (ids.select(F.col("book_id").cast("bigint").alias("book_id")).where("book_id is not null").distinct()
               .join(book.select("book_id"), "book_id", "left_anti"))
    return book.unionByName(missing.withColumn("flag", F.lit(PENDING)), allowMissingColumns=True)


def quarantine_payloads(parsed: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """The latest title-less body per book; a later payload replaces an earlier row."""
    rows = parsed.where(F.col("outcome") == pj.NO_TITLE).select("book_id", "body", "fetched_at")
    if quarantine is not None:
        rows = quarantine.select("book_id", "body", "fetched_at").unionByName(rows)
    return (rows.groupBy("book_id")
            .agg(F.max_by(F.struct("body", "fetched_at"), F.col("fetched_at")).alias("q"))
            .select("book_id", "q.body", "q.fetched_at"))


def pending_books(book: DataFrame, n: int = 4000, after_id: int | None = None) -> DataFrame:
    """The n smallest pending book ids, ranked; a null flag is not pending."""
    rows = book.where(F.col("flag") == PENDING)
    if after_id is not None:
        rows = rows.where(F.col("book_id") > F.lit(after_id))
    top = rows.select("book_id", "title").orderBy("book_id").limit(n)
    # At most n rows reach this window, so one partition is fine.
    return top.select(F.row_number().over(Window.orderBy("book_id")).alias("rank"),
                      "book_id", "title")


def status_counts(book: DataFrame) -> DataFrame:
    """Books per status flag; ``count(flag)`` makes the null group report 0."""
    return book.groupBy("flag").agg(F.count("flag").alias("total"))


def reset_status(df: DataFrame, from_flags: list[int] | None = None, to: int = PENDING,
                 all_but: int | None = None, flag_col: str = "flag") -> DataFrame:
    """Bulk status update returning the whole table.

    ``from_flags`` resets those flags; ``all_but`` resets every non-null flag other
    than that one (``flag != x`` is not true for a null flag). With neither, every
    row is reset.
    """
    flag = F.col(flag_col)
    if from_flags is not None:
        hit = flag.isin(from_flags)
    elif all_but is not None:
        hit = flag != F.lit(all_but)
    else:
        hit = F.lit(True)
    new = F.when(hit, F.lit(to)).otherwise(flag).cast("int")
    return df.select(*[new.alias(c) if c == flag_col else F.col(c) for c in df.columns])


def book_tag_bridge(book: DataFrame, tag: DataFrame) -> DataFrame:
    """Distinct (book_id, tag_id) pairs of enriched books whose tag names match exactly."""
    pieces = (book.where((F.col("flag") == ENRICHED) & (F.col("tags") != ""))
              .select("book_id", F.explode(F.split("tags", ",", -1)).alias("name"))
              .distinct())
    return (pieces.join(tag.select(F.col("id").alias("tag_id"), "name"), "name")
            .select("book_id", "tag_id").distinct())


def book_base_info(book: DataFrame, ids: DataFrame) -> DataFrame:
    """Five display columns of the books named in ``ids`` (a ``book_id`` column)."""
    wanted = ids.select("book_id").where(F.col("book_id").isNotNull())
    return (book.join(wanted, "book_id", "left_semi")
            .select("book_id", "title", "author", "tags", "translator"))
