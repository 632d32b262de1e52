"""Catalog jobs over a folder of tables (``book``, ``book_payload``, ``tag``).

Each function takes a session and the folder holding the tables and returns the
job's result. Jobs that publish a table write it as a new snapshot under the
shared folder and return the snapshot read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat
from shelfwise.session import new_run_dir
from shelfwise.sources.saved_lists import parse_saved_lists
from shelfwise.sources.tables import read_table, write_snapshot


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return cat.parse_payloads(read_table(spark, root, "book_payload"))


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every landed payload."""
    return cat.classify_payloads(read_table(spark, root, "book_payload"))


def parse_book_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed document fields of every payload with a body."""
    return cat.parsed_documents(_parsed(spark, root))


def flatten_payload_lists(spark: SparkSession, root: str) -> DataFrame:
    return cat.flatten_lists(_parsed(spark, root))


def clean_summaries(spark: SparkSession, root: str) -> DataFrame:
    return cat.clean_summaries(_parsed(spark, root))


def build_tag_dim(spark: SparkSession, root: str) -> DataFrame:
    """The tag table extended with new names, written as a new snapshot."""
    run = new_run_dir(spark, "build_tag_dim")
    parsed = write_snapshot(_parsed(spark, root), f"{run}/parsed")
    tags = cat.build_tag_dim(read_table(spark, root, "tag"), parsed)
    return write_snapshot(tags, f"{run}/tag")


def book_tag_bridge(spark: SparkSession, root: str) -> DataFrame:
    return cat.book_tag_bridge(read_table(spark, root, "book"), read_table(spark, root, "tag"))


def pending_books(spark: SparkSession, root: str, n: int = 4000,
                  after_id: int | None = None) -> DataFrame:
    return cat.pending_books(read_table(spark, root, "book"), n, after_id)


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return cat.status_counts(read_table(spark, root, "book"))


def reset_status(spark: SparkSession, root: str) -> DataFrame:
    """Title-less books back to pending; the whole table is written as a new snapshot."""
    book = cat.reset_status(read_table(spark, root, "book"), from_flags=[cat.NO_TITLE_FLAG])
    snap = write_snapshot(book, f"{new_run_dir(spark, 'reset_status')}/book")
    return snap.select("book_id", "flag")


def archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    archive = cat.archive_payloads(_parsed(spark, root))
    return write_snapshot(archive, f"{new_run_dir(spark, 'archive_payloads')}/archive")


def quarantine_payloads(spark: SparkSession, root: str) -> DataFrame:
    quarantine = cat.quarantine_payloads(_parsed(spark, root))
    return write_snapshot(quarantine, f"{new_run_dir(spark, 'quarantine_payloads')}/quarantine")


def book_base_info(spark: SparkSession, root: str) -> DataFrame:
    """Display fields of the books named in stored predictions."""
    return cat.book_base_info(read_table(spark, root, "book"), read_table(spark, root, "pred"))


def enrich(spark: SparkSession, book: DataFrame, payloads: DataFrame, tag: DataFrame,
           out_dir: str, archive: DataFrame | None = None,
           quarantine: DataFrame | None = None) -> dict[str, DataFrame]:
    """Batch enrichment: parse once, then tags, catalog merge, archive and quarantine.

    The parsed payloads are written once under ``out_dir`` and every step reads that
    table, so bodies are parsed a single time and a lost executor never re-parses
    more than its own share. Returns the new snapshots, read back.
    """
    parsed = write_snapshot(cat.parse_payloads(payloads), f"{out_dir}/parsed")
    decisions = cat.decisive_payloads(parsed, ["fetched_at"])
    return {
        "tag": write_snapshot(cat.build_tag_dim(tag, parsed), f"{out_dir}/tag"),
        "archive": write_snapshot(cat.archive_payloads(parsed, archive), f"{out_dir}/archive"),
        "quarantine": write_snapshot(cat.quarantine_payloads(parsed, quarantine),
                                     f"{out_dir}/quarantine"),
        "book": write_snapshot(cat.merge_catalog(book, decisions), f"{out_dir}/book"),
    }


def enrich_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The new book snapshot after merging every landed payload."""
    out = enrich(spark, read_table(spark, root, "book"), read_table(spark, root, "book_payload"),
                 read_table(spark, root, "tag"), new_run_dir(spark, "enrich_catalog"))
    return out["book"].select(*cat.BOOK_COLUMNS)


def archive_only(book: DataFrame, payloads: DataFrame, out_dir: str,
                 archive: DataFrame | None = None) -> dict[str, DataFrame]:
    """Archive-only enrichment: store pending books' latest usable bodies for later loading.

    Writes ``latest`` (this run's bodies), ``archive`` (merged with an earlier one) and the
    new ``book`` table under ``out_dir``, and returns them read back.
    """
    latest = write_snapshot(cat.latest_usable_payloads(book, payloads), f"{out_dir}/latest")
    return {"latest": latest,
            "archive": write_snapshot(latest if archive is None else cat.merge_archive(archive, latest), f"{out_dir}/archive"),
            "book": write_snapshot(cat.mark_archived(book, latest), f"{out_dir}/book")}


def archive_pending_books(spark: SparkSession, root: str) -> DataFrame:
    """Every book's flag after archive-only enrichment, with the body archived in this run."""
    out = archive_only(read_table(spark, root, "book"), read_table(spark, root, "book_payload"),
                       new_run_dir(spark, "archive_pending_books"))
    return out["book"].select("book_id", "flag").join(out["latest"], "book_id", "left")


def load_archive(book: DataFrame, archive: DataFrame, tag: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Load an archive into the catalog: new ``book`` and ``tag`` tables under ``out_dir``."""
    parsed = write_snapshot(cat.parse_payloads(archive), f"{out_dir}/parsed")
    of_books = parsed.join(book.where(F.col("flag").isin(cat.PENDING, cat.ARCHIVED)), "book_id", "left_semi")
    return {"tag": write_snapshot(cat.build_tag_dim(tag, of_books), f"{out_dir}/tag"),
            "book": write_snapshot(cat.load_archived(book, parsed), f"{out_dir}/book")}


def register_missing_books(spark: SparkSession, root: str) -> DataFrame:
    """The book table with pending rows for books that ratings, predictions or lists name."""
    named = (read_table(spark, root, "rating").select("book_id")
             .unionByName(read_table(spark, root, "pred").select("book_id"))
             .unionByName(parse_saved_lists(read_table(spark, root, "saved_list")).select("book_id")))
    book = cat.register_missing(read_table(spark, root, "book"), named)
    return write_snapshot(book, f"{new_run_dir(spark, 'register_missing_books')}/book").select(*cat.BOOK_COLUMNS)


# Reference SQL (DuckDB) stating what the jobs above return.
_TEXT_KEYS = ["title", "origin_title", "alt_title", "alt", "author_intro", "publisher",
              "pubdate", "pages", "price", "image", "summary", "catalog"]
_BAD_SHAPE_SQL = " OR ".join(
    [f"coalesce(json_type(body, '$.{k}') NOT IN ('ARRAY', 'NULL'), false)"
     for k in ("author", "translator", "tags")]
    + ["coalesce(json_type(body, '$.series') NOT IN ('OBJECT', 'NULL'), false)"]
    + [f"coalesce(json_type(body, '$.{k}') IN ('ARRAY', 'OBJECT'), false)" for k in _TEXT_KEYS]
    + ["(json_type(body, '$.tags') = 'ARRAY' AND coalesce(list_bool_or(list_transform("
       "json_extract(body, '$.tags[*]'), lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))),"
       " false))"])
CLASSIFIED_SQL = f"""
SELECT *, CASE WHEN body IS NULL THEN 'fetch_error'
               WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
               WHEN {_BAD_SHAPE_SQL} THEN 'malformed'
               WHEN coalesce(json_type(body, '$.title'), 'NULL') = 'NULL' THEN 'no_title'
               ELSE 'ok' END AS outcome
FROM book_payload
"""
ARCHIVE_PENDING_BOOKS_SQL = f"""
WITH p AS (SELECT book_id, arg_max(body, fetched_at) AS body, max(fetched_at) AS fetched_at
           FROM ({CLASSIFIED_SQL}) WHERE outcome IN ('ok', 'no_title') GROUP BY book_id)
SELECT b.book_id, CASE WHEN flag = 0 AND p.body IS NOT NULL THEN 2 ELSE flag END AS flag,
       CASE WHEN flag = 0 THEN p.body END AS body, CASE WHEN flag = 0 THEN p.fetched_at END AS fetched_at
FROM book b LEFT JOIN p USING (book_id)
"""
CLASSIFY_PAYLOADS_SQL = f"SELECT book_id, file_name, fetched_at, outcome FROM ({CLASSIFIED_SQL})"


def _joined_list_sql(path: str) -> str:
    return (f"coalesce(array_to_string(list_transform(json_extract(body, '{path}'), "
            f"lambda e: coalesce(json_extract_string(e, '$'), 'null')), ','), '')")


_TAG_NAMES_SQL = ("coalesce(array_to_string(list_transform(json_extract(body, '$.tags[*]'), "
                  "lambda e: coalesce(json_extract_string(e, '$.name'), 'null')), ','), '')")
_CLEAN_SUMMARY_SQL = ("regexp_replace(CASE WHEN length(s) > 10000 THEN left(s, 9990) || '......'"
                      " ELSE s END, '[\\x{10000}-\\x{10FFFF}]', '#emoji#', 'g')")
FLATTEN_PAYLOAD_LISTS_SQL = f"""
SELECT book_id, fetched_at, {_joined_list_sql('$.author[*]')} AS author,
       {_joined_list_sql('$.translator[*]')} AS translator, {_TAG_NAMES_SQL} AS tags
FROM ({CLASSIFIED_SQL}) WHERE outcome = 'ok'
"""
CLEAN_SUMMARIES_SQL = f"""
SELECT book_id, fetched_at, {_CLEAN_SUMMARY_SQL} AS summary
FROM (SELECT *, json_extract_string(body, '$.summary') AS s FROM ({CLASSIFIED_SQL}))
WHERE outcome = 'ok' AND s IS NOT NULL
"""
ARCHIVE_PAYLOADS_SQL = f"""
WITH d AS (SELECT * FROM ({CLASSIFIED_SQL}) WHERE outcome IN ('ok', 'no_title')),
f AS (SELECT book_id, arg_min(outcome, fetched_at) AS outcome,
             arg_min_null(body, fetched_at) AS body, min(fetched_at) AS fetched_at
      FROM d GROUP BY book_id)
SELECT book_id, body, fetched_at FROM f WHERE outcome = 'ok'
"""
QUARANTINE_PAYLOADS_SQL = f"""
SELECT book_id, arg_max_null(body, fetched_at) AS body, max(fetched_at) AS fetched_at
FROM ({CLASSIFIED_SQL}) WHERE outcome = 'no_title' GROUP BY book_id
"""
STATUS_COUNTS_SQL = "SELECT flag, count(flag) AS total FROM book GROUP BY flag"
PENDING_BOOKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY book_id) AS INTEGER) AS rank, book_id, title
FROM book WHERE flag = 0 ORDER BY book_id LIMIT 4000
"""
RESET_STATUS_SQL = "SELECT book_id, CASE WHEN flag = 3 THEN 0 ELSE flag END AS flag FROM book"
BOOK_TAG_BRIDGE_SQL = """
SELECT DISTINCT b.book_id, t.id AS tag_id
FROM (SELECT book_id, unnest(string_split(tags, ',')) AS name FROM book
      WHERE flag = 1 AND tags <> '') b
JOIN tag t ON t.name = b.name
"""
BOOK_BASE_INFO_SQL = """
SELECT book_id, title, author, tags, translator FROM book
WHERE book_id IN (SELECT book_id FROM pred WHERE book_id IS NOT NULL)
"""
_TAG_ELEMENTS_SQL = f"""
SELECT book_id, fetched_at, pos, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.title') AS title
FROM (SELECT book_id, fetched_at, unnest(json_extract(body, '$.tags[*]')) AS e,
             unnest(generate_series(1, CAST(json_array_length(body, '$.tags') AS BIGINT))) AS pos
      FROM ({CLASSIFIED_SQL}) WHERE outcome = 'ok' AND json_type(body, '$.tags') = 'ARRAY')
"""
BUILD_TAG_DIM_SQL = f"""
WITH c AS (SELECT name, arg_min_null(title, (fetched_at, book_id, pos)) AS title
           FROM ({_TAG_ELEMENTS_SQL}) WHERE name IS NOT NULL GROUP BY name),
n AS (SELECT * FROM c WHERE name NOT IN (SELECT name FROM tag WHERE name IS NOT NULL))
SELECT id, name, title FROM tag
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM tag) + row_number() OVER (ORDER BY name) AS id,
       name, title FROM n
"""
ENRICH_CATALOG_SQL = f"""
WITH d AS (SELECT * FROM ({CLASSIFIED_SQL}) WHERE outcome IN ('ok', 'no_title')),
f AS (SELECT book_id, arg_min(outcome, fetched_at) AS outcome,
             arg_min_null(body, fetched_at) AS body FROM d GROUP BY book_id),
v AS (SELECT book_id, outcome,
             {', '.join(f"json_extract_string(body, '$.{k}') AS {k}" for k in
                        ['title', 'publisher', 'pubdate', 'pages', 'price', 'image',
                         'author_intro', 'catalog'])},
             {_joined_list_sql('$.author[*]')} AS author,
             {_joined_list_sql('$.translator[*]')} AS translator,
             {_TAG_NAMES_SQL} AS tags,
             (SELECT {_CLEAN_SUMMARY_SQL} FROM (SELECT json_extract_string(body, '$.summary') AS s))
                 AS summary
      FROM f)
SELECT b.book_id,
       CAST(CASE WHEN b.flag = 0 AND v.outcome = 'ok' THEN 1
                 WHEN b.flag = 0 AND v.outcome = 'no_title' THEN 3 ELSE b.flag END AS INTEGER)
           AS flag,
       {', '.join(
           f"CASE WHEN b.flag = 0 AND v.outcome = 'ok' THEN "
           + (f"v.{k}" if k in ('author', 'translator', 'tags') else f"coalesce(v.{k}, b.{k})")
           + f" ELSE b.{k} END AS {k}"
           for k in ['title', 'author', 'translator', 'pubdate', 'price', 'tags', 'publisher',
                     'image', 'author_intro', 'pages', 'summary', 'catalog'])}
FROM book b LEFT JOIN v USING (book_id)
"""
