"""Serving and dimension jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import dimensions as dim
from shelfwise.operators import serving as sv
from shelfwise.session import new_run_dir
from shelfwise.sources.saved_lists import parse_saved_lists
from shelfwise.sources.tables import read_table, write_snapshot


def _history(spark, root):
    return sv.user_history(read_table(spark, root, "rating"), read_table(spark, root, "book"),
                           read_table(spark, root, "reader"))


def user_history_pages(spark: SparkSession, root: str) -> DataFrame:
    """Reading-history rows; the per-user documents (``readedBook``) are exported too."""
    run = new_run_dir(spark, "user_history_pages")
    rows = write_snapshot(_history(spark, root), f"{run}/rows")
    sv.write_documents(sv.history_documents(rows), f"{run}/readedBook")
    return rows


def export_user_json(spark: SparkSession, root: str) -> DataFrame:
    """Reading-history documents, written one line per user and returned read back."""
    docs = sv.history_documents(_history(spark, root))
    path = f"{new_run_dir(spark, 'export_user_json')}/readedBook"
    docs.write.parquet(path)
    written = spark.read.parquet(path)
    sv.write_documents(written, f"{path}-text")
    return written


def stored_rec_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions with covers; the per-user documents (``recdBooks``) are exported
    too."""
    rows = sv.stored_recs_enriched(read_table(spark, root, "pred"),
                                   read_table(spark, root, "book"),
                                   read_table(spark, root, "reader"))
    run = new_run_dir(spark, "stored_rec_pages")
    rows = write_snapshot(rows, f"{run}/rows")
    sv.write_documents(sv.recommendation_documents(rows), f"{run}/recdBooks")
    return rows


def read_saved_lists(spark: SparkSession, root: str) -> DataFrame:
    return parse_saved_lists(read_table(spark, root, "saved_list"))


def saved_list_pages(spark: SparkSession, root: str) -> DataFrame:
    lists = read_table(spark, root, "saved_list")
    return sv.saved_list_entries_enriched(parse_saved_lists(lists), lists,
                                          read_table(spark, root, "book"))


def build_user_dim(spark: SparkSession, root: str) -> DataFrame:
    users = dim.build_user_dim(read_table(spark, root, "rating"),
                               read_table(spark, root, "reader"))
    return write_snapshot(users, f"{new_run_dir(spark, 'build_user_dim')}/reader")


def user_id_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rating user ids re-derived from names; the whole table is a new snapshot."""
    rating = dim.backfill_user_ids(read_table(spark, root, "rating"),
                                   read_table(spark, root, "reader"))
    snap = write_snapshot(rating, f"{new_run_dir(spark, 'user_id_backfill')}/rating")
    return snap.select("id", "user_id")


# Reference SQL (DuckDB) stating what the jobs above return.
USER_HISTORY_PAGES_SQL = """
SELECT r.id AS rating_id, r.user_id, r.book_id, r.rating, b.title, b.image
FROM rating r LEFT JOIN book b ON r.book_id = b.book_id
WHERE r.user_id IN (SELECT user_id FROM reader)
"""
STORED_REC_PAGES_SQL = """
SELECT p.id AS pred_id, p.user_id, p.book_id, p.rating, b.title, b.image
FROM pred p LEFT JOIN book b ON p.book_id = b.book_id
WHERE p.user_id IN (SELECT user_id FROM reader)
"""
BUILD_USER_DIM_SQL = """
WITH n AS (SELECT DISTINCT user_name FROM rating WHERE user_name IS NOT NULL
           AND user_name NOT IN (SELECT user_name FROM reader WHERE user_name IS NOT NULL))
SELECT user_id, user_name FROM reader
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) FROM reader) + row_number() OVER (ORDER BY user_name),
       user_name FROM n
"""
USER_ID_BACKFILL_SQL = """
SELECT r.id, coalesce(m.uid, r.user_id) AS user_id
FROM rating r LEFT JOIN (SELECT user_name, max(user_id) AS uid FROM reader
                         WHERE user_name IS NOT NULL GROUP BY user_name) m
  ON r.user_name = m.user_name
"""
_TRIM = "regexp_replace({x}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"
_AFTER_COLON = _TRIM.format(x="substr(l, instr(l, ':') + 1)")
_BRACKET = "string_split(regexp_replace(l, '[\\[\\]()]', '', 'g'), ',')"
READ_SAVED_LISTS_SQL = f"""
WITH lines AS (
  SELECT list_id, list_transform(regexp_split_to_array(body, '\\r?\\n'),
                                 lambda x: {_TRIM.format(x='x')}) AS ls FROM saved_list),
entries AS (
  SELECT list_id, list_filter(list_transform(ls, lambda l: CASE
      WHEN contains(l, ':') THEN {{'book_id': CASE WHEN regexp_full_match({_AFTER_COLON},
          '[+-]?[0-9]+') THEN TRY_CAST({_AFTER_COLON} AS BIGINT) END,
          'score': CAST(NULL AS DOUBLE)}}
      WHEN starts_with(l, '[') OR starts_with(l, '(') THEN {{
          'book_id': CASE WHEN regexp_full_match({_TRIM.format(x=_BRACKET + '[1]')},
              '[+-]?[0-9]+') THEN TRY_CAST({_TRIM.format(x=_BRACKET + '[1]')} AS BIGINT) END,
          'score': CASE WHEN regexp_full_match(coalesce({_TRIM.format(x=_BRACKET + '[2]')}, ''),
              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST({_TRIM.format(x=_BRACKET + '[2]')} AS DOUBLE) END}}
      ELSE {{'book_id': CAST(NULL AS BIGINT), 'score': CAST(NULL AS DOUBLE)}} END),
    lambda e: e.book_id IS NOT NULL) AS es
  FROM lines),
numbered AS (SELECT list_id, es, unnest(generate_series(1, len(es))) AS pos FROM entries)
SELECT list_id, CAST(pos AS INTEGER) AS pos, es[pos].book_id AS book_id, es[pos].score AS score
FROM numbered
"""
SAVED_LIST_PAGES_SQL = f"""
SELECT e.list_id, s.user_id, e.pos, e.book_id, b.title, b.image, 5 AS rating
FROM ({READ_SAVED_LISTS_SQL}) e JOIN saved_list s USING (list_id)
LEFT JOIN book b ON e.book_id = b.book_id
"""
