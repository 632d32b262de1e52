"""Saved top-N list files: ``[book_id,score]``, ``(book_id,score)`` or `` rank :book_id``.

Each list body is split into lines and parsed with array functions, so entry
positions come from the array index and parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import bigint_or_null, trim_blanks


# A decimal number with an optional exponent, as small scores are often written.
SCORE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _entry(line):
    """(book_id, score) of one trimmed line; book_id null when the line is skipped."""
    # Text after the first colon (substring_index with -1 would take the last one).
    after_colon = trim_blanks(F.substring(line, F.instr(line, ":") + 1, F.length(line)))
    bracketed = line.startswith("[") | line.startswith("(")
    inner = F.split(F.regexp_replace(line, "[\\[\\]()]", ""), ",", -1)
    bracket_id = trim_blanks(F.get(inner, 0))
    written = trim_blanks(F.get(inner, 1))
    bracket_score = F.when(written.rlike(SCORE), written.try_cast("double"))
    book_id = (F.when(line.contains(":"), bigint_or_null(after_colon))
               .when(bracketed, bigint_or_null(bracket_id)))
    score = F.when(~line.contains(":") & bracketed, bracket_score)
    return F.struct(book_id.alias("book_id"), score.cast("double").alias("score"))


def parse_saved_lists(lists: DataFrame) -> DataFrame:
    """One row per kept entry: list_id, pos (1-based among kept entries), book_id, score."""
    lines = F.transform(F.split(F.col("body"), "\\r?\\n", -1), trim_blanks)
    entries = F.filter(F.transform(lines, _entry), lambda e: e["book_id"].isNotNull())
    return (lists.select("list_id", F.posexplode(entries).alias("_i", "_e"))
            .select("list_id", (F.col("_i") + 1).cast("int").alias("pos"),
                    F.col("_e.book_id").alias("book_id"), F.col("_e.score").alias("score")))


def read_saved_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved list files as ``(list_id, body)``, the list id being the file name stem."""
    files = spark.read.text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    return files.select(
        F.regexp_extract(name, "^([0-9]+)", 1).try_cast("bigint").alias("list_id"),
        F.col("value").alias("body")).where(F.col("list_id").isNotNull())
