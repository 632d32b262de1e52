"""Landed payload files: one ``<book_id>.txt`` response per fetched book.

Files are read whole and in parallel; the book id comes from the file name and the
fetch time from the file's modification time, both from the ``_metadata`` column.
A zero-byte file yields no row, so its book stays pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAYLOAD_NAME = "^([0-9]+)\\.txt$"


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(book_id, body, fetched_at)`` for every non-empty ``<integer>.txt`` file."""
    files = (spark.read.option("pathGlobFilter", "*.txt")
             .option("recursiveFileLookup", "true").text(folder, wholetext=True))
    name = F.col("_metadata.file_name")
    return (files.where(name.rlike(PAYLOAD_NAME))
            .select(F.regexp_extract(name, PAYLOAD_NAME, 1).cast("bigint").alias("book_id"),
                    F.col("value").alias("body"),
                    F.col("_metadata.file_modification_time").alias("fetched_at")))
