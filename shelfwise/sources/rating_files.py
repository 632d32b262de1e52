"""Rating export files of any size, in both formats, read in splits.

Spark cuts a large text file into splits and reads them side by side, so nobody knows a
line's number while reading it. Each line is therefore stored with the start of its split
and a running number. Counting the stored lines of every split then tells how many lines
stand before it. Both come from the one stored copy, so lost tasks change no number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir
from shelfwise.sources import rating_lines as rl

#: Columns that tell where a line stands before it has a number.
PLACE = ("split_start", "row")


@dataclass
class LoadedRatings:
    """The typed ratings and the rejected lines of one load."""
    ratings: DataFrame
    rejects: DataFrame


def _without_scheme(path: Column) -> Column:
    return F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def _relative_name(spark: SparkSession, folder: str) -> Column:
    """A file's path below ``folder``, decoded from the address that Spark gives."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = system.makeQualified(path).toUri().getPath().rstrip("/")
    address = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return F.substring(F.url_decode(_without_scheme(address)), F.lit(len(base) + 2), F.length(address))


def scan_lines(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Lines of all files below ``folder`` whose names end in ``suffix``.

    Returns ``file_name`` (the path below the folder), ``split_start``, ``row`` (ascending
    within a split) and ``line``. Lines end at line feeds; a carriage return stays.
    """
    files = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{suffix}").text(folder))
    return files.select(_relative_name(spark, folder).alias("file_name"),
                        F.col("_metadata.file_block_start").alias("split_start"),
                        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))


def add_line_numbers(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace the place of some scanned lines by ``line_no``, which counts from 1 in each file.

    ``stored`` holds all scanned lines and must be a written table.
    """
    splits = stored.groupBy("file_name", "split_start").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n_lines"))
    before = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "split_start", "first_row",
                            F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("lines_before"))
    number = F.col("row") - F.col("first_row") + F.col("lines_before") + 1
    rest = [c for c in lines.columns if c not in ("file_name", *PLACE)]
    return lines.join(offsets, ["file_name", "split_start"]).select("file_name", number.alias("line_no"), *rest)


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines below ``folder`` as ``file_name, line_no, line``, for the line readers."""
    path = new_run_dir(spark, "text-lines")
    scan_lines(spark, folder).write.parquet(path)
    stored = spark.read.parquet(path)
    return add_line_numbers(stored, stored)


def load_rating_files(spark: SparkSession, folder: str, out_dir: str) -> LoadedRatings:
    """Load all ``.csv`` and ``.dat`` rating files below ``folder``; other files are ignored.

    Files are read once. Under ``out_dir``, which must not exist yet, ``ratings`` holds the
    typed rows (in its part ``accepted=true``) and ``rejects`` every other line with its
    file, line number and reason. Together they hold every line once.
    """
    checked = [rl.check_lines(scan_lines(spark, folder, fmt.suffix), fmt, place=PLACE) for fmt in (rl.CSV, rl.DAT)]
    accepted = F.col("reason").isNull()
    rows = checked[0].unionByName(checked[1], allowMissingColumns=True).withColumns(
        {"line": F.when(~accepted, F.col("line")), "accepted": accepted})
    rows.write.partitionBy("accepted").parquet(f"{out_dir}/ratings")
    schema = rows.select(*[c for c in rows.columns if c != "accepted"], "accepted").schema
    stored = spark.read.schema(schema).parquet(f"{out_dir}/ratings")
    rejected = stored.where("not accepted").select("file_name", *PLACE, "line", "reason")
    add_line_numbers(rejected, stored).write.parquet(f"{out_dir}/rejects")
    ratings = stored.where("accepted").select("file_name", "user_id", "book_id", "rating", "timestamp")
    return LoadedRatings(ratings, spark.read.parquet(f"{out_dir}/rejects"))
