"""Rating export line jobs over the landed ``rating_line`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import rating_lines as rl
from shelfwise.sources.tables import read_table


def _lines(spark, root):
    return read_table(spark, root, "rating_line")


def read_ratings_csv(spark: SparkSession, root: str, mode: str = rl.REJECT) -> DataFrame:
    """Valid strict CSV lines. The landed exports hold bad lines, so the job runs in
    reject mode and ``rating_line_rejects`` lists what it set aside; pass
    ``mode='strict'`` to fail on the first bad line instead."""
    return rl.read_ratings_csv(_lines(spark, root), mode)


def read_ratings_dat(spark: SparkSession, root: str, mode: str = rl.REJECT) -> DataFrame:
    return rl.read_ratings_dat(_lines(spark, root), mode)


def read_ratings_lenient(spark: SparkSession, root: str) -> DataFrame:
    return rl.read_ratings_lenient(_lines(spark, root))


def read_ratings_lenient_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Train files and test files as two separate inputs."""
    return rl.split_files(rl.read_ratings_lenient(_lines(spark, root)))


def rating_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rl.rating_line_rejects(_lines(spark, root))


# Reference SQL (DuckDB) stating what the jobs above return.
_TRIM = "regexp_replace({x}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"
_INT = "[+-]?[0-9]+"
_DEC = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"


def _fields_sql(suffix: str, sep: str, drop_trailing: bool) -> str:
    text = f"regexp_replace(line, '({sep})+$', '')" if drop_trailing else "line"
    return (f"SELECT file_name, line_no, line, list_transform(string_split({text}, '{sep}'), "
            f"lambda f: {_TRIM.format(x='f')}) AS f FROM rating_line "
            f"WHERE suffix(file_name, '{suffix}')")


def _numbers_ok(n: int) -> str:
    checks = [f"coalesce(regexp_full_match(f[1], '{_INT}'), false)",
              "TRY_CAST(f[1] AS INTEGER) IS NOT NULL",
              f"coalesce(regexp_full_match(f[2], '{_INT}'), false)",
              "TRY_CAST(f[2] AS BIGINT) IS NOT NULL",
              f"coalesce(regexp_full_match(f[3], '{_DEC}'), false)"]
    if n == 4:
        checks += [f"coalesce(regexp_full_match(f[4], '{_INT}'), false)",
                   "TRY_CAST(f[4] AS BIGINT) IS NOT NULL"]
    return " AND ".join(checks)


_TYPED = ("file_name, line_no, TRY_CAST(f[1] AS INTEGER) AS user_id, "
          "TRY_CAST(f[2] AS BIGINT) AS book_id, TRY_CAST(f[3] AS DOUBLE) AS rating")
READ_RATINGS_CSV_SQL = (f"SELECT {_TYPED} FROM ({_fields_sql('.csv', ',', True)}) "
                        f"WHERE len(f) = 3 AND {_numbers_ok(3)}")
READ_RATINGS_LENIENT_SQL = (f"SELECT {_TYPED} FROM ({_fields_sql('.csv', ',', False)}) "
                            f"WHERE len(f) >= 3 AND {_numbers_ok(3)}")
READ_RATINGS_DAT_SQL = (f"SELECT {_TYPED}, TRY_CAST(f[4] AS BIGINT) AS timestamp "
                        f"FROM ({_fields_sql('.dat', '::', True)}) "
                        f"WHERE len(f) = 4 AND {_numbers_ok(4)}")


def _rejects_sql(suffix: str, sep: str, n: int) -> str:
    return (f"SELECT file_name, line_no, line, CASE "
            f"WHEN {_TRIM.format(x='line')} = '' THEN 'blank' "
            f"WHEN len(f) <> {n} THEN 'field_count' "
            f"WHEN NOT ({_numbers_ok(n)}) THEN 'bad_number' END AS reason "
            f"FROM ({_fields_sql(suffix, sep, True)})")


RATING_LINE_REJECTS_SQL = (f"SELECT * FROM ({_rejects_sql('.csv', ',', 3)} UNION ALL "
                           f"{_rejects_sql('.dat', '::', 4)}) WHERE reason IS NOT NULL")
