"""Reading the stored tables of a data folder.

Every table is one Parquet dataset named ``<name>.parquet`` under a root folder.
Reads are lazy, so the filters and projections of a job reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table as a new Parquet snapshot and return it read back.

    The default mode refuses to write over an existing path, so a job can never
    overwrite the snapshot it is reading. Reading the result back cuts the lineage.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
