"""Connected components of a graph given as an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir


def _star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the least node around it."""
    linked = edges.join(least, "u")
    return linked.select(F.col("v").alias("u"), F.col("least").alias("v"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has one only, which has none itself."""
    ends = edges.select("u", F.lit(0).alias("below")).unionAll(edges.select("v", F.lit(1)))
    mixed = ends.groupBy("u").agg(F.count_if(F.col("below") == 0).alias("up"), F.max("below").alias("below"))
    return mixed.where("up > 1 or (up = 1 and below = 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the ``u, v`` edges; the root is the least of its component.

    Two steps alternate until all nodes hang on their roots: every node hands its larger
    neighbours, then its smaller ones and itself, to the least node it knows. Each turn is
    a stored table.
    """
    spark = edges.sparkSession
    folder, turn = new_run_dir(spark, "components"), 0
    (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
     .where("u != v").distinct().write.parquet(f"{folder}/0"))
    while not _settled(now := spark.read.parquet(f"{folder}/{turn}")):
        turn += 1
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = _star(both.where("v > u"), least).where("u != v").distinct()
        large.write.parquet(f"{folder}/{turn}-large")
        large = spark.read.parquet(f"{folder}/{turn}-large")
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = _star(large, least).unionAll(least.select("u", F.col("least").alias("v")))
        small.where("u != v").distinct().write.parquet(f"{folder}/{turn}")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(now.select("v", "v").distinct())
