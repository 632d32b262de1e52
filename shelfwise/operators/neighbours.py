"""Approximate nearest books by cosine: an inverted-file search on Spark.

Book vectors are clustered into about sqrt(n) cells with Spark ML's KMeans (cosine
distance), so fitting, probing and searching each cost about n^1.5 instead of the
n^2 of an exact search. A query probes a fixed number of nearest cells, however many
books they hold, and is scored exactly, with the blocked kernel, against their books
only. A query whose cells hold too few books is scored against all books. The work per query falls from all books to a few cells. Similarities are exact
for the books returned; only books in cells that were not probed can be missed.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import norm
from shelfwise.operators.topk import top_k
from shelfwise.session import shared_dir


def cells(items: DataFrame, n_cells: int | None = None, seed: int = 2, max_iter: int = 8):
    """Fit the cells; returns the model and the books with their ``cell``.

    The vectors are checkpointed once to the shared folder, since the fit and the
    searches read them many times.
    """
    shared_dir(items.sparkSession)
    vecs = (items.where(F.col("features").isNotNull() & (norm(F.col("features")) > 0))
            .select("id", "features").checkpoint(eager=True))
    n = vecs.count()
    k = n_cells or max(2, math.ceil(math.sqrt(n)))
    data = vecs.select("id", "features",
                       array_to_vector(F.col("features").cast("array<double>")).alias("v"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initSteps=2, featuresCol="v",
                   predictionCol="cell",
                   distanceMeasure="cosine").fit(data)
    assigned = model.transform(data).select("id", "features",
                                            F.col("cell").cast("bigint").alias("cell"))
    return model, assigned.checkpoint(eager=True)


def approx_similar_items(items: DataFrame, query_ids: DataFrame, k: int = 10,
                         n_cells: int | None = None, n_probes: int = 16,
                         decimals: int = 6, seed: int = 2) -> DataFrame:
    """Up to k other books per query book by cosine, found in the nearest cells."""
    spark = items.sparkSession
    model, assigned = cells(items, n_cells, seed)
    centers = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    centroids = spark.createDataFrame(centers, "id bigint, features array<double>")
    ids = query_ids.select(F.col("book_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    queries = assigned.join(ids, "id", "left_semi").select("id", "features")
    cell_sizes = assigned.groupBy("cell").agg(F.count(F.lit(1)).alias("_size"))
    probes = (top_k(queries, centroids, n_probes, cosine=True, query_col="id",
                    cand_col="cell", score_col="_sim", decimals=12)
              .join(cell_sizes, "cell").select("id", "cell", "_size").checkpoint(eager=True))
    found = top_k(queries.join(probes.select("id", "cell"), "id"), assigned, k, cosine=True,
                  exclude_self=True, decimals=decimals, group_col="cell")
    short = probes.groupBy("id").agg(F.sum("_size").alias("_held")).where(F.col("_held") <= k)
    if short.isEmpty():
        return found
    rest = top_k(queries.join(short, "id", "left_semi"), assigned.select("id", "features"), k,
                 cosine=True, exclude_self=True, decimals=decimals)
    return found.join(short.select(F.col("id").alias(found.columns[0])), found.columns[0],
                      "left_anti").unionByName(rest)
