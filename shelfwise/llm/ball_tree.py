"""Exact search for the largest inner products with a ball tree in every shard.

A node bounds the inner product of a query with all its vectors by that with the node's
centre plus the query's length times the node's radius. Nodes are opened in falling order
of this bound until it drops below the kth best score. Every query first searches the shard
it comes from, and takes the kth score found there along as the score to beat elsewhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import vector_shards
from shelfwise.llm.vector_shards import Arrays, pack, unpack
from shelfwise.session import new_run_dir

LEAF = 128
SHARD_ROWS = 8192
#: Whole numbers up to this size are exact in double precision.
EXACT = 2 ** 53


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    """Nodes as flat arrays; each covers a slice of the reordered vectors.

    A node is halved at the median along the line between two far-apart members, so even
    equal vectors split into leaves of bounded size.
    """
    points = vectors.astype("f8")
    order = np.arange(len(ids))
    starts, ends, lefts, centres, radii = [], [], [], [], []

    def add(start: int, end: int) -> int:
        members = points[order[start:end]]
        centre = members.mean(axis=0)
        starts.append(start)
        ends.append(end)
        lefts.append(-1)
        centres.append(centre)
        radii.append(np.sqrt(((members - centre) ** 2).sum(axis=1).max()))
        return len(starts) - 1

    waiting = [add(0, len(ids))]
    while waiting:
        node = waiting.pop()
        start, end = starts[node], ends[node]
        if end - start <= LEAF:
            continue
        members = points[order[start:end]]
        far = members[((members - centres[node]) ** 2).sum(axis=1).argmax()]
        other = members[((members - far) ** 2).sum(axis=1).argmax()]
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(members @ (other - far), middle)]
        lefts[node] = add(start, start + middle)
        add(start + middle, end)
        waiting += [lefts[node], lefts[node] + 1]
    return {"ids": ids[order], "vectors": vectors[order], "start": np.array(starts),
            "end": np.array(ends), "left": np.array(lefts), "centre": np.array(centres),
            "radius": np.array(radii)}


def _products(vectors: np.ndarray, query: np.ndarray, safe: bool) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits end at the largest long."""
    if safe:
        return (vectors @ query).astype("i8")
    exact = vectors.astype(object) @ query.astype(object)
    return np.array([max(-2 ** 63, min(2 ** 63 - 1, x)) for x in exact], "i8")


def search_tree(tree: Arrays, queries: Arrays, k: int) -> list[list[tuple[int, int]]]:
    """The k best ``(score, -id)`` of every query among the scores that reach its ``floor``."""
    asked = queries["vectors"].astype("f8")
    lengths = np.sqrt((asked ** 2).sum(axis=1))
    slack = 1e-9 * (1 + lengths[:, None] * np.sqrt((tree["centre"] ** 2).sum(axis=1)))
    bounds = asked @ tree["centre"].T + lengths[:, None] * tree["radius"] * (1 + 1e-9) + slack
    largest = max(1, np.abs(tree["vectors"]).max()) * max(1.0, np.abs(asked).max(initial=0)) * asked.shape[1]
    safe = bool(largest < EXACT)
    points = tree["vectors"].astype("f8") if safe else tree["vectors"]
    asked = asked if safe else queries["vectors"]
    start, end, left, ids = (tree[x].tolist() for x in ("start", "end", "left", "ids"))
    floors = queries["floor"].tolist() if "floor" in queries else [None] * len(asked)
    found = []
    for own, query, bound, floor in zip(queries["ids"].tolist(), asked, bounds.tolist(), floors):
        best: list[tuple[int, int]] = []
        open_nodes = [(-bound[0], 0)]
        while open_nodes:
            reach, node = heapq.heappop(open_nodes)
            if floor is not None and -reach < floor:
                break
            if left[node] >= 0:
                for child in (left[node], left[node] + 1):
                    heapq.heappush(open_nodes, (-bound[child], child))
                continue
            scores = _products(points[start[node]:end[node]], query, safe)
            hopeful = range(len(scores)) if floor is None else np.flatnonzero(scores >= floor).tolist()
            for i in hopeful:
                item = int(scores[i]), -ids[start[node] + i]
                if -item[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
            if len(best) == k:
                floor = best[0][0] if floor is None else max(floor, best[0][0])
        found.append(best)
    return found


def _columns(queries: Arrays, found: list[list[tuple[int, int]]]) -> Arrays:
    flat = [(q, -vec, score) for q, best in zip(queries["ids"].tolist(), found) for score, vec in best]
    query, vec, score = np.array(flat, "i8").reshape(-1, 3).T
    return {"query_id": query, "vec_id": vec, "score": score}


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector: str = "embedding", scale: int = 256,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's k other rows with the largest inner product of floored, scaled vectors.

    A component x counts as floor(scale * x) in double precision. Ties go to the smaller
    id. Vectors that are null, empty or hold null or non-finite components take no part,
    nor do rows without an id. Fewer than k other rows give all of them, an empty table
    gives no rows. Returns ``query_id, rank, vec_id, score``.
    """
    whole = vectors.where(vector_shards.finite(F.col(vector)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    shards = vector_shards.build(whole.select("id", "vector", "is_query"), F.col("is_query"),
                                 build_tree, "ball-trees", shard_rows)

    def search_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, index, queries in zip(batch["shard"], batch["index"], batch["queries"]):
                queries = unpack(queries)
                found = search_tree(unpack(index), queries, k) if len(queries["ids"]) else []
                queries["floor"] = np.array([min(b)[0] if len(b) == k else -2 ** 63 for b in found], "i8")
                yield pd.DataFrame({"origin": [shard], "queries": [pack(queries)],
                                    "found": [pack(_columns(queries, found))]})

    def unpack_found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in batch["found"]:
                yield pd.DataFrame(unpack(found))

    folder = new_run_dir(vectors.sparkSession, "ball-tree-floors")
    (shards.rows.repartition(shards.count)
     .mapInPandas(search_home, "origin int, queries binary, found binary").write.parquet(folder))
    home = vectors.sparkSession.read.parquet(folder)
    others = (home.select("origin", "queries", vector_shards.every_shard(shards).alias("shard"))
              .where("shard != origin"))
    found = vector_shards.search(shards, others,
                                 lambda tree, queries: _columns(queries, search_tree(tree, queries, k)),
                                 "long")
    return vector_shards.best(found.unionByName(
        home.mapInPandas(unpack_found, "query_id long, vec_id long, score long")), k)
