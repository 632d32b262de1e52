"""Approximate nearest neighbours by navigable small-world graphs, one per shard.

A graph has layers that thin out towards the top. Vectors are numbered by falling layer,
so a layer is the first rows of one flat neighbour array. A search walks down greedily from
the top and keeps a beam of the best vectors on the ground layer. Vectors are inserted and
searched in batches: all members of a batch take each step together, in NumPy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import vector_shards
from shelfwise.llm.vector_shards import Arrays

LINKS = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128
BATCH = 512
SHARD_ROWS = 8192
STEPS_AT_ONCE = 4


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype("f8")
    exact = exact / np.abs(exact).max(axis=1, keepdims=True)
    return (exact / np.sqrt((exact ** 2).sum(axis=1, keepdims=True))).astype("f4")


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` vectors that each query reaches along the links, best first.

    Returns their numbers (-1 where fewer were reached) and their cosines.
    """
    n_queries = len(queries)
    ids = np.full((n_queries, width), -1)
    near = np.full((n_queries, width), -np.inf, "f4")
    opened = np.zeros((n_queries, width), bool)
    seen = np.zeros((n_queries, len(links)), bool)
    ids[:, 0] = entries
    near[:, 0] = np.einsum("qd,qd->q", points[entries], queries)
    seen[np.arange(n_queries), entries] = True
    active = np.arange(n_queries)
    steps = min(STEPS_AT_ONCE, width)
    while len(active):
        closed = np.where(opened[active] | (ids[active] < 0), -np.inf, near[active])
        chosen = np.argsort(-closed, axis=1, kind="stable")[:, :steps]
        usable = np.take_along_axis(closed, chosen, 1) > -np.inf
        going = usable[:, 0]
        active, chosen, usable = active[going], chosen[going], usable[going]
        if not len(active):
            break
        opened[active[:, None], chosen] |= usable
        after = np.where(usable[:, :, None], links[ids[active[:, None], chosen]], -1).reshape(len(active), -1)
        after = np.sort(after, axis=1)
        fresh = (after >= 0) & ~seen[active[:, None], after]
        fresh[:, 1:] &= after[:, 1:] != after[:, :-1]
        row, column = np.nonzero(fresh)
        reached = after[row, column]
        seen[active[row], reached] = True
        cosines = np.full(after.shape, -np.inf, "f4")
        cosines[row, column] = np.einsum("nd,nd->n", points[reached], queries[active[row]])
        all_near = np.concatenate([near[active], cosines], axis=1)
        all_ids = np.concatenate([ids[active], np.where(fresh, after, -1)], axis=1)
        all_opened = np.concatenate([opened[active], np.zeros_like(fresh)], axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[active], ids[active], opened[active] = (
            np.take_along_axis(x, best, 1) for x in (all_near, all_ids, all_opened))
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _choose(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Diverse links: a candidate counts only if it is nearer to the owner than to every link
    chosen before it. Places that stay free go to the nearest of the others."""
    vectors = points[candidates]
    near = np.where(candidates < 0, -np.inf, np.einsum("cwd,cd->cw", vectors, points[owners]))
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    vectors = points[candidates]
    between = vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for i in range(candidates.shape[1]):
        rival = np.where(chosen, between[:, i], -np.inf).max(axis=1)
        chosen[:, i] = (near[:, i] > rival) & (candidates[:, i] >= 0) & (chosen.sum(axis=1) < most)
    rank = np.where(chosen, 0, np.where(candidates >= 0, 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :most]
    links = np.take_along_axis(candidates, order, 1)
    if links.shape[1] < most:
        links = np.pad(links, ((0, 0), (0, most - links.shape[1])), constant_values=-1)
    return links


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Add the reverse of the new vectors' links, and choose anew where a list overflows."""
    source = np.repeat(new, links.shape[1])
    target = links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    owners, starts, counts = np.unique(target, return_index=True, return_counts=True)
    while len(owners):  # a list takes in at most as many links at once as it can hold
        taken = np.minimum(counts, links.shape[1])
        place = starts[:, None] + np.arange(links.shape[1])
        inside = np.arange(links.shape[1]) < taken[:, None]
        coming = np.where(inside, source[np.minimum(place, len(source) - 1)], -1)
        held = links[owners]
        coming[(coming[:, :, None] == held[:, None, :]).any(axis=2)] = -1
        for at in range(0, len(owners), BATCH):
            part = slice(at, at + BATCH)
            links[owners[part]] = _choose(points, owners[part],
                                          np.concatenate([held[part], coming[part]], axis=1), links.shape[1])
        more = counts > taken
        owners, starts, counts = owners[more], (starts + taken)[more], (counts - taken)[more]


def build_graph(ids: np.ndarray, vectors: np.ndarray, seed: int = 11) -> Arrays:
    """The graph over a shard's distinct vectors, with the ids of each vector's copies."""
    _, first, copy_of = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    random = np.random.default_rng(seed)
    layer = np.floor(-np.log(1 - random.random(len(first))) / np.log(LINKS)).astype(int)
    order = np.argsort(-layer, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    numbered = number[copy_of.ravel()]
    by_number = np.argsort(numbered, kind="stable")
    distinct = vectors[first[order]]
    points = _unit(distinct)
    graph = {"vectors": distinct, "ids": ids[by_number],
             "copies": np.searchsorted(numbered[by_number], np.arange(len(order) + 1))}
    sizes = [int((layer >= level).sum()) for level in range(layer.max(initial=0) + 1)]
    for level in range(len(sizes) - 1, -1, -1):
        links = np.full((sizes[level], LINKS if level else 2 * LINKS), -1, "i4")
        graph[f"layer{level}"] = links
        done = 1
        while done < len(links):
            new = np.arange(done, min(len(links), 2 * done, done + BATCH))
            entries = descend(graph, points, points[new], level + 1)
            # Members of the layer above are entered there, but may come later on this one.
            entries = np.where(entries < done, entries, 0)
            found, _ = beam_search(points, links, points[new], entries, BUILD_BEAM)
            links[new] = _choose(points, new, found, links.shape[1])
            _link_back(points, links, new)
            done += len(new)
    return graph


def descend(graph: Arrays, points: np.ndarray, queries: np.ndarray, lowest: int) -> np.ndarray:
    """Walk greedily through the layers from the top down to ``lowest``."""
    entries = np.zeros(len(queries), int)
    for level in range(max((int(x[5:]) for x in graph if x.startswith("layer")), default=-1), lowest - 1, -1):
        found, _ = beam_search(points, graph[f"layer{level}"], queries, entries, 1)
        entries = found[:, 0]
    return entries


def search_graph(graph: Arrays, queries: Arrays, k: int, width: int = SEARCH_BEAM) -> Arrays:
    """The k nearest that each query reaches, rescored in double precision."""
    points, exact = _unit(graph["vectors"]), graph["vectors"].astype("f8")
    lengths = np.sqrt(np.cumsum(exact ** 2, axis=1)[:, -1])
    copies, ids = graph["copies"], graph["ids"]
    out = []
    for at in range(0, len(queries["ids"]), BATCH):
        asked = queries["vectors"][at:at + BATCH]
        units = _unit(asked)
        found, _ = beam_search(points, graph["layer0"], units, descend(graph, points, units, 1), width)
        for own, query, numbers in zip(queries["ids"][at:at + BATCH].tolist(), asked.astype("f8"), found):
            numbers = numbers[numbers >= 0]
            # Running sums add in the same order everywhere, so equal vectors tie exactly.
            products = np.cumsum(exact[numbers] * query, axis=1)[:, -1]
            cosines = products / (lengths[numbers] * np.sqrt(np.cumsum(query ** 2)[-1]))
            best = []
            for number, cosine in sorted(zip(numbers.tolist(), cosines.tolist()), key=lambda x: -x[1]):
                if len(best) >= k and cosine < best[k - 1][0]:
                    break
                # Copies are in rising order of id: beyond k + 1 of them none can rank.
                own_copies = ids[copies[number]:min(copies[number + 1], copies[number] + k + 1)]
                best += [(cosine, vec) for vec in own_copies.tolist() if vec != own]
                best.sort(key=lambda x: (-x[0], x[1]))
            out += [(own, vec, cosine) for cosine, vec in best[:k]]
    query, vec, score = zip(*out) if out else ((), (), ())
    return {"query_id": np.array(query, "i8"), "vec_id": np.array(vec, "i8"), "score": np.array(score, "f8")}


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
            vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's k nearest other rows by cosine, as far as the graphs find them.

    Scores are cosines of the original vectors in double precision; ties go to the smaller
    id. Vectors that are null, empty, zero or hold null or non-finite components take no
    part, nor do rows without an id. Fewer than k other rows give all that are reached, an
    empty table gives no rows. Returns ``query_id, rank, vec_id, score``.
    """
    usable = vector_shards.finite(F.col(vector)) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    shards = vector_shards.build(rows, F.col("is_query"), build_graph, "small-world-graphs", shard_rows)
    blocks = shards.rows.select(F.col("shard").alias("origin"), "queries",
                                vector_shards.every_shard(shards).alias("shard"))
    found = vector_shards.search(shards, blocks,
                                 lambda graph, queries: search_graph(graph, queries, k), "double")
    return vector_shards.best(found, k)
