"""Exact top-k over all vectors, without looking at every pair.

Vectors travel as packs: one row holds many ids and one matrix. Candidates form blocks of
bounded size. A task holds one block and reads its share of the query packs in a stream, so
neither side is ever whole in one task.

Within a block, candidates that lie close together share a leaf. The box, the ball and the
cone around a leaf each limit the scores that its members can reach. Queries that lie close
together visit the most promising leaves first and skip every leaf that cannot hold a better
score, or an equal one with a smaller id. So the work for a query grows far more slowly than
the number of candidates.

A matrix product in single precision finds the pairs near enough to the best, and only these
are computed again in the fixed order that makes scores repeatable, then rounded and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rounding import round_half_up
from shelfwise.session import default_parallelism, new_run_dir, ship_to_workers
from shelfwise.sources.tables import write_snapshot

#: Bytes of the vectors in a pack, in the candidates that a task holds, and of the queries it takes at once.
PACK_BYTES, BLOCK_BYTES, QUERY_BYTES = 1_000_000, 64_000_000, 16_000_000
#: Candidates that are scored or skipped together, and queries that choose them together.
LEAF, GROUP = 256, 128

PACK = "pack bigint, ids binary, vectors binary, excluded_ends binary, excluded binary"
FOUND = "qid bigint, cid bigint, raw double, rank int"


def _pack(n_partitions: int, most_vectors: int | None):
    """Rows of one task as packs, numbered so that blocks can deal them out evenly."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, made = TaskContext.get().partitionId() % n_partitions, 0
        for batch in batches:
            flat, ends = batch["features"].flatten().to_numpy(), batch["features"].offsets.to_numpy()
            if not len(batch):
                continue
            vectors = flat.reshape(len(batch), -1)
            excluded = batch["exclude"]
            excluded_ends, excluded_ids = excluded.offsets.to_numpy(), excluded.values.to_numpy()
            size = most_vectors or max(1, PACK_BYTES // (8 * vectors.shape[1]))
            for start in range(0, len(batch), size):
                part = slice(start, min(start + size, len(batch)))
                cuts = excluded_ends[part.start:part.stop + 1].astype(np.int64)
                yield pa.RecordBatch.from_pylist([{
                    "pack": partition + n_partitions * made,
                    "ids": batch["id"].to_numpy()[part].tobytes(), "vectors": vectors[part].tobytes(),
                    "excluded_ends": (cuts - cuts[0]).tobytes(), "excluded": excluded_ids[cuts[0]:cuts[-1]].tobytes()}],
                    schema=pa.schema([("pack", pa.int64())] + [
                        (name, pa.binary()) for name in ("ids", "vectors", "excluded_ends", "excluded")]))
                made += 1
    return run


def _spatial_order(points: np.ndarray, size: int) -> np.ndarray:
    """An order in which every run of ``size`` points lies close together; equal points keep theirs."""
    done, waiting = [], [np.arange(len(points))]
    while waiting:
        part = waiting.pop()
        if len(part) <= size:
            done.append(part)
            continue
        here = points[part]
        widest = here[:, np.argmax(here.max(axis=0) - here.min(axis=0))]
        half = size * max(1, len(part) // (2 * size))
        order = np.argsort(widest, kind="stable")
        waiting += [part[order[half:]], part[order[:half]]]
    return np.concatenate(done)


def _unit(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return vectors / np.where(lengths > 0, lengths, 1.0)[:, None]


def _unit(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return vectors / np.where(lengths > 0, lengths, 1.0)[:, None]


def _widest(points: np.ndarray, middles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The largest distance of a leaf's points from its middle."""
    away = points - np.repeat(middles, LEAF, axis=0)[:len(points)]
    return np.sqrt(np.maximum.reduceat(np.sum(away * away, axis=1), starts))


def _joined(packs: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.concatenate([np.frombuffer(pack["ids"], np.int64) for pack in packs])
    return ids, np.concatenate([np.frombuffer(pack["vectors"]) for pack in packs]).reshape(len(ids), -1)


def _needed(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without k equal vectors of smaller ids, which would always come before them."""
    mixed = np.zeros(len(ids), np.uint64)
    for column in np.ascontiguousarray(vectors.T).view(np.uint64):
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    new = np.ones(len(ids), bool)
    new[1:] = np.any(vectors[order[1:]] != vectors[order[:-1]], axis=1)
    # The number of different ids before each row among its equals.
    steps = np.cumsum(np.append(True, ids[order[1:]] != ids[order[:-1]]) | new)
    starts = np.maximum.accumulate(np.where(new, steps, 0))
    return np.sort(order[steps - starts < k])


class _Candidates:
    """A block of candidates in leaves of near vectors, with limits for the scores of each leaf.

    For cosines, ``points`` are the vectors at length one.
    """

    def __init__(self, packs: list[dict], k: int, cosine: bool, decimals: int, any_excluded: bool):
        self.k, self.cosine, self.decimals = k, cosine, decimals
        ids, vectors = _joined(packs)
        order = np.argsort(ids, kind="stable")
        order = order[np.isfinite(vectors).all(axis=1)[order]]
        ids, vectors = ids[order], vectors[order]
        if not any_excluded:
            needed = _needed(ids, vectors, k + 1)
            ids, vectors = ids[needed], vectors[needed]
        lengths = np.sqrt(np.sum(vectors * vectors, axis=1))
        order = _spatial_order(_unit(vectors, lengths) if cosine else vectors, LEAF)
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        if not len(ids):
            return
        directions = _unit(self.vectors, self.lengths)
        points = directions if cosine else self.vectors
        starts = np.arange(0, len(ids), LEAF)
        self.first_ids = np.minimum.reduceat(self.ids, starts)
        self.longest = np.ones(len(starts)) if cosine else np.maximum.reduceat(self.lengths, starts)
        self.scale = float(self.longest.max()) or 1.0
        self.coarse = (points / self.scale).astype(np.float32)
        low, high = (extreme.reduceat(points, starts, axis=0) for extreme in (np.minimum, np.maximum))
        self.corners, self.middles = np.concatenate([high, low], axis=1).T, (low + high) / 2
        self.radii = _widest(points, self.middles, starts)
        self.axes = np.add.reduceat(directions, starts, axis=0) / np.diff(np.append(starts, len(ids)))[:, None]
        self.widths = _widest(directions, self.axes, starts)

    def _reach(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """No less than the best score of each query in each leaf."""
        directions = _unit(vectors, lengths)
        away = np.sqrt(np.maximum(1 + np.sum(self.axes ** 2, axis=1) - 2 * directions @ self.axes.T, 0)) - self.widths
        # The cosine of two vectors of length one is 1 less half their squared distance.
        reach = 1 - np.maximum(away - 1e-7, 0) ** 2 / 2
        if not self.cosine:
            reach = np.maximum(reach, 0) * np.outer(lengths, self.longest)
            np.minimum(reach, np.concatenate([np.maximum(vectors, 0), np.minimum(vectors, 0)], axis=1) @ self.corners, out=reach)
            np.minimum(reach, vectors @ self.middles.T + np.outer(lengths, self.radii), out=reach)
        return reach

    def best(self, vectors: np.ndarray, excluded_rows: np.ndarray, excluded: np.ndarray):
        """Row, candidate, raw score and place of the k best for a group of queries.

        ``excluded`` holds candidates never to return, each for the query in ``excluded_rows``.
        """
        lengths = np.sqrt(np.sum(vectors * vectors, axis=1))
        score = np.full((len(vectors), self.k), -np.inf)
        raw, found = np.zeros(score.shape), np.full(score.shape, np.iinfo(np.int64).max)
        if not len(self.ids):
            return np.zeros(0, np.int64), found[:0, 0], raw[:0, 0], np.zeros(0, np.int64)
        reach = self._reach(vectors, lengths)
        slack = 1e-12 * ((1.0 if self.cosine else lengths) * self.scale + 1) * np.ones(len(vectors))
        half = 0.5 * 10.0 ** -self.decimals
        leaves, rows, at_once = np.arange(len(self.first_ids)), np.arange(len(vectors)), 1
        while True:
            least = score[rows, -1] - slack[rows]
            # A leaf matters if it may hold a better score, or an equal one with a smaller id.
            hopeful = reach >= (least + half)[:, None]
            hopeful |= (reach >= (least - half)[:, None]) & (self.first_ids[leaves] < found[rows, -1][:, None])
            hopeful &= reach > -np.inf
            some_rows, some = hopeful.any(axis=1), hopeful.any(axis=0)
            if not some.any():
                break
            reach = np.where(hopeful, reach, -np.inf)[np.ix_(some_rows, some)]
            leaves, rows = leaves[some], rows[some_rows]
            chosen = np.argmax(reach, axis=1)
            if 1 < at_once < len(leaves):
                chosen = np.append(chosen, np.argpartition(-reach.max(axis=0), at_once)[:at_once])
            chosen = np.unique(chosen)
            self._visit(leaves[chosen], rows, vectors, lengths, excluded_rows, excluded, score, raw, found)
            reach[:, chosen] = -np.inf
            at_once = min(2 * at_once, 32)
        rows, place = np.nonzero(score > -np.inf)
        return rows, found[rows, place], raw[rows, place], place

    def _visit(self, leaves, rows, vectors, lengths, excluded_rows, excluded, score, raw, found) -> None:
        """Merge the members of some leaves with the best so far; ties go to the smaller id."""
        members = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        members = members[members < len(self.ids)]
        near = _unit(vectors[rows], lengths[rows]).astype(np.float32) @ self.coarse[members].T
        if len(excluded):
            by_id = np.argsort(self.ids[members], kind="stable")
            sorted_ids = self.ids[members][by_id]
            place = np.minimum(np.searchsorted(sorted_ids, excluded), len(members) - 1)
            hit = sorted_ids[place] == excluded
            row_at = np.full(len(vectors), -1)
            row_at[rows] = np.arange(len(rows))
            at, column = row_at[excluded_rows[hit]], by_id[place[hit]]
            near[at[at >= 0], column[at >= 0]] = -np.inf
        # More than rounding and single precision can change a score, in units of ``near``.
        unit = self.scale * (1.0 if self.cosine else np.where(lengths[rows] > 0, lengths[rows], 1.0))
        margin = 10.0 ** -self.decimals / unit + 2.4e-7 * (vectors.shape[1] + 2)
        least = np.maximum(score[rows, -1] / unit - margin, -3e38).astype(np.float32)
        passed = near >= least[:, None]
        if len(members) > self.k and np.count_nonzero(passed) > 2 * self.k * len(rows):
            kth = np.partition(near, -self.k, axis=1)[:, -self.k]
            least = np.maximum(least, np.maximum(kth - margin, -3e38).astype(np.float32))
            passed = near >= least[:, None]
        at, columns = np.divmod(np.flatnonzero(passed), len(members))
        columns = members[columns]
        # Products are added up one dimension after another, as the column expressions do.
        new = np.zeros(len(at))
        for dimension in range(vectors.shape[1]):
            new += vectors[rows[at], dimension] * self.vectors[columns, dimension]
        if self.cosine:
            new /= lengths[rows[at]] * self.lengths[columns]
        rounded, ids = round_half_up(new, self.decimals), self.ids[columns]
        touched = np.unique(at)
        known = np.nonzero(score[rows[touched]] > -np.inf)
        source = rows[touched][known[0]], known[1]
        at = np.concatenate([at, touched[known[0]]])
        ids, rounded, new = (np.concatenate(pair) for pair in (
            (ids, found[source]), (rounded, score[source]), (new, raw[source])))
        order = np.lexsort((ids, -rounded, at))
        place = np.arange(len(order)) - np.searchsorted(at[order], at[order])
        order, place = order[place < self.k], place[place < self.k]
        target = rows[at[order]], place
        score[target], raw[target], found[target] = rounded[order], new[order], ids[order]


def _answers(candidates: _Candidates, packs: list[dict], exclude_self: bool) -> Iterator[pa.RecordBatch]:
    """The best candidates of some query packs, found group by group."""
    ids, vectors = _joined(packs)
    counts = np.concatenate([np.diff(np.frombuffer(pack["excluded_ends"], np.int64)) for pack in packs])
    excluded = np.concatenate([np.frombuffer(pack["excluded"], np.int64) for pack in packs])
    ends = np.concatenate(([0], np.cumsum(counts)))
    order = _spatial_order(_unit(vectors, np.sqrt(np.sum(vectors * vectors, axis=1))), GROUP)
    for start in range(0, len(order), GROUP):
        group = order[start:start + GROUP]
        away = [excluded[ends[row]:ends[row + 1]] for row in group] + ([ids[group]] if exclude_self else [])
        away_rows = np.repeat(np.arange(len(group)), counts[group])
        if exclude_self:
            away_rows = np.append(away_rows, np.arange(len(group)))
        rows, found, raw, place = candidates.best(vectors[group], away_rows, np.concatenate(away))
        yield pa.RecordBatch.from_arrays([pa.array(ids[group[rows]]), pa.array(found), pa.array(raw),
                                          pa.array((place + 1).astype(np.int32))], names=["qid", "cid", "raw", "rank"])


def _search(k: int, cosine: bool, exclude_self: bool, decimals: int, any_excluded: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, candidates, asked, size = None, [], None, [], 0
        for row in (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist()):
            if row["cell"] != cell:
                if asked:
                    yield from _answers(candidates, asked, exclude_self)
                cell, held, candidates, asked, size = row["cell"], [], None, [], 0
            if not row["is_query"]:
                held.append(row)
                continue
            if held:
                candidates, held = _Candidates(held, k, cosine, decimals, any_excluded), []
            if candidates is not None:
                asked.append(row)
                size += len(row["vectors"]) + len(row["excluded"])
            if size >= QUERY_BYTES:
                yield from _answers(candidates, asked, exclude_self)
                asked, size = [], 0
        if asked:
            yield from _answers(candidates, asked, exclude_self)
    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int, cosine: bool = False, exclude_self: bool = False,
          decimals: int = 6, most_vectors: int | None = None) -> DataFrame:
    """The k best candidates of each query as ``qid, rank, cid, raw``, ``raw`` being unrounded.

    Both sides hold ``id, features`` with vectors of one length, free of nulls, and for cosines
    of zero vectors. ``queries`` may have ``exclude``, a list of candidates never to return.
    """
    spark = queries.sparkSession
    ship_to_workers(round_half_up.__module__)
    ship_to_workers(__name__)
    slots = default_parallelism(spark)
    folder = new_run_dir(spark, "top-k")
    stored = {}
    for side, vectors in (("queries", queries), ("candidates", candidates)):
        excluded = F.coalesce("exclude", F.array()) if "exclude" in vectors.columns else F.array()
        rows = vectors.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<double>").alias("features"),
                              excluded.cast("array<bigint>").alias("exclude"))
        packs = rows.repartition(4 * slots, "id").mapInArrow(_pack(4 * slots, most_vectors), PACK)
        stored[side] = write_snapshot(packs, f"{folder}/{side}")
    n_packs = {side: packs.count() for side, packs in stored.items()}
    held = stored["candidates"].agg(F.sum(F.length("vectors"))).first()[0] or 0
    # As few blocks as memory allows, since every query meets each block; more only for few queries.
    blocks = max(1, math.ceil(held / BLOCK_BYTES), min(n_packs["candidates"], math.ceil(2 * slots / max(1, n_packs["queries"]))))
    parts = max(1, min(n_packs["queries"], math.ceil(3 * slots / blocks)))
    block, part = F.col("pack") % blocks, F.col("pack") % parts
    cells = stored["queries"].withColumn("is_query", F.lit(True)).withColumn(
        "cell", F.explode(F.sequence(part * blocks, part * blocks + blocks - 1))).unionByName(
        stored["candidates"].withColumn("is_query", F.lit(False)).withColumn(
            "cell", F.explode(F.sequence(block, block + (parts - 1) * blocks, F.lit(blocks).cast("bigint")))))
    found = (cells.repartitionById(blocks * parts, F.col("cell").cast("int")).sortWithinPartitions("cell", "is_query")
             .mapInArrow(_search(k, cosine, exclude_self, decimals, "exclude" in queries.columns), FOUND))
    if blocks > 1:
        best_first = Window.partitionBy("qid").orderBy(F.round("raw", decimals).desc(), "cid")
        found = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return found
