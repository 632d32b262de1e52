"""Packing documents into training sequences by best fit under conflicts.

A sequence (bin) of fixed length must not hold two documents of one source, nor two of one
duplicate cluster. Bins are ordered by the room they have left, and each carries a bitmap
of its sources and one of its clusters. A document goes to the tightest bin that has room:
the search starts at the first such bin and moves on to its successors until the bitmaps
show no conflict. If no bin is left, a new one opens. Longer documents come first.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that one task packs together. A hash of the id deals them out, so every group
#: has its share of a large source or cluster.
GROUP_ROWS = 8192
PACKED = "n_tokens long, piece int, piece_start long, piece_tokens long, bin_id long, bin_start long"


class Bins:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[tuple[int, int]] = []  # (room left, bin), rising
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """The bin of a piece and where it starts there; source and cluster are single bits."""
        at = bisect_left(self.by_room, (length, -1))
        while at < len(self.by_room):
            room, number = self.by_room[at]
            if not (self.sources[number] & source or self.clusters[number] & cluster):
                del self.by_room[at]
                break
            at += 1
        else:
            room, number = self.capacity, len(self.sources)
            self.sources.append(0)
            self.clusters.append(0)
        self.sources[number] |= source
        self.clusters[number] |= cluster
        if room > length:
            insort(self.by_room, (room - length, number))
        return number, self.capacity - room


def pack_group(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple]:
    """``(row, piece, piece_start, piece_tokens, bin, bin_start)`` for every piece.

    A document longer than a bin fills bins of its own, and its rest is packed like others.
    A null source or cluster conflicts with nothing.
    """
    bits: dict = {}
    bit = lambda kind, value: 0 if value is None else 1 << bits.setdefault(kind, {}).setdefault(value, len(bits[kind]))
    counts = pd.Series(clusters, dtype=object).value_counts()
    shared = set(counts.index[counts > 1])
    bins, packed = Bins(capacity), []
    rests = []
    for row, length in enumerate(lengths):
        whole = length // capacity
        for piece in range(whole):
            packed.append((row, piece, piece * capacity, capacity, *bins.place(capacity, 0, 0)))
        if length % capacity:
            rests.append((length % capacity, row, whole))
    for length, row, piece in sorted(rests, key=lambda x: (-x[0], x[1])):
        cluster = clusters[row] if clusters[row] in shared else None
        packed.append((row, piece, piece * capacity, length,
                       *bins.place(length, bit("source", sources[row]), bit("cluster", cluster))))
    return packed


def pack(docs: DataFrame, capacity: int = 4096, length: str = "n_tokens", source: str = "source",
         cluster: str = "cluster", id_column: str = "doc_id", group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per piece of each document: where it lies in the document and in its bin.

    ``length`` counts a document's tokens. A document without tokens (null or zero) has one
    row whose ``bin_id`` is null. Bins of different groups have different ids. Returns the
    id column and ``n_tokens, piece, piece_start, piece_tokens, bin_id, bin_start``.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(length).cast("long").alias("length"),
                       F.col(source).cast("string").alias("source"), F.col(cluster).cast("string").alias("cluster"))
    n_groups = max(1, -(-docs.select(id_column).count() // group_rows))
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("doc", "cluster"), F.lit(n_groups)))

    def pack_rows(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["doc", "length", "source", "cluster"], kind="stable").reset_index(drop=True)
        text = lambda name: [None if pd.isna(x) else x for x in batch[name]]
        lengths = batch["length"].fillna(0).astype("int64").clip(lower=0)
        packed = pack_group(lengths.tolist(), text("source"), text("cluster"), capacity)
        packed += [(row, 0, 0, 0, None, None) for row in lengths.index[lengths == 0]]
        out = pd.DataFrame(packed, columns=["row", "piece", "piece_start", "piece_tokens", "bin", "bin_start"])
        return pd.DataFrame({
            id_column: batch["doc"].astype("Int64").take(out["row"]).array, "n_tokens": lengths.take(out["row"]).array,
            "piece": out["piece"], "piece_start": out["piece_start"], "piece_tokens": out["piece_tokens"],
            "bin_id": out["bin"].astype("Int64") + (int(key[0]) << 32), "bin_start": out["bin_start"].astype("Int64")})

    return (grouped.repartition(2 * n_groups, "group").groupBy("group")
            .applyInPandas(pack_rows, f"`{id_column}` long, {PACKED}"))
