"""Near-duplicate groups by consistent weighted sampling of TF-IDF word shingles.

A text is the weighted set of its five-word shingles. Improved consistent weighted
sampling draws shingles so that two texts draw the same one with a probability equal to
their weighted Jaccard similarity. As many further draws ignore the weights: copies may
share mostly shingles of little weight, as in a large group of copies, and differ in rare
ones. Draws are cut into bands; texts that agree in a whole band are compared, and their
similarity is computed exactly before they are linked. Linked texts form one group.

Document frequencies are counted over the whole corpus in a fixed number of hash buckets,
so the table that every task needs never grows. Within a band, texts are first compared
with a few leaders, which joins a large group of copies in a few comparisons per member.
Only texts that still lie in different groups are then compared with each other, block by
block, and only the groups that they connect are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.session import new_run_dir

SHINGLE = 5
BUCKET_BITS = 16
BANDS, ROWS = 12, 4
DRAWS = BANDS * ROWS
#: Texts of similarity 0.8, weighted or plain, share 38 of the 48 draws of that kind on
#: average; fewer than 25 occur once in a hundred thousand pairs, and at least one band
#: agrees for 998 of 1000 of them.
LEAST_SHARED = 25
#: Texts of every band that all its others are compared with, before any other pairs.
LEADERS = 3
#: Texts of one band in a block; two blocks are compared in one task.
BAND_BLOCK = 1024
#: Shingles drawn from at once; their variates fit into a core's cache.
BLOCK = 512


def _random_tables() -> dict[str, np.ndarray]:
    """The variates of the sampling scheme, looked up by hash; equal in every process."""
    random = np.random.default_rng(2010)
    size = 1 << 16
    return {"r": random.gamma(2, 1, size).astype("f4"), "beta": random.random(size).astype("f4"),
            "log_c": np.log(random.gamma(2, 1, size)).astype("f4"),
            "factors": (random.integers(1, 1 << 31, (2, DRAWS, 1)) * 2 + 1).astype("u4")}


TABLES = _random_tables()


class Shingler:
    """Hashes texts into shingles; remembers the hashes of the words it meets."""

    def __init__(self, remembered: int = 500_000):
        self.words: dict[str, int] = {}
        self.remembered = remembered

    def __call__(self, text: str) -> np.ndarray:
        """The sorted 32-bit hashes of all shingles, repeats included.

        Case and white space don't count. A text of fewer than five words is one shingle.
        """
        words = text.lower().split()
        known = self.words
        new = [w for w in words if w not in known]
        if new:
            if len(known) > self.remembered:
                known.clear()
                new = words
            distinct = list(dict.fromkeys(new))
            hashes = pd.util.hash_array(np.array(distinct, object), categorize=False)
            known.update(zip(distinct, hashes.tolist()))
        codes = np.fromiter(map(known.__getitem__, words), "u8", len(words))
        size = min(SHINGLE, len(codes))
        if not size:
            return np.empty(0, "u4")
        mixed = np.zeros(len(codes) - size + 1, "u8")
        for i in range(size):
            mixed = (mixed ^ codes[i:len(codes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.sort((mixed >> np.uint64(32)).astype("u4"))


def bucket(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint32(32 - BUCKET_BITS)


def weights(shingles: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles with their term frequency times inverse document frequency."""
    first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    distinct = shingles[first]
    return distinct, np.diff(first, append=len(shingles)) * idf[bucket(distinct)]


def draw(distinct: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One hash per draw, of the drawn shingle and its quantized weight."""
    out = np.empty(DRAWS, "u8")
    log_weight = np.log(weight).astype("f4")
    best = np.full(DRAWS, np.inf, "f4")
    for at in range(0, len(distinct), BLOCK):
        part = distinct[at:at + BLOCK]
        first, second = (part * factor >> np.uint32(16) for factor in TABLES["factors"])
        r, beta = TABLES["r"].take(first), TABLES["beta"].take(first)
        level = log_weight[at:at + BLOCK] / r
        level += beta
        np.floor(level, out=level)
        beta -= level
        beta -= 1
        beta *= r
        beta += TABLES["log_c"].take(second)
        value = beta
        chosen = value.argmin(axis=1)
        rows = np.arange(DRAWS)
        better = value[rows, chosen] < best
        best = np.where(better, value[rows, chosen], best)
        found = (part[chosen].astype("u8") << np.uint64(32)) | (
            level[rows, chosen].astype("i8").astype("u8") & np.uint64(0xFFFFFFFF))
        out = np.where(better, found, out)
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(30))


def draw_plain(distinct: np.ndarray) -> np.ndarray:
    """One hash per draw, of a shingle drawn whatever its weight."""
    out = np.full(DRAWS, np.iinfo("u4").max, "u4")
    for at in range(0, len(distinct), BLOCK):
        np.minimum(out, (distinct[at:at + BLOCK] * TABLES["factors"][0]).min(axis=1), out=out)
    mixed = out.astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def similarities(text: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weighted Jaccard similarity of a text to others, or the plain one where that is higher.

    Texts are given as ``weights`` returns them. Texts that share passages found in many
    documents weigh those little, yet may be copies.
    """
    shingles, weight = text
    sizes = np.array([len(x) for x, _ in others])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    theirs, their_weight = (np.concatenate(part) for part in zip(*others))
    place = np.minimum(np.searchsorted(shingles, theirs), len(shingles) - 1)
    same = shingles[place] == theirs
    common = np.add.reduceat(same, starts, dtype="i8")
    shared = np.add.reduceat(np.where(same, np.minimum(weight[place], their_weight), 0), starts)
    return np.maximum(shared / (weight.sum() + np.add.reduceat(their_weight, starts) - shared),
                      common / (len(shingles) + sizes - common))


def similarity(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """The similarity of two texts given by their shingles."""
    return float(similarities(weights(a, idf), [weights(b, idf)])[0])


def inverse_frequencies(shingled: DataFrame) -> np.ndarray:
    """Smoothed IDF per hash bucket over every row of the ``shingles`` column."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, total = np.zeros(1 << BUCKET_BITS, "i8"), 0
        for batch in batches:
            for shingles in batch["shingles"]:
                rising = bucket(np.frombuffer(shingles, "u4"))
                counts[rising[np.flatnonzero(np.diff(rising, prepend=-1))]] += 1
                total += 1
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": [-1, *filled], "count": [total, *counts[filled]]})

    counts = shingled.select("shingles").mapInPandas(count, "bucket long, count long").groupBy("bucket").agg(
        F.sum("count").alias("count")).toPandas()
    table = np.zeros((1 << BUCKET_BITS) + 1)
    table[counts["bucket"]] = counts["count"]  # the total is stored under -1, the last place
    return 1 + np.log((1 + table[-1]) / (1 + table[:-1]))


def _signatures(shingled: DataFrame, idf: np.ndarray) -> DataFrame:
    shared = shingled.sparkSession.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [weights(np.frombuffer(x, "u4"), shared.value) for x in batch["shingles"]]
            draws = [np.concatenate([draw(*text), draw_plain(text[0])]) for text in texts]
            bands = [np.bitwise_xor.reduce(d.reshape(2 * BANDS, ROWS) * np.arange(1, 2 * ROWS, 2, dtype="u8"), axis=1)
                     + np.arange(2 * BANDS, dtype="u8") for d in draws]
            yield pd.DataFrame({"id": batch["id"], "key": batch["key"], "bands": [b.view("i8") for b in bands],
                                "draws": [d.astype("u1").view("i1") for d in draws]})

    return shingled.mapInPandas(sign, "id long, key string, bands array<long>, draws array<tinyint>")


def _shared_draws(a: str, b: str) -> Column:
    """The number of equal draws, of the weighted or of the plain ones, whichever is larger.

    One byte of each draw is compared, so unlike draws count as equal once in 256 times.
    """
    return F.greatest(*[F.size(F.filter(F.zip_with(F.slice(a, start, DRAWS), F.slice(b, start, DRAWS),
                                                   lambda x, y: x == y), lambda same: same))
                        for start in (1, DRAWS + 1)])


def near_duplicates(docs: DataFrame, least: float = 0.8, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, group_id`` for every document; the group is its smallest id.

    Texts of a similarity of ``least`` or more are linked, and linked texts share a group.
    Equal texts always do. Blank and null texts are no copies of anything and stand alone,
    as do rows without an id, whose group is null. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    store = lambda table, name: (table.write.parquet(f"{folder}/{name}"), spark.read.parquet(f"{folder}/{name}"))[1]
    ids = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    texts = ids.where(F.col("id").isNotNull() & F.col("text").rlike(r"\S"))
    shingled = store(_shingles(texts.select("id", "text", F.md5("text").alias("key"))), "shingles")
    idf = inverse_frequencies(shingled)
    signed = store(_signatures(shingled, idf), "signed")
    distinct = store(signed.groupBy("key").agg(F.min("id").alias("id"), F.first("bands").alias("bands"),
                                               F.first("draws").alias("draws")), "distinct")
    draws = distinct.select("id", "draws")

    members = distinct.select("id", F.explode("bands").alias("band")).distinct()
    full = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = store(members.join(full, "band"), "members")
    shingles = store(shingled.select("id", "key", "shingles").join(members.select("id"), "id", "left_semi")
                     .dropDuplicates(["id", "key"]).drop("key"), "compared")

    links = store(_verified(_leader_pairs(members, draws), shingles, idf, least), "links")
    groups = store(components(links).withColumnRenamed("node", "id"), "groups")
    apart = _groups_apart(members, groups)
    bridges = store(_bridges(apart, distinct.select("id", "bands", "draws"), shingles, idf, least), "bridges")
    merged = components(bridges).select(F.col("node").alias("old"), F.col("root").alias("new"))
    grouped = (distinct.select("key", "id").join(groups, "id", "left")
               .select("key", F.coalesce("root", "id").alias("old")).join(merged, "old", "left")
               .select("key", F.coalesce("new", "old").alias("group_id")))
    known = signed.select("id", "key").join(store(grouped, "grouped"), "key").select("id", "group_id")
    alone = ids.where(F.col("id").isNull() | ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))).select(
        "id", F.col("id").alias("group_id"))
    return known.unionAll(alone).select(F.col("id").alias(id_column), "group_id")


def _shingles(texts: DataFrame) -> DataFrame:
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "key": batch["key"],
                                "shingles": [shingler(t).tobytes() for t in batch["text"]]})

    return texts.mapInPandas(hashes, "id long, key string, shingles binary")


def _groups_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands that still hold texts of different groups, with the band's size."""
    labelled = members.join(groups, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    mixed = labelled.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.count("*").alias("size")).where("low < high")
    return labelled.join(mixed.select("band", "size"), "band")


def _leader_pairs(members: DataFrame, draws: DataFrame) -> DataFrame:
    """Every member with the leaders of its band: the smallest id, and others by hashed id."""
    leaders = members.groupBy("band").agg(F.array_distinct(F.array(F.min("id"), *[
        F.min_by("id", F.xxhash64("id", F.lit(turn))) for turn in range(1, LEADERS)])).alias("leaders"))
    pairs = (members.join(leaders, "band").select("id", F.explode("leaders").alias("leader"))
             .where("id != leader")
             .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())
    return (pairs.join(draws.select(F.col("id").alias("a"), F.col("draws").alias("of_a")), "a")
            .join(draws.select(F.col("id").alias("b"), F.col("draws").alias("of_b")), "b")
            .where(_shared_draws("of_a", "of_b") >= LEAST_SHARED).select("a", "b"))


def _bridges(apart: DataFrame, signed: DataFrame, shingles: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """``u, v``: the groups of any two similar texts that share a band but not a group yet.

    A band is cut into blocks of about ``BAND_BLOCK`` texts. Every two blocks meet in one
    task, which compares their draws as matrices, and exactly what shares enough of them.
    """
    shared = apart.sparkSession.sparkContext.broadcast(idf)
    blocks = F.ceil(F.col("size") / BAND_BLOCK)
    held = apart.join(signed, "id").join(shingles, "id").select(
        "band", "id", "root", "bands", "draws", "shingles", blocks.alias("blocks"),
        F.pmod(F.xxhash64("id"), blocks).alias("block"))
    met = held.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "root", "bands", "draws", "shingles")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _runs(batches, ["band", "low", "high"]):
            band, low, high = rows[["band", "low", "high"]].iloc[0]
            block, roots = rows["block"].to_numpy(), rows["root"].to_numpy()
            bands, draws = np.stack(rows["bands"].to_numpy()), np.stack(rows["draws"].to_numpy())
            left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
            texts = [weights(np.frombuffer(x, "u4"), shared.value) for x in rows["shingles"]]
            for i in left:
                equal = (draws[right] == draws[i]).reshape(-1, 2, DRAWS).sum(axis=2).max(axis=1)
                near = right[equal >= LEAST_SHARED]
                near = near[(roots[near] < roots[i]) if low == high else (roots[near] != roots[i])]
                if len(near):  # a pair that shares several bands is compared in the first of them
                    near = near[bands[i][(bands[near] == bands[i]).argmax(axis=1)] == band]
                if len(near):
                    found = roots[near[similarities(texts[i], [texts[j] for j in near]) >= least]]
                    yield pd.DataFrame({"u": roots[i], "v": np.unique(found)})

    place = ["band", "low", "high"]
    return (met.repartition(*place).sortWithinPartitions(*place)
            .mapInPandas(compare, "u long, v long").distinct())


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key in turn, from batches sorted by the keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[keys].to_numpy()
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held)
            held = []
        for start, end in zip([0, *starts], [*starts, len(batch)]):
            held.append(batch.iloc[start:end])
            if end < len(batch):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held)


def _verified(pairs: DataFrame, shingles: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The pairs whose texts reach the similarity."""
    shared = pairs.sparkSession.sparkContext.broadcast(idf)

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(np.frombuffer(x, "u4"), np.frombuffer(y, "u4"), shared.value)
                          for x, y in zip(a, b)], dtype="float64")

    return (pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(shingles.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .where(compare("of_a", "of_b") >= least).select(F.col("a").alias("u"), F.col("b").alias("v")))


def keep_one(docs: DataFrame, least: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: one row with the smallest id of each group stays.

    Rows are told apart by id and text, so an id may be repeated. Blank and null texts and
    rows without an id all stay. Columns stay as they are.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "kept-texts")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("content"),
                       F.coalesce(F.col(text).rlike(r"\S"), F.lit(False)).alias("filled"))
    compared = F.col("id").isNotNull() & F.col("filled")
    texts = rows.where(compared).select("content", F.col("row").getField(text).alias("text"))
    groups = near_duplicates(texts, least, "content", "text").distinct()
    (rows.where(compared).groupBy("id", "content").agg(F.count("*").alias("times")).join(groups, "content")
     .groupBy("group_id").agg(F.min(F.struct("id", "content", "times")).alias("kept")).select("kept.*")
     .write.parquet(folder))
    kept = rows.where(compared).join(spark.read.parquet(folder), ["id", "content"])
    stay = (rows.where(~compared).select("row").unionAll(kept.where("times = 1").select("row"))
            .unionAll(kept.where("times > 1").dropDuplicates(["id", "content"]).select("row")))
    return stay.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
