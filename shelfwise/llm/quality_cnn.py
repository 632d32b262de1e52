"""Text quality by a byte-level convolutional network, trained and run in NumPy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned filters
slide over the embedded bytes of a chunk, and each filter keeps its largest response
there (max pooling). The pooled responses, averaged over the chunks, and their squares go
through a logistic unit. Text that repeats itself or consists of symbols, tables or
capitals answers fewer filters than prose does, which is what the unit picks up.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, STEP = 512, 448
WIDTH, EMBED, FILTERS = 8, 4, 32
PAD = 256
SLICE_CHUNKS = 64


@dataclass
class Network:
    """Byte embeddings, filters, their biases, and the logistic unit.

    A filter's largest response grows with the places it was tried at, so its bias has a
    part that follows the logarithm of how full the chunk is.
    """

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    by_fill: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.by_fill, self.weights, self.offset]


def chunks(text: str | None) -> np.ndarray:
    """The byte ids of a whole text in overlapping rows; an empty text is one row of padding."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    rows = max(1, -(-(len(data) - (CHUNK - STEP)) // STEP))
    padded = np.full((rows - 1) * STEP + CHUNK, PAD, np.int16)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def _windows(net: Network, rows: np.ndarray) -> np.ndarray:
    """Embedded bytes under the filters at every place: chunks x places x inputs."""
    embedded = net.embed[rows].reshape(len(rows), -1)
    return np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBED, axis=1)[:, ::EMBED]


def _responses(net: Network, rows: np.ndarray) -> np.ndarray:
    windows = _windows(net, rows)
    flat = np.ascontiguousarray(windows).reshape(-1, WIDTH * EMBED) @ net.filters
    return flat.reshape(len(rows), -1, FILTERS)


def _fill(rows: np.ndarray) -> np.ndarray:
    return np.log((1 + (rows != PAD).sum(axis=1, dtype="f4")) / CHUNK)[:, None]


def pooled(net: Network, rows: np.ndarray) -> np.ndarray:
    """Each filter's largest response in each chunk."""
    out = [_responses(net, rows[i:i + SLICE_CHUNKS]).max(axis=1)
           for i in range(0, len(rows), SLICE_CHUNKS)]
    return np.tanh(np.concatenate(out) + net.bias + net.by_fill * _fill(rows))


def _inputs(mean: np.ndarray) -> np.ndarray:
    return np.concatenate([mean, mean * mean], axis=-1)


def scores(net: Network, texts: Iterable[str | None]) -> np.ndarray:
    """The probability of good quality for every text, each read to its end."""
    means, waiting, sizes = [], [], []

    def flush() -> None:
        if waiting:
            values = pooled(net, np.concatenate(waiting))
            starts = np.cumsum([0, *sizes[:-1]])
            means.append(np.add.reduceat(values, starts) / np.array(sizes)[:, None])
            waiting.clear()
            sizes.clear()

    for text in texts:
        rows = chunks(text)
        waiting.append(rows)
        sizes.append(len(rows))
        if sum(sizes) >= 4 * SLICE_CHUNKS:
            flush()
    flush()
    if not means:
        return np.empty(0)
    logits = _inputs(np.concatenate(means).astype("f8")) @ net.weights + net.offset[0]
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def fit(texts: list[str | None], labels: list[int], epochs: int = 10, batch: int = 32,
        rate: float = 0.01, seed: int = 7) -> Network:
    """Train by Adam on the logistic loss, both classes weighing the same.

    Only the place of its largest response passes a filter's gradient back. Without texts
    of both classes the loss is that of the labels at hand; without any text, every score
    is one half.
    """
    random = np.random.default_rng(seed)
    draw = lambda *shape, scale: random.normal(0, scale, shape).astype("f4")
    net = Network(draw(PAD + 1, EMBED, scale=0.5), draw(WIDTH * EMBED, FILTERS, scale=0.25),
                  np.full(FILTERS, -1, "f4"), np.zeros(FILTERS, "f4"), np.zeros(2 * FILTERS),
                  np.zeros(1))
    rows, targets = [chunks(text) for text in texts], np.asarray(labels, "f8")
    share = targets.mean() if len(targets) else 0.5
    balance = np.where(targets == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in net.parameters()]
    steps, total = 0, max(1, epochs * -(-len(rows) // batch))
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            steps += 1
            gradients = _gradients(net, [rows[i] for i in chosen], targets[chosen], balance[chosen])
            pace = rate * (1 - steps / (total + 1))
            for value, gradient, (first, second) in zip(net.parameters(), gradients, moments):
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient * gradient - second)
                value -= pace * (first / (1 - 0.9 ** steps)) / (np.sqrt(second / (1 - 0.99 ** steps)) + 1e-8)
    return net


def _gradients(net: Network, docs: list[np.ndarray], targets: np.ndarray,
               balance: np.ndarray) -> list[np.ndarray]:
    rows, sizes = np.concatenate(docs), np.array([len(d) for d in docs])
    places = np.concatenate([_responses(net, rows[i:i + SLICE_CHUNKS]).argmax(axis=1)
                             for i in range(0, len(rows), SLICE_CHUNKS)])
    under = rows[np.arange(len(rows))[:, None, None], places[:, :, None] + np.arange(WIDTH)]
    inputs = net.embed[under].reshape(len(rows), FILTERS, -1)
    fill = _fill(rows)
    values = np.tanh(np.einsum("cfi,if->cf", inputs, net.filters) + net.bias + net.by_fill * fill)
    doc = np.repeat(np.arange(len(docs)), sizes)
    means = np.add.reduceat(values, np.cumsum([0, *sizes[:-1]])) / sizes[:, None]
    logits = _inputs(means) @ net.weights + net.offset[0]
    error = balance * (1 / (1 + np.exp(-np.clip(logits, -60, 60))) - targets) / len(docs)
    head = _inputs(means).T @ error + 1e-4 * net.weights
    to_means = error[:, None] * (net.weights[:FILTERS] + 2 * means * net.weights[FILTERS:])
    to_values = ((to_means / sizes[:, None])[doc] * (1 - values * values)).astype("f4")
    to_filters = np.einsum("cfi,cf->if", inputs, to_values)
    to_embed = np.zeros_like(net.embed)
    spread = (to_values[:, :, None] * net.filters.T[None]).reshape(*under.shape, EMBED)
    np.add.at(to_embed, under, spread)
    return [to_embed, to_filters, to_values.sum(axis=0), (to_values * fill).sum(axis=0), head, np.array([error.sum()])]


def held_out(doc_id) -> F.Column:
    """Whether a document is kept for testing: a third of all, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1000,
          longest: int = 100_000) -> Network:
    """Fit on a bounded sample of the labelled documents that are not held out.

    The sample is the ``rows_per_class`` documents of either label whose hashed ids are
    smallest, among those of at most ``longest`` characters. Rows with a null id, text or
    label take no part. Only this sample reaches the driver.
    """
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("quality")).where(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(order, "doc_id").limit(2 * rows_per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    sample = texts.join(F.broadcast(chosen.distinct()), "doc_id").toPandas()
    sample["order"] = [hash_order(i) for i in sample["doc_id"]]
    sample = sample.sort_values(["order", "doc_id", "text"]).groupby("quality").head(rows_per_class)
    return fit(sample["text"].tolist(), sample["quality"].tolist())


def hash_order(doc_id: int) -> int:
    """A fixed pseudo-random order of ids, the same on every machine."""
    return int(doc_id) * 0x9E3779B97F4A7C15 % (1 << 64)


def score(docs: DataFrame, net: Network, text: str = "text", out: str = "score") -> DataFrame:
    """Add every document's probability of good quality; null and empty texts get one too.

    Other columns pass through; one already named like ``out`` is replaced.
    """

    @F.pandas_udf("double")
    def score_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(net, texts), dtype="float64")

    return docs.withColumn(out, score_batch(F.col(text)))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose score reaches ``least``, with their columns as they were."""
    net = train(docs, labels)
    column = "quality_score"
    while column in docs.columns:
        column += "_"
    return score(docs, net, out=column).where(F.col(column) >= least).drop(column)
