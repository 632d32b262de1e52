"""Token-id files in byte planes: blocks of ids, transposed, compressed plane by plane.

A file holds the ids of the documents of one key range. Ids are cut into fixed-size
blocks. A block is turned into its four byte planes (all lowest bytes, then all second
bytes, and so on), and every plane is compressed by itself: high planes are nearly
constant, so they take almost no room. After the planes come the index of the blocks
(where each plane lies) and the documents (id, number of ids), then their places and the
file's mark, so that a reader can fetch any block without the rest.
"""

from __future__ import annotations

import functools
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from shelfwise.llm.word_units import UnitEncoder, tokenizer_json
from shelfwise.session import new_run_dir

MARK = b"IDPLANE1"
BLOCK_IDS = 1 << 16
PLANES = 4
END_ID = 1
WORD_END = "</w>"
WORDS_PER_CALL = 10_000
MANIFEST = ("path string, first_doc long, last_doc long, n_docs long, n_ids long")
DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                          T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])


class PlaneWriter:
    """Writes documents to a stream; memory stays at one block plus the current document."""

    def __init__(self, out):
        self.out, self.at = out, 0
        self.pending, self.n_pending = [], 0
        self.blocks: list[tuple[int, ...]] = []
        self.docs: list[int | None] = []
        self.counts: list[int] = []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def _put(self, data: bytes) -> int:
        self.out.write(data)
        self.at += len(data)
        return len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document's ids, given as little-endian unsigned 32-bit integers."""
        self.docs.append(doc_id)
        self.counts.append(len(ids) // PLANES)
        self.pending.append(ids)
        self.n_pending += len(ids) // PLANES
        if self.n_pending >= BLOCK_IDS:
            data = memoryview(b"".join(self.pending))
            whole = self.n_pending // BLOCK_IDS * BLOCK_IDS * PLANES
            for start in range(0, whole, BLOCK_IDS * PLANES):
                self._block(data[start:start + BLOCK_IDS * PLANES])
            self.pending, self.n_pending = [bytes(data[whole:])], (len(data) - whole) // PLANES

    def _block(self, data: memoryview | bytes) -> None:
        planes = np.frombuffer(data, np.uint8).reshape(-1, PLANES).T
        start = self.at
        self.blocks.append((start, *(self._put(self.compressor.compress(p.tobytes())) for p in planes)))

    def close(self) -> None:
        if self.n_pending:
            self._block(b"".join(self.pending))
        null = np.array([d is None for d in self.docs], np.uint8)
        parts = [np.array(self.blocks, "<i8").tobytes(), null.tobytes(),
                 np.array([d or 0 for d in self.docs], "<i8").tobytes(),
                 np.array(self.counts, "<i8").tobytes()]
        index = self._put(self.compressor.compress(b"".join(parts)))
        self._put(struct.pack("<qqq", len(self.blocks), len(self.docs), index) + MARK)
        self.out.close()


def read_documents(source) -> Iterator[tuple[int | None, bytes]]:
    """The documents of one file in order, fetched block by block."""
    tail = struct.calcsize("<qqq") + len(MARK)
    size = source.size()
    source.seek(size - tail)
    footer = source.read(tail)
    if footer[-len(MARK):] != MARK:
        raise ValueError("not a token-id file, or cut short")
    n_blocks, n_docs, index = struct.unpack("<qqq", footer[:-len(MARK)])
    expand = zstandard.ZstdDecompressor().decompress
    source.seek(size - tail - index)
    data = expand(source.read(index))
    blocks = np.frombuffer(data, "<i8", n_blocks * (1 + PLANES)).reshape(n_blocks, 1 + PLANES)
    null = np.frombuffer(data, np.uint8, n_docs, blocks.nbytes)
    docs, counts = np.frombuffer(data, "<i8", 2 * n_docs, blocks.nbytes + n_docs).reshape(2, n_docs)
    ready, at, following = b"", 0, iter(blocks.tolist())
    for doc, missing, count in zip(docs.tolist(), null.tolist(), counts.tolist()):
        parts, need = [ready[at:at + count * PLANES]], count * PLANES
        at += len(parts[0])
        need -= len(parts[0])
        while need:
            start, *sizes = next(following)
            source.seek(start)
            planes = [np.frombuffer(expand(source.read(n)), np.uint8) for n in sizes]
            ready = np.stack(planes, axis=1).tobytes()
            parts.append(ready[:need])
            at = len(parts[-1])
            need -= at
        yield None if missing else doc, b"".join(parts)


def _open(path: str):
    system, inner = fs.FileSystem.from_uri(path)
    return system, inner


@functools.lru_cache(maxsize=2)
def _encoder(text: str) -> UnitEncoder:
    """The library's tokenizer, kept by each Python worker for all its tasks."""
    whole, lower = Tokenizer.from_str(text), Tokenizer.from_str(text)
    for tokenizer in (whole, lower):
        tokenizer.no_truncation()
        tokenizer.no_padding()
    lower.encode_special_tokens = True  # a lower-cased word never spells a special token
    special = [t.content for t in whole.get_added_tokens_decoder().values()]
    vocabulary = whole.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        """Many words in one call; the last token of each word shows where it ends."""
        found: list[bytes] = []
        for at in range(0, len(words), WORDS_PER_CALL):
            joined = " ".join(words[at:at + WORDS_PER_CALL])
            ids = np.array(lower.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            for stop in ((np.flatnonzero(ends[ids]) + 1) * PLANES).tolist():
                found.append(data[start:stop])
                start = stop
        return found

    return UnitEncoder(special, encode_words, lambda text: np.array(
        whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes())


def count_tokens(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                 out: str = "n_tokens") -> DataFrame:
    """Add the number of token ids of every whole text; a null text has none."""
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(x) // PLANES for x in _encoder(rules.value).encode(texts.tolist())], dtype="int64")

    return docs.withColumn(out, count(F.col(text)))


def write(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``doc_id, text`` and write the ids to files in ascending document order.

    Returns the manifest: one row per file with its key range and counts. Files get names
    that are never used twice, and only a task that ends well lists its file, so a repeated
    task leaves at most an unlisted file behind. Texts are shuffled once, by key range.
    A null or empty text has the end id alone. A null ``doc_id`` comes first; equal ones
    are ordered by text. Other columns are not stored. No rows give no files.
    """
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def write_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, first, last = _encoder(rules.value), None, None, None
        for batch in batches:
            if writer is None:
                path = f"{folder}/{uuid.uuid4().hex}.idplanes"
                system, inner = _open(path)
                system.create_dir(inner.rpartition("/")[0], recursive=True)
                writer = PlaneWriter(system.open_output_stream(inner))
            ids = [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
            for doc_id, encoded in zip(ids, encoder.encode(batch["text"].tolist())):
                writer.add(doc_id, encoded + end)
            known = [x for x in ids if x is not None]
            if known:
                first, last = known[0] if first is None else first, known[-1]
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"path": [path], "first_doc": pd.array([first], "Int64"),
                                "last_doc": pd.array([last], "Int64"),
                                "n_docs": [len(writer.docs)], "n_ids": [sum(writer.counts)]})

    # The ids travel as text, since pandas would turn a nullable integer into a float.
    manifest = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                .select(F.col("doc_id").cast("string"), "text")
                .mapInPandas(write_range, MANIFEST))
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: ``doc_id, start, n_tokens, ids`` per document.

    ``start`` counts the ids of all documents before it, over all files; ``ids`` holds
    little-endian unsigned 32-bit integers. One task reads one file, a block at a time.
    """
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist()):
                system, inner = _open(path)
                with system.open_input_file(inner) as source:
                    rows, size = [], 0
                    for doc_id, ids in read_documents(source):
                        rows.append((doc_id, start, len(ids) // PLANES, ids))
                        start, size = start + len(ids) // PLANES, size + len(ids)
                        if size > 16_000_000:
                            yield _rows(rows)
                            rows, size = [], 0
                    yield _rows(rows)

    def _rows(rows: list[tuple]) -> pd.DataFrame:
        columns = list(zip(*rows)) or [[], [], [], []]
        return pd.DataFrame({"doc_id": pd.array(columns[0], "Int64"), "start": columns[1],
                             "n_tokens": columns[2], "ids": columns[3]})

    return files.repartition(max(1, manifest.count())).mapInPandas(read_files, DOCUMENTS)


def write_and_read(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write a new set of token-id files to the shared folder and read it back."""
    return read(write(docs, new_run_dir(docs.sparkSession, "token-files"), tokenizer))
