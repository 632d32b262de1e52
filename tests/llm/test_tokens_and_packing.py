"""Token ids against the tokenizer library, exact file round trips, and packing against brute force."""

import io
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import jobs, packing, token_files, trie_bpe
from shelfwise.llm.word_units import tokenizer_json

#: Unusual texts, made up for the test.
TEXTS = ["", None, " \t ", "Plain words, isn't it? WE'LL see 12.5%", "a_b__c", "İstanbul ß ſ ½ ² ⅷ", "x" * 20_000,
         "日本語テキスト、漢字。", "é é", "​ zero", "ﬁ Ǆ 😀😀", "<|startoftext|>A<|ENDOFTEXT|>b<|endoftext|>", "'s't 's",
         "नमस्ते १२३", "next\u0085line\xa0blank", "\x00\x01", "same text", "same text"]
TABLE = "doc_id long, text string, ids string, n_tokens string"


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def table(spark, first=0):
    return spark.createDataFrame([(first + i, t, "x", "y") for i, t in enumerate(TEXTS)], TABLE)


def test_trie_encoding_and_decoding_equal_the_library(spark, library):
    rows = trie_bpe.decode(trie_bpe.encode(table(spark))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == expected(library, row.text), row.text
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    assert trie_bpe.encode(table(spark).limit(0)).count() == 0


def test_a_round_trip_encodes_every_text_once(spark, capsys):
    trie_bpe.decode(trie_bpe.encode(table(spark))).explain()
    assert capsys.readouterr().out.count("encode_batch(") == 1


def test_random_words_encode_like_the_library(library):
    draw = random.Random(3)
    words = ["".join(draw.choice("aeinorst'.-é") for _ in range(draw.randint(1, 14))) for _ in range(3000)]
    text = " ".join(words)
    for encoder in (trie_bpe._loaded(tokenizer_json())[1], token_files._encoder(tokenizer_json())):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected(library, text)


def test_files_give_back_every_document_in_order(spark, library):
    rows = sorted(token_files.write_and_read(table(spark, first=5).repartition(3)).collect(), key=lambda r: r.doc_id)
    start = 0
    for number, (row, text) in enumerate(zip(rows, TEXTS, strict=True)):
        ids = [*expected(library, text), token_files.END_ID]
        assert (row.doc_id, row.start, row.n_tokens) == (5 + number, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_files_of_odd_tables(spark):
    odd = spark.createDataFrame([(None, "b"), (1, "b"), (1, "a"), (None, None)], "doc_id long, text string")
    rows = sorted(token_files.write_and_read(odd).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 1, 1]
    assert token_files.write_and_read(odd.limit(0)).count() == 0


def test_blocks_are_cut_and_joined_exactly():
    class Kept(io.BytesIO):
        def close(self):
            self.data = self.getvalue()

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    random_ids = np.random.default_rng(5)
    block = token_files.BLOCK_IDS
    docs = [(i, random_ids.integers(0, 1 << 32, n, dtype="u4").tobytes())
            for i, n in enumerate([0, 1, block - 1, block, block + 1, 3 * block + 7, 0, 5])]
    out = Kept()
    writer = token_files.PlaneWriter(out)
    for doc in docs:
        writer.add(*doc)
    writer.close()
    assert list(token_files.read_documents(Source(out.data))) == docs
    with pytest.raises(ValueError, match="cut short"):
        list(token_files.read_documents(Source(out.data[:-1])))


def brute_force(lengths, sources, clusters, capacity):
    """Every piece looks at all bins and takes the tightest compatible one."""
    bins, placed = [], []
    whole = [(n // capacity, i) for i, n in enumerate(lengths)]
    for count, _ in whole:
        bins += [[0, set()] for _ in range(count)]
    for length, i in sorted(((n % capacity, i) for i, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1])):
        marks = {("s", sources[i])} | {("c", clusters[i])}
        marks = {m for m in marks if m[1] is not None}
        fitting = [(room, at) for at, (room, held) in enumerate(bins) if room >= length and not held & marks]
        if not fitting:
            bins.append([capacity, set()])
        at = min(fitting)[1] if fitting else len(bins) - 1
        placed.append((i, at, capacity - bins[at][0]))
        bins[at][0] -= length
        bins[at][1] |= marks
    return placed


def test_packing_takes_the_tightest_compatible_bin():
    draw = random.Random(1)
    for _ in range(30):
        n = draw.randint(1, 120)
        lengths = [draw.choice([draw.randint(0, 30), draw.randint(0, 250)]) for _ in range(n)]
        sources = [draw.choice([None, "a", "a", "b", *"cdefgh"]) for _ in range(n)]
        clusters = [draw.choice([None, *range(20)]) for _ in range(n)]
        packed = packing.pack_group(lengths, sources, clusters, 100)
        rests = [(p[0], p[4], p[5]) for p in packed if p[3] < 100]
        assert rests == brute_force(lengths, sources, clusters, 100)


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i * 9], "changed", *words[i * 9 + 1:]]), f"source{i}") for i in range(12)]
    rows += [(100, "Another text", "source100")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = [r for r in jobs.packed_documents(spark, str(tmp_path)).collect() if r.doc_id < 100]
    assert len(packed) == len({r.bin_id for r in packed}) == 12


def test_packed_table_is_whole_and_free_of_conflicts(spark):
    draw = random.Random(2)
    rows = [(i, draw.randint(1, 700), draw.choice("aaabcdefghij"), str(i % 150), 0) for i in range(400)]
    rows += [(400, None, "a", None, 0), (401, 0, None, "1", 0), (None, 50, None, None, 0), (3, 20, "a", "3", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster string, group int")
    out = packing.pack(docs, capacity=256, group_rows=100).toPandas()
    assert out["piece_tokens"].sum() == sum(r[1] or 0 for r in rows)
    assert set(out.loc[out["bin_id"].isna(), "doc_id"]) == {400, 401}
    placed = out.dropna(subset=["bin_id"]).sort_values(["bin_id", "bin_start"])
    for _, held in placed.groupby("bin_id"):
        ends = (held["bin_start"] + held["piece_tokens"]).tolist()
        assert ends[-1] <= 256 and held["bin_start"].tolist() == [0, *ends[:-1]]
        sources = [rows[int(i)][2] for i in held["doc_id"].dropna()]
        assert len(sources) == len(set(sources))
    assert packing.pack(docs.limit(0)).count() == 0
