"""BPE encoding by a depth-first walk over a trie of distinct words, and decoding.

A BPE encoding can be built from left to right: the encoding of a prefix is the encoding
of a shorter prefix plus one last token, and that token is the only suffix whose boundary
no merge would cross. The last token of a prefix therefore depends on the prefix alone.
Distinct words go into a trie, and the walk finds the last token of every node once,
however many words pass through it. A word's ids follow from the last tokens on its path.
"""

from __future__ import annotations

import functools
import json
import re
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.word_units import UnitEncoder, tokenizer_json

#: Words of a trie, which take about 5 MB.
WORDS_PER_TRIE = 8_000
END = "</w>"
#: Added to the code point of a word's last symbol, so that every symbol is one character.
LAST = 0x10000
TOKEN = ""


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    symbol = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [symbol[b] for b in range(256)]


class TrieBpe:
    """The merge rules of a word-end BPE tokenizer and the trie walk that applies them."""

    def __init__(self, text: str):
        spec = json.loads(text)
        self.library = Tokenizer.from_str(text)
        self.symbol = byte_symbols()
        one = self._one_character_symbols
        self.ids = {one(token): i for token, i in spec["model"]["vocab"].items()}
        self.token = {i: token for token, i in self.ids.items()}
        self.size = {i: len(token) for token, i in self.ids.items()}
        #: The tokens spelled backwards, as nested tables; TOKEN holds the id of a whole token.
        self.backwards: dict = {}
        for token, i in self.ids.items():
            node = self.backwards
            for symbol in reversed(token):
                node = node.setdefault(symbol, {})
            node[TOKEN] = i
        self.rank, self.parts = {}, {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            left, right = one(left), one(right)
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (left, right, rank))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.apart: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _one_character_symbols(token: str) -> str:
        core = token[:-len(END)] if token.endswith(END) else ""
        return core[:-1] + chr(ord(core[-1]) + LAST) if core else token

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stand at one edge of a token while it is merged, each with the
        rank of the merge that absorbs it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            *halves, until = self.parts[token]
            token = halves[side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens survive: no merge across their boundary comes
        before the merges that built them. Of equal merges the leftmost comes first."""
        starts = self._edge(self.token[right], 0)
        known = not any((rank := self.rank.get((x, y))) is not None
                        and rank < x_until and rank <= y_until
                        for x, x_until in self._edge(self.token[left], 1) for y, y_until in starts)
        if len(self.apart) > 250_000:
            self.apart.clear()
        self.apart[left, right] = known
        return known

    def symbols(self, word: str) -> str:
        chars = word.encode("utf-8").decode("latin-1").translate(self.symbol)
        return chars[:-1] + chr(ord(chars[-1]) + LAST)

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of distinct words.

        Words go in order, so those with a common beginning share a trie, and its size is bounded.
        """
        words, found = sorted(words), {}
        for start in range(0, len(words), WORDS_PER_TRIE):
            found.update(self._walk(words[start:start + WORDS_PER_TRIE]))
        return found

    def _walk(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of distinct words, found in one depth-first walk over their trie."""
        trie: dict = {}
        for word in words:
            node = trie
            symbols = self.symbols(word)
            for symbol in symbols[:-1]:
                node = node.setdefault(symbol, {})
            node[symbols[-1]] = word
        found, backwards, sizes, apart = {}, self.backwards, self.size, self.apart
        longest = max(map(len, map(str.encode, words)), default=0)
        path = [""] * (longest + 1)
        last = [-1] * (longest + 1)  # the last token of the path's prefix of each length
        stack = [(1, symbol, child) for symbol, child in trie.items()]
        while stack:
            depth, symbol, child = stack.pop()
            while True:
                path[depth] = symbol
                node, at = backwards[symbol], depth - 1
                fitting = [node[TOKEN]]
                while at and (node := node.get(path[at])) is not None:
                    if TOKEN in node:
                        fitting.append(node[TOKEN])
                    at -= 1
                token = fitting.pop()
                while start := depth - sizes[token]:
                    fits = apart.get((last[start], token))
                    if fits or fits is None and self.stay_apart(last[start], token):
                        break
                    token = fitting.pop()
                last[depth] = token
                if isinstance(child, str):
                    break
                # One branch goes on at once, and the others wait.
                depth += 1
                symbol, below = child.popitem()
                if child:
                    stack += [(depth, *branch) for branch in child.items()]
                child = below
            encoding = []
            while depth:
                encoding.append(last[depth])
                depth -= sizes[last[depth]]
            found[child] = encoding[::-1]
        return found

    def encode_text(self, text: str) -> bytes:
        """Ids under the tokenizer's own normalization and splitting, for unusual texts."""
        pieces = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) \
            if self.special else [text]
        ids: list[int] = []
        for piece in pieces:
            if piece in self.special:
                ids.append(self.special[piece])
            elif piece:
                normal = self.library.normalizer.normalize_str(piece)
                symbols = [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
                byte = {s: b for b, s in enumerate(self.symbol)}
                words = [bytes(byte[s] for s in word).decode("utf-8", "surrogateescape")
                         for word in symbols]
                known = self.encode_words(list(set(words)))
                ids += [i for word in words for i in known[word]]
        return np.array(ids, "<u4").tobytes()


def token_names(text: str) -> list[str]:
    """The text of every token id of a tokenizer; an unused id has an empty one."""
    spec = json.loads(text)
    names = {i: token for token, i in spec["model"]["vocab"].items()} \
        | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


@functools.lru_cache(maxsize=2)
def _loaded(text: str) -> tuple[TrieBpe, UnitEncoder]:
    """Kept by each Python worker for all its tasks."""
    bpe = TrieBpe(text)

    def encode_words(words: list[str]) -> list[bytes]:
        ids = bpe.encode_words(words)
        return [pack(f"<{len(ids[word])}I", *ids[word]) for word in words]

    return bpe, UnitEncoder(bpe.special, encode_words, bpe.encode_text)


def encode(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
           ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as an ``array<int>`` column.

    ``tokenizer`` is the path of a word-end BPE file. A null or empty text gives an empty
    array. Other columns pass through; one already named like ``ids`` is replaced.
    """
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = _loaded(rules.value)[1].encode(texts.to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
        values = np.frombuffer(b"".join(encoded), "<i4")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return docs.withColumn(ids, encode_batch(F.col(text)))


def decode(docs: DataFrame, tokenizer: str | None = None, ids: str = "ids",
           decoded: str = "decoded") -> DataFrame:
    """Add the text of an id array, special tokens kept; a null array gives an empty text.

    The tokens' texts are joined by blanks, as a tokenizer without a decoder joins them. Spark
    looks them up itself: a second Python function would make it encode every text again.
    """
    names = F.from_json(F.lit(json.dumps(token_names(tokenizer_json(tokenizer)))), "array<string>")
    words = F.transform(F.col(ids), lambda i: names[i])
    return docs.withColumn(decoded, F.coalesce(F.array_join(words, " "), F.lit("")))
