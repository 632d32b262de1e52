"""Encoding texts by their white-space units, with common units encoded once.

The word tokenizer lower-cases a text, drops its white space and never joins characters
across it. So the ids of a text are the ids of its units in a row, and a worker keeps the
ids of common units. Texts with characters whose case, composition or
class differ between Unicode versions, or that contain a special token, are left to the
tokenizer's own rules.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Iterable

TOKENIZER_FILE = "word_bpe_49k.json"
#: Texts are split into units this many characters at a time, which bounds the memory.
SLICE_CHARS = 1_000_000

#: Printable ASCII, Latin letters and signs, Cyrillic, common punctuation, kana and CJK,
#: without the superscript digits and fractions of Latin-1 and the dotted capital I.
PLAIN = re.compile("[\t\n\r -~ -±´-¸º»¿-įı-ſ"
                   "Ѐ-џ‐-‧‰-‾€ぁ-ゖァ-ヺ"
                   "一-龥]*")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's JSON text; the default file lies in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return file.read()


#: The words of a lower-case text, as the tokenizer splits it.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


class Generations:
    """A table that forgets what was not needed for a while.

    Entries in use move from the old generation to the new one. When the new one is full, it
    becomes the old one, and the rest of the old one goes.
    """

    def __init__(self, most: int):
        self.most, self.new, self.old = most, {}, {}

    def with_all(self, keys: list[str], make: Callable[[list[str]], list[bytes]]) -> dict[str, bytes]:
        """A table that holds at least ``keys``, of which ``make`` gives the missing values."""
        if len(self.new) > self.most:
            self.new, self.old = {}, self.new
        missing, old = [], self.old
        for key in itertools.filterfalse(self.new.__contains__, keys):
            if key in old:
                self.new[key] = old.pop(key)
            else:
                missing.append(key)
        if missing:
            self.new.update(zip(missing, make(missing)))
        return self.new


class UnitEncoder:
    """Turns texts into ids as little-endian unsigned 32-bit integers.

    ``encode_words`` gives the id bytes of distinct lower-case words, ``encode_text`` those
    of a whole text under the tokenizer's full rules. Ready units and words lie in tables of
    two generations, which bound the memory and keep what is in use. Limits change no result.
    """

    def __init__(self, special: Iterable[str], encode_words: Callable[[list[str]], list[bytes]],
                 encode_text: Callable[[str], bytes], most_units: int = 120_000, most_words: int = 120_000):
        self.special = tuple(special)
        self.encode_words, self.encode_text = encode_words, encode_text
        self.units, self.words = Generations(most_units), Generations(most_words)

    def is_plain(self, text: str) -> bool:
        return ((text.isascii() and text.isprintable()) or PLAIN.fullmatch(text) is not None) \
            and not any(token in text for token in self.special)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Id bytes of every text, in order; a null text counts as empty."""
        out: list[bytes] = []
        while len(out) < len(texts):
            size, end = 0, len(out)
            while end < len(texts) and size < SLICE_CHARS:
                size, end = size + len(texts[end] or ""), end + 1
            out += self._encode_slice(texts[len(out):end])
        return out

    def _encode_slice(self, texts: list[str | None]) -> list[bytes]:
        split = [text.lower().split() if text and self.is_plain(text) else None for text in texts]
        unit = self.units.with_all(list(set().union(*filter(None, split))), self._encode_units).__getitem__
        return [b"".join(map(unit, units)) if units is not None else self.encode_text(text) if text else b""
                for text, units in zip(texts, split)]

    def _encode_units(self, units: list[str]) -> list[bytes]:
        split = list(map(WORD.findall, units))
        word = self.words.with_all(list(set(itertools.chain.from_iterable(split))), self.encode_words).__getitem__
        return [word(words[0]) if len(words) == 1 else b"".join(map(word, words)) for words in split]
