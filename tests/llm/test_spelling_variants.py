"""Spelling variants against a comparison of all word pairs, on words made up here."""

import random
from collections import Counter

from shelfwise.llm import spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1:] == short for at in range(len(long)))


def brute_force(found, least_chars, least_count, times):
    counts = {word: n for word, n in Counter(found).items() if len(word) >= least_chars and n >= least_count}
    result = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form = best if best and counts[best] >= times * n else None
        result[word] = [form, n, len(near), counts.get(form)]
    for word, row in result.items():
        root = word
        while result[root][0]:
            root = result[root][0]
        row.append(root)
    return result


def test_equals_comparison_of_all_pairs(spark):
    draw = random.Random(8)
    found = []
    for word in {"".join(draw.choices("aabé", k=draw.randint(2, 6))) for _ in range(300)}:
        found += [word] * draw.choice([1, 2, 3, 4, 12, 13, 50, 200])
    table = spark.createDataFrame([(word, 1, "x") for word in found] + [(None, 1, "x")], "word string, n int, beginning string")
    got = {row.word: [row.form, row.n, row.n_near, row.form_n, row.root]
           for row in spelling_variants.group_variants(table, 3, 2, 3).collect()}
    want = brute_force(found, 3, 2, 3)
    assert got == want
    assert any(row[4] not in (word, row[0]) for word, row in want.items())


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Das ÄRGERT Éva2x", "w"), (2, None, "w"), (3, "", "w"), (4, "!?", "w"), (None, "a×b", "w")],
                                 "doc_id long, text string, word string")
    assert sorted((row.doc_id or 0, row.word) for row in spelling_variants.words(docs).collect()) == [
        (0, "a×b"), (1, "das"), (1, "x"), (1, "Ärgert"), (1, "Éva")]


def test_no_words(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string")).count() == 0
