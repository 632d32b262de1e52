"""Grouping spelling variants of words by their rotations.

Each word gets an end mark and is rotated to every starting point. A rotation that ends just
before an edited character agrees with the neighbour's rotation up to there: two words that
differ in one character share all but the last one, and a word that lacks a character equals
the longer word's rotation without its last one. So all neighbours of a word stand in the
groups of rotations with the same beginning, and a group holds at most one word for each
character of the alphabet, and one that lacks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir
from shelfwise.sources.tables import write_snapshot

#: Letters of a word: ASCII and Latin-1.
NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\0"


def words(docs: DataFrame) -> DataFrame:
    """Every run of letters in ``text``, as ``doc_id, word``, with ASCII letters in lower case.

    A null text has no words. Other columns are ignored.
    """
    runs = F.split(F.translate("text", UPPER, LOWER), NO_LETTERS)
    return docs.select("doc_id", F.explode(runs).alias("word")).where("word <> ''")


def _rotations(counted: DataFrame) -> DataFrame:
    """Every rotation as a group to search, whole and without its last character.

    ``skips`` is true where the last character was left out. ``may_lack`` marks, in a run of
    equal characters, the first only, so that two words meet once however long the run is.
    """
    word, size = F.col("word"), F.length("word")

    def rotation(start: Column, end: Column) -> Column:
        return F.concat(F.substring(word, start + 1, size), F.lit(END), F.substring(word, F.lit(1), end))

    whole = F.transform(F.sequence(F.lit(0), size), lambda at: F.struct(
        rotation(at, at).alias("beginning"), F.lit(False).alias("skips"), F.lit(True).alias("may_lack")))
    skipping = F.transform(F.sequence(F.lit(1), size), lambda at: F.struct(
        rotation(at, at - 1).alias("beginning"), F.lit(True).alias("skips"),
        ((at == 1) | (F.substring(word, at, F.lit(1)) != F.substring(word, at - 1, F.lit(1)))).alias("may_lack")))
    return counted.select("word", "n", F.inline(F.concat(whole, skipping)))


def near_words(counted: DataFrame) -> DataFrame:
    """How many near words each ``word, n`` row has, and the most frequent of them.

    Near words differ by one inserted, deleted or replaced character. Returns ``word, n_near,
    best`` with ``best`` a struct of ``minus_n`` and ``word``; ties go to the smaller word.
    Words without near ones give no row. ``counted`` holds each word once.
    """
    member = F.struct((-F.col("n")).alias("minus_n"), "word", "skips", "may_lack")
    groups = (_rotations(counted).groupBy("beginning").agg(F.array_sort(F.collect_list(member)).alias("members"))
              .where(F.size("members") > 1))
    one = F.col("member")
    others = F.filter("members", lambda other: (other["word"] != one["word"]) & (
        (one["skips"] & other["skips"]) | ((one["skips"] != other["skips"]) & one["may_lack"] & other["may_lack"])))
    found = groups.select("members", F.explode("members").alias("member")).select(
        one["word"].alias("word"), others.alias("others")).where(F.size("others") > 0)
    best = F.struct(F.col("others")[0]["minus_n"].alias("minus_n"), F.col("others")[0]["word"].alias("word"))
    return found.groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), F.min(best).alias("best"))


def _with_roots(variants: DataFrame, folder: str) -> DataFrame:
    """Follow forms to their end, twice as far in every turn, with each turn stored."""
    roots = write_snapshot(variants.where("form is not null").select("word", F.col("form").alias("root")),
                           f"{folder}/roots-0")
    turn = 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return variants.join(roots, "word", "left")
        turn += 1
        roots = write_snapshot(roots.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root")), f"{folder}/roots-{turn}")


def group_variants(found: DataFrame, least_chars: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Each frequent word's standard form, from rows with a ``word`` column.

    Words are those of at least ``least_chars`` characters and ``least_count`` rows. A word's
    ``form`` is its most frequent near word (ties: the smallest), if that one is at least
    ``times`` as frequent, else null. ``root`` is where the forms end, the word itself if it
    has none. Also returned: ``n`` (rows of the word), ``n_near`` (near words) and ``form_n``.
    Null words are ignored, and no rows give no rows. ``times`` must exceed 1.
    """
    folder = new_run_dir(found.sparkSession, "spelling-variants")
    counted = write_snapshot(
        found.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count), f"{folder}/words")
    form_n = -F.col("best.minus_n")
    is_form = form_n >= F.col("n") * times
    variants = write_snapshot(
        counted.join(near_words(counted), "word", "left").select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, form_n).alias("form_n")),
        f"{folder}/variants")
    return _with_roots(variants, folder).select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
