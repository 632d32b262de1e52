"""Removing lines that many sites share, judged by their distinct-site spread.

Every line is known by a hash. HyperLogLog sketches of the sites per line merge by
aggregation and tell which lines may reach the limit. Those near or above it get an exact
count of their sites. Copies of one text count as one text on one site, however many sites
hold them, so the lines of a text that was copied to many sites stay. Copies are told by
the phrases of the whole text, not by the lines next to the one in question. Texts stay
where they are: the commonest lines are removed in place, and only a text that may hold a
rarer one is joined with its lines.
All of it is DataFrame work inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.session import new_run_dir

BLANKS = " \t\r\f 　"
#: Sketches of 2^8 registers are off by about 6.5 %; lines down to this part of the limit
#: are counted exactly.
SKETCH_BITS = 8
NEAR = 0.75
#: Phrases (three words) that stand for a text: those with the smallest hashes. Texts that
#: share half of them are copies; near copies with one word in 40 changed share nine tenths.
PHRASES = 32
#: Pages with little text of their own share most phrases too. They are told from copies by the
#: lines that few sites have: with so many phrases in these, a copy shares a quarter of them.
OWN_PHRASES = 4
#: So many of the commonest boilerplate lines are known to every task.
COMMON = 10_000
#: Bits of the fixed-size filter that tells which texts may hold one of the others.
FILTER_BITS = 1 << 23


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times but compute it once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def _occurrences(docs: DataFrame, text: str, site: str) -> DataFrame:
    """One row per non-blank line: its hash, the site, and hashes of the document and its text."""
    return docs.where(F.col(text).isNotNull()).select(
        F.xxhash64(text, site).alias("doc"), F.xxhash64(text).alias("content"), F.col(site).cast("string").alias("site"),
        F.explode(F.transform(F.split(text, "\n"), _line_hash)).alias("line")).where(F.col("line") != _line_hash(F.lit("")))


def _phrases(text: Column) -> Column:
    """The phrases that stand for a text, each with the hash of a line that it is in."""

    def of_line(line: Column) -> Column:
        words = F.split(F.lower(F.btrim(line, F.lit(BLANKS))), r"\s+")
        return _with(words, lambda words: F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1))),
            lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))))

    def placed(lines: Column, of_lines: Column, least: Column) -> Column:
        # Few lines hold one of the least phrases, so only these are searched for each.
        holders = F.filter(F.zip_with(lines, of_lines, lambda line, phrases: F.struct(
            line.alias("line"), F.filter(phrases, lambda phrase: phrase <= F.element_at(least, -1)).alias("phrases"))),
            lambda holder: F.size(holder["phrases"]) > 0)
        return _with(holders, lambda holders: F.transform(least, lambda phrase: F.struct(
            phrase.alias("phrase"), _line_hash(F.get(F.filter(
                holders, lambda holder: F.array_contains(holder["phrases"], phrase)), F.lit(0))["line"]).alias("line"))))

    def least(of_lines: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(F.flatten(of_lines))), 1, PHRASES)

    lines = F.filter(F.array_distinct(F.split(text, "\n")), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return _with(lines, lambda lines: _with(F.transform(lines, of_line), lambda of_lines: _with(
        least(of_lines), lambda phrases: placed(lines, of_lines, phrases))))


def _copies(docs: DataFrame, contents: DataFrame, near: DataFrame, text: str, folder: str) -> DataFrame:
    """``content, root`` for the texts among ``contents`` that have copies; copies share the root."""
    (docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("content"), _phrases(F.col(text)).alias("phrases"))
     .groupBy("content").agg(F.first("phrases").alias("phrases")).join(contents, "content", "left_semi")
     .select("content", F.size("phrases").alias("size"), F.inline("phrases"))
     .join(near.withColumn("near", F.lit(1)), "line", "left")
     .select("content", "size", "phrase", F.col("near").isNull().cast("int").alias("own"))
     .write.parquet(f"{folder}/phrases"))
    phrases = docs.sparkSession.read.parquet(f"{folder}/phrases")
    own = phrases.groupBy("content").agg(F.sum("own").alias("all_own"))
    first = phrases.groupBy("phrase").agg(F.min("content").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    (phrases.join(first, "phrase").where("first != content").groupBy("content", "first")
     .agg(F.count("*").alias("shared"), F.first("size").alias("size"), F.sum("own").alias("shared_own"))
     .where("2 * shared >= size").join(own, "content")
     .where((F.col("all_own") < OWN_PHRASES) | (4 * F.col("shared_own") >= F.col("all_own")))
     .select(F.col("content").alias("u"), F.col("first").alias("v")).write.parquet(f"{folder}/copies"))
    return components(docs.sparkSession.read.parquet(f"{folder}/copies")).withColumnRenamed("node", "content")


def shared_lines(docs: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source") -> DataFrame:
    """The boilerplate lines: ``line`` (hash), ``sites`` and ``occurrences``.

    A line needs ``min_sites`` distinct sites, of which all copies of one text make up one
    only. Lines without a site add no spread.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "site-lines")
    found = _occurrences(docs, text, site)
    (found.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
     .where(F.hll_sketch_estimate("sketch") >= NEAR * min_sites).select("line")
     .write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")
    (found.join(near, "line").groupBy("line", "content", "site").agg(F.count("*").alias("occurrences"))
     .write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    by_site = found.groupBy("line", "site").agg(F.sum("occurrences").alias("occurrences"))
    sites = (by_site.groupBy("line").agg(F.count("site").alias("sites"), F.sum("occurrences").alias("occurrences"))
             .where(F.col("sites") >= min_sites))
    copies = _copies(docs, found.select("content").distinct(), near, text, folder)
    by_text = (found.where("site is not null").join(copies, "content", "left")
               .groupBy("line", F.coalesce("root", "content").alias("root"))
               .agg(F.min("site").alias("site"), F.max("site").alias("last")))
    # A text on one site speaks for that site; one on several sites adds one site at most.
    spread = (by_text.groupBy("line", F.when(F.col("site") == F.col("last"), F.col("site")).alias("site"))
              .agg(F.count("*").alias("texts")).groupBy("line")
              .agg(F.sum(F.when(F.col("site").isNull(), F.col("texts")).otherwise(1)).alias("spread")))
    (sites.join(spread, "line").select("line", F.least("sites", "spread").alias("sites"), "occurrences")
     .where(F.col("sites") >= min_sites).write.parquet(f"{folder}/shared"))
    return spark.read.parquet(f"{folder}/shared")


def _line_filter(lines: DataFrame) -> Column:
    """A fixed-size bitmap of line hashes, one bit each."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    slot = F.pmod("line", F.lit(FILTER_BITS))
    # One row for each 64 bits at most, however many lines there are.
    for row in (lines.groupBy((slot / 64).cast("int").alias("at"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("bits")).toLocalIterator()):
        bits[row["at"] * 8:row["at"] * 8 + 8] = np.frombuffer(np.int64(row["bits"]).tobytes(), np.uint8)
    return F.lit(bytearray(bits.tobytes()))


def _may_hold(bits: Column, line: Column) -> Column:
    slot = F.pmod(line, F.lit(FILTER_BITS))
    byte = F.ascii(F.decode(F.substring(bits, (slot / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    return F.getbit(byte, (slot % 8).cast("int")) == 1


def _without(text: Column, is_shared: Callable[[Column], Column]) -> Column:
    """A text without some of its lines; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~is_shared(_line_hash(line))), "\n")


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source") -> DataFrame:
    """The documents with boilerplate lines taken out of their texts; every row stays.

    Texts without such lines stay as they are, null and empty ones too. A text of nothing
    but such lines becomes empty. Other columns pass through, whatever their names.
    """
    shared = shared_lines(docs, min_sites, text, site)
    common = [row["line"] for row in shared.orderBy(F.desc("occurrences"), "line").limit(COMMON).collect()]
    cleaned = docs.withColumn(text, _without(F.col(text), lambda line: line.isin(common))) if common else docs
    if len(common) < COMMON:
        return cleaned
    rare = shared.select("line").where(~F.col("line").isin(common))
    bits = _line_filter(rare)
    held = F.coalesce(F.exists(F.split(text, "\n"), lambda line: _may_hold(bits, _line_hash(line))), F.lit(False))
    folder = new_run_dir(docs.sparkSession, "site-line-hits")
    (_occurrences(cleaned.where(held), text, site).join(rare, "line")
     .groupBy("doc").agg(F.collect_set("line").alias("hits")).write.parquet(folder))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = (cleaned.where(held).select(row, F.xxhash64(text, site).alias("doc"))
              .join(docs.sparkSession.read.parquet(folder), "doc", "left"))
    whole = F.col("row").getField(text)
    rest = F.when(F.col("hits").isNull(), whole).otherwise(_without(whole, lambda line: F.array_contains("hits", line)))
    return cleaned.where(~held).unionAll(joined.select(
        *[rest.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]))
