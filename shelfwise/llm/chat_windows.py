"""Conversations as training texts of a limited length, with the parts to learn from marked.

Every turn is written as ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``.
Strings that tokenizers read as control marks get a backslash inside wherever a role or text
contains them; removing it gives back the original.

A long conversation becomes several windows, cut between turns. Running sums of the turns'
tokens choose the cuts: a stretch of ``room`` tokens after another is one window's share, and
a turn that reaches over the end of its stretch gets a window of its own. So no cut depends
on an earlier one. Each window starts with the system turn and some of the turns before it,
whose tokens are limited too. These repeats are never learned again: the loss mask covers the
assistant texts that are new in a window, hence each one once over all windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: Control marks: an opening sign, any number of backslashes, and one of these endings.
OPENING = r"(<|\[)"
REST = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"

BUDGET, HISTORY = 1024, 192
#: Tokens that the marks and the role of a turn take.
MARK_TOKENS = 5


def escape(text: Column) -> Column:
    """Text without control marks: each gets one more backslash behind its first sign."""
    return F.regexp_replace(text, OPENING + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + REST, "$1$2$3")


def _written_role(role: Column) -> Column:
    """A role on one line: line feeds and percent signs are written as codes."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(written: Column) -> Column:
    return F.replace(F.replace(unescape(written), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def estimated_tokens(text: Column) -> Column:
    """Four letters, one digit or one sign count as a token, which is more than most tokenizers need."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}|[^\s\p{L}\p{N}]"))


def _turns(conversations: DataFrame, tokens: Callable[[Column], Column]) -> DataFrame:
    """Turns as they will be written, numbered, with their lengths in tokens and characters."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("place", F.row_number().over(order))
            .withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
            .withColumn("head", F.concat(F.lit(START), _written_role(F.col("role")), F.lit("\n")))
            .withColumn("body", escape(F.col("text")))
            .withColumn("tokens", (tokens(F.col("text")) + MARK_TOKENS).cast("long"))
            .select("conv_id", "place", "is_system", "tokens", (F.col("role") == "assistant").alias("is_learned"),
                    F.length("head").alias("head_chars"), F.length("body").alias("body_chars"),
                    F.concat("head", "body", F.lit(END)).alias("written")))


def _with_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """One row for each turn and window that holds it; ``is_new`` where the turn is no repeat."""
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    is_system = F.col("is_system")
    # A system turn of more than half the budget stands in the first window only.
    kept = F.max(F.when(is_system & (F.col("tokens") <= budget // 2), F.col("tokens"))).over(whole)
    first, last = F.floor(F.col("start") / F.col("room")), F.floor(
        (F.col("start") + F.col("tokens") - 1) / F.col("room"))
    spanned = (turns.withColumn("system_tokens", F.coalesce(kept, F.lit(0)))
               .withColumn("room", F.lit(budget - history) - F.col("system_tokens"))
               .withColumn("start", F.coalesce(F.sum(F.when(~is_system, F.col("tokens"))).over(before), F.lit(0)))
               .withColumn("start_chars", F.coalesce(F.sum(F.when(
                   ~is_system, F.length("written"))).over(before), F.lit(0)))
               .withColumn("window", F.when(~is_system, 2 * first + F.when(first == last, 0).otherwise(1))))
    # What a window has left for earlier turns; only a long turn in its own window leaves less than all.
    left = F.greatest(F.lit(0), F.least(F.lit(history), F.lit(budget) - F.col("system_tokens") - F.col("tokens")))
    opening = F.struct(F.col("window").alias("window"), F.col("start").alias("start"),
                       F.when(F.col("window") % 2 == 1, left).otherwise(history).alias("left"))
    opens = F.coalesce(F.lag("window").over(order) != F.col("window"), ~is_system)
    # The system turn shares its place 0 with the turn after it, so it sorts a token earlier.
    by_token = whole.orderBy(F.when(is_system, -1).otherwise(F.col("start")))
    later = F.collect_list(F.when(F.col("opens"), F.col("opening"))).over(by_token.rangeBetween(1, history))
    repeats = F.transform(F.filter("later", lambda w: w["start"] - F.col("start") <= w["left"]), lambda w: w["window"])
    home = F.coalesce("window", F.lead("window").over(order), F.lit(0))
    system_repeats = F.when(F.col("system_tokens") > 0, F.sequence("home", F.greatest("home", "last_window")))
    return (spanned.withColumn("opening", opening).withColumn("opens", opens)
            .withColumn("later", later).withColumn("home", home)
            .withColumn("last_window", F.coalesce(F.max("window").over(whole), F.lit(0)))
            .withColumn("windows", F.array_union(F.array("home"), F.coalesce(
                F.when(is_system, system_repeats).otherwise(repeats), F.array().cast("array<bigint>"))))
            .select("conv_id", "place", "is_system", "is_learned", "tokens", "head_chars", "body_chars",
                    "start_chars", "written", "home", F.explode("windows").alias("window"))
            .withColumn("is_new", F.col("window") == F.col("home")).drop("home"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                   tokens: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """Training windows of ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, window, text, loss_spans, n_repeated, n_tokens``. Windows of a
    conversation ascend in order but may skip numbers. ``loss_spans`` lists start (from 0) and
    length, in characters of ``text``, of what to learn. The first ``n_repeated`` turns of a
    window stood in earlier ones already.

    Turns go by ``turn``, those without a number first, ties by role and text; equal rows are
    all kept. Null roles and texts count as empty, and other columns are ignored. A window
    exceeds the budget only where a single turn, alone or with the system turn, does. Turns are
    never cut. ``history`` must be at most a quarter of ``budget``.
    """
    if not 0 < history <= budget // 4:
        raise ValueError("history must be positive and at most a quarter of the budget")
    rows = _with_windows(_turns(conversations, tokens), budget, history)
    system_chars = F.coalesce(F.max(F.when(F.col("is_system"), F.length("written"))), F.lit(0))
    first_chars = F.min(F.when(~F.col("is_system"), F.col("start_chars")))
    turns = F.array_sort(F.collect_list(F.struct(
        "place", "written", (F.col("is_new") & F.col("is_learned")).alias("is_learned"),
        (F.col("start_chars") + F.col("head_chars")).alias("start"), "body_chars")))
    grouped = rows.groupBy("conv_id", "window").agg(
        turns.alias("turns"), (system_chars - first_chars).alias("shift"),
        F.count_if(~F.col("is_new")).cast("int").alias("n_repeated"), F.count_if("is_new").alias("n_new"),
        F.sum("tokens").alias("n_tokens"))
    return grouped.where("n_new > 0").select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("text"),
        F.transform(F.filter("turns", lambda t: t["is_learned"]),
                    lambda t: F.struct((t["start"] + F.col("shift")).cast("int").alias("start"),
                                       t["body_chars"].alias("length"))).alias("loss_spans"),
        "n_repeated", "n_tokens")


def read_windows(windows: DataFrame) -> DataFrame:
    """What ``format_windows`` wrote, read from its texts and masks.

    Adds ``turns``, the window's new turns with their role and text, and ``learned``, the texts
    under its loss mask.
    """
    blocks = F.split("text", r"<\|im_end\|>\n", -1)
    new = F.slice(blocks, F.col("n_repeated") + 1, F.size(blocks) - 1 - F.col("n_repeated"))

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        return F.struct(_read_role(F.substring(role, len(START) + 1, F.length(role))).alias("role"),
                        unescape(F.substring(block, F.length(role) + 2, F.length(block))).alias("text"))

    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    return windows.withColumns({"turns": F.transform(new, turn), "learned": learned})


def summarize(windows: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned texts, read back from its windows.

    A digest covers a whole conversation, so a single one may hold at most 2 GB of text here.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_windows(windows).select("conv_id", F.length("text").alias("chars"), F.size("turns").alias("n"),
                                         F.struct("window", turns.alias("turns"),
                                                  F.array_join("learned", "").alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.array_sort(F.collect_list("part")).alias("parts"))
    all_turns, learned = F.array_join("parts.turns", ""), F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(all_turns.cast("binary"), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
