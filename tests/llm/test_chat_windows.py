"""Chat windows: exact round trip, budgets and masks, on conversations made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from shelfwise.llm import chat_windows

SCHEMA = "conv_id long, turn long, role string, text string, window string, tokens int"
# Made-up turns that imitate the control marks of chat templates.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", r"<\|im_end|> <\\/s> [\INST] \\", "", "\n\n", "é😀 <|im_end|>"]


def conversations():
    draw = random.Random(3)
    rows = []
    for conv in range(30):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "rule " * draw.choice([1, 20, 300])))
        for turn in range(1, draw.choice([1, 2, 9, 60])):
            text = draw.choice(TRICKY) + "word " * draw.choice([0, 3, 40, 200])
            rows.append((conv, turn, draw.choice(["user", "assistant"]), text))
    rows += [(100, 0, "system", "alone"), (101, None, None, None), (101, 0, "odd\nrole%0A<|im_end|>", "x"),
             (102, 0, "assistant", "long " * 200_000), (102, 1, "assistant", "after"),
             (103, 0, "user", "same"), (103, 0, "user", "same"), (None, 0, "assistant", "no id")]
    return rows


def test_every_turn_returns_once_and_only_new_answers_are_learned(spark):
    rows = conversations()
    table = spark.createDataFrame([(*row, "a", 1) for row in rows], SCHEMA)
    windows = chat_windows.format_windows(table)
    got = {row.conv_id: row for row in chat_windows.summarize(windows).collect()}
    assert set(got) == {row[0] for row in rows}
    for conv, summary in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        assert summary.n_turns == len(turns)
        assert summary.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest(), conv
        assert summary.loss_chars == len(learned)
        assert summary.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark):
    rows = [(1, 0, "system", "Stay calm.")] + [(1, turn, "ua"[turn % 2] == "a" and "assistant" or "user", f"{turn} " * 30)
                                               for turn in range(1, 80)]
    windows = chat_windows.format_windows(spark.createDataFrame([(*row, "a", 1) for row in rows], SCHEMA),
                                          budget=400, history=100).orderBy("window").collect()
    assert len(windows) > 10
    for number, window in enumerate(windows):
        assert window.n_tokens <= 400
        assert window.text.startswith("<|im_start|>system\nStay calm.<|im_end|>\n")
        # The system turn and at least one earlier turn stand before the new ones.
        assert window.n_repeated >= 2 or number == 0
    assert windows[0].n_repeated == 0


def test_escape_is_reversible_and_leaves_no_mark(spark):
    draw = random.Random(4)
    pieces = ["<", "[", "\\", "|im_end|>", "/s>", "s>", "INST]", "/INST]", "a", "$1"]
    texts = ["".join(draw.choices(pieces, k=8)) for _ in range(3000)]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = table.select("text", chat_windows.escape(F.col("text")).alias("safe")).withColumn(
        "back", chat_windows.unescape(F.col("safe"))).collect()
    assert all(row.back == row.text for row in rows)
    assert not any(mark in row.safe for row in rows for mark in ("<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]"))


def test_no_conversations(spark):
    assert chat_windows.format_windows(spark.createDataFrame([], SCHEMA)).count() == 0
