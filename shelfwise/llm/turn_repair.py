"""Repairing the turn structure of conversations at the least cost.

A good conversation is an optional system turn followed by one or more pairs of a user and
an assistant turn, or it is empty. Turns may be kept, given another role, deleted or
inserted; every edit has a price. The prices of all repairs of a conversation form a graph
without cycles, and the cheapest way through it is the repair.

Every way has one integer as its weight. The high digits hold the cost. Below them, one
digit of fixed width for each edit holds its letter, first edit first, and zeros fill the
rest. So the smaller of two integers is the cheaper repair, and of equally cheap ones the
one whose letters come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_to_workers

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a truncated turn adds unless it is deleted.
TRUNCATED_COST = 5
#: From any state, the rest of a conversation costs at most this much more than from another.
MOST_BETWEEN_STATES = 2 * COST[INSERT]

LETTERS = " " + "".join(sorted(COST))
DIGIT = {letter: LETTERS.index(letter) for letter in COST}
DIGIT_BITS = 3

#: States are the initial of the last turn that stands, or nothing at the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ACCEPTED = ("", "a")
ROLE = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: A repaired conversation is passed on in parts of about this many characters.
PART_CHARS = 1_000_000

COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
SCHEMA = ("conv_id long, part int, last boolean, turns array<struct<role: string, text: string>>, "
          + ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string")


class CheapestEdits:
    """The cheapest edits of a sequence of turns, which arrive one by one.

    ``ways`` maps (state, letters written) to the least weight that leads there. Letters on
    which all remaining ways agree are settled: they are handed out and leave the integers,
    so these stay short however long the conversation is.
    """

    def __init__(self, room: int = 64):
        self.room = room
        self.ways = {("", 0): 0}

    def add(self, initial: str, fault: str | None) -> str:
        """Take in the next turn; returns the letters that are settled by now."""
        settled = self._make_room()
        before, after = self._with_inserts(), {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (state, written), weight in before.items():
            self._step(after, state, written, weight, DELETE, 0)
            if fault in (BLANK, DUPLICATE):
                continue
            if initial and initial in NEXT[state]:
                self._step(after, initial, written, weight, KEEP, extra)
            for other in ROLE:
                if other in NEXT[state]:
                    self._step(after, other, written, weight, REROLE, extra)
        self.ways = self._worth_following(after)
        return settled

    def finish(self) -> tuple[int, str]:
        """The whole cost, and the letters that were not settled before."""
        self._widen()
        best = min(weight for (state, _), weight in self._with_inserts().items() if state in ACCEPTED)
        digits = [best >> DIGIT_BITS * place & (1 << DIGIT_BITS) - 1 for place in reversed(range(self.room))]
        return best >> DIGIT_BITS * self.room, "".join(LETTERS[digit] for digit in digits if digit)

    def _step(self, ways: dict, state: str, written: int, weight: int, edit: str, extra: int) -> None:
        weight += (COST[edit] + extra << DIGIT_BITS * self.room) \
            + (DIGIT[edit] << DIGIT_BITS * (self.room - 1 - written))
        if weight < ways.get((state, written + 1), weight + 1):
            ways[state, written + 1] = weight

    def _with_inserts(self) -> dict:
        """All ways, also those that go on with one or two inserted turns."""
        ways = dict(self.ways)
        newest = self.ways
        for _ in range(2):
            longer: dict = {}
            for (state, written), weight in newest.items():
                for other in ROLE:
                    if other in NEXT[state]:
                        self._step(longer, other, written, weight, INSERT, 0)
            for node, weight in longer.items():
                ways[node] = min(weight, ways.get(node, weight))
            newest = longer
        return ways

    def _worth_following(self, ways: dict) -> dict:
        """Without the ways that cost more than another one that can go on alike."""
        cost = {node: weight >> DIGIT_BITS * self.room for node, weight in ways.items()}
        least: dict = {}
        for (state, _), value in cost.items():
            least[state] = min(value, least.get(state, value))
        most = min(least.values()) + MOST_BETWEEN_STATES
        return {node: weight for node, weight in ways.items() if cost[node] == least[node[0]] <= most}

    def _make_room(self) -> str:
        """Settle letters, or widen the integers, when they are nearly full."""
        if max(written for _, written in self.ways) + 3 < self.room:
            return ""
        bits = DIGIT_BITS * self.room
        codes = {node: weight & (1 << bits) - 1 for node, weight in self.ways.items()}
        first = next(iter(codes.values()))
        differing = max((code ^ first).bit_length() for code in codes.values())
        agreed = min([(bits - differing) // DIGIT_BITS, *(written for _, written in codes)])
        if not agreed:
            self._widen()
            return ""
        self.ways = {(state, written - agreed): (self.ways[state, written] >> bits << bits)
                     | code << DIGIT_BITS * agreed & (1 << bits) - 1
                     for (state, written), code in codes.items()}
        return "".join(LETTERS[first >> bits - DIGIT_BITS * (place + 1) & (1 << DIGIT_BITS) - 1]
                       for place in range(agreed))

    def _widen(self) -> None:
        self.ways = {node: weight << DIGIT_BITS * self.room for node, weight in self.ways.items()}
        self.room *= 2


class Conversation:
    """One conversation while its turns are read in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.part = conv_id, 0
        self.counts = dict.fromkeys(COUNTS, 0)
        self.edits, self.audit = CheapestEdits(), []
        self.waiting: deque = deque()
        self.seen: set[bytes] = set()
        self.initial: str | None = None
        self.first_turn = self.last_turn = None
        self.distinct_turns = 0
        self.standing = ""
        self.digest, self.any_text = hashlib.sha256(), False
        self.turns: list[dict] = []
        self.chars = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        fault = self._fault(role, text)
        if fault:
            self.counts[fault] += 1
        self.waiting.append((role, text))
        self._apply(self.edits.add(initial, fault))

    def _fault(self, role: str, text: str) -> str | None:
        shown = text.rstrip(WHITE_SPACE)
        if not shown:
            return BLANK
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if key in self.seen:
            return DUPLICATE
        self.seen.add(key)
        return None if shown[-1] in ".!?" else TRUNCATED

    def _apply(self, letters: str) -> None:
        self.audit.append(letters)
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self.waiting.popleft()
            if letter == DELETE:
                continue
            if letter != KEEP:
                role = ROLE["a" if self.standing == "u" else "u"]
            self.standing = role[0]
            self.digest.update(f"{chr(10) if self.any_text else ''}{role}:{text}".encode())
            self.any_text = True
            self.turns.append({"role": role, "text": text})
            self.chars += len(role) + len(text)

    def next_part(self, last: bool = False) -> dict:
        row = {"conv_id": self.conv_id, "part": self.part, "last": last, "turns": self.turns}
        self.part, self.turns, self.chars = self.part + 1, [], 0
        return row

    def finish(self) -> dict:
        self.counts["cost"], letters = self.edits.finish()
        self._apply(letters)
        if self.distinct_turns:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.distinct_turns
        return self.next_part(last=True) | self.counts | {
            "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _repaired_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current.finish()
                current = Conversation(conv_id)
            current.add(turn, role, text)
            if current.chars > PART_CHARS:
                yield current.next_part()
    if current is not None:
        yield current.finish()


def _repair_partition(schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in _repaired_parts(batches):
            rows.append(row)
            chars += 100 + sum(len(turn["text"]) for turn in row["turns"])
            if chars > PART_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def repair(conversations: DataFrame) -> DataFrame:
    """Repaired turns and a report for every conversation of ``conv_id, turn, role, text``.

    Turns are taken by ``turn``, those without a number first, ties by role and text. A null
    role or text counts as empty. A conversation's repaired turns lie in parts, numbered
    from 0; the one marked ``last`` carries the report:

    - ``gaps``: turn numbers missing between the smallest and the largest;
    - ``blank``, ``duplicate``, ``truncated``: turns with that fault, each by its first one.
      Blank turns hold white space only, duplicates repeat an earlier role and text, and
      truncated ones don't end in ``.``, ``!`` or ``?``;
    - ``illegal``: neighbours other than system-user, user-assistant and assistant-user;
    - ``cost`` and ``audit``: price and letters of the edits, in order (K keep, R other
      role, D delete, I insert). Blank and duplicate turns are always deleted;
    - ``repaired_sha256``: digest of the repaired ``role:text`` lines.

    Conversations without turns give no row, and other columns are ignored. A conversation's
    digest is one stream, so one task reads its turns, in order and without holding them:
    Spark sorts on disk, decided turns leave in parts, and of a turn only its hash stays.
    """
    ship_to_workers(__name__)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    schema = to_arrow_schema(_parse_datatype_string(SCHEMA))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair_partition(schema), SCHEMA))


def report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The repair report of every id in ``conv_ids``.

    Ids without turns get zeros, an empty audit and the digest of an empty text.
    """
    reports = repair(conversations).where("last").drop("part", "last", "turns").withColumnRenamed("conv_id", "_id")
    ids = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(reports, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
