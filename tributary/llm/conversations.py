"""Structure repair of conversations: the cheapest edits that leave an optional
system turn and then pairs of user and assistant.

Costs and ties are decided by one integer.  Its high digits are the cost of the
edits; its low digits, of fixed width, spell their letters from the left, with
zeros behind the last.  The smallest integer is the cheapest repair, and of
equally cheap ones the one whose letters come first, so finding it is an
ordinary shortest path over the turns.

A conversation's turns are streamed in order through one task, first without
and then with their texts, because a digest of the whole needs them in order.
The task keeps one letter per turn, never the texts.  Time for the integers
grows with the square of a conversation's turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order that breaks ties
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
FAULTS = ("blank", "duplicate", "truncated")
LETTER_BITS = 3

# What has been emitted so far: nothing, or a turn with this initial.
STATES = ("", "s", "u", "a")
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")

BATCH_ROWS = 10_000


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair of turns, each given by its role's
    initial and its fault (or "")."""
    # Between two turns an insertion pays off once at most, and once more at the end.
    width = LETTER_BITS * (2 * len(turns) + 4)
    low = (1 << width) - 1
    digit = {letter: (i + 1) << (width - LETTER_BITS) for i, letter in enumerate((DELETE, INSERT, KEEP, REROLE))}

    def edited(cost: int, letter: str, rest: int) -> int:
        """``rest`` with an edit before it."""
        return (((rest >> width) + cost) << width) + digit[letter] + ((rest & low) >> LETTER_BITS)

    def with_insertions(best: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            best = {state: min(way, edited(INSERT_COST, INSERT, best[NEXT_ROLE[state][0]])) for state, way in best.items()}
        return best

    unfinished = (DELETE_COST * (len(turns) + 4)) << width  # dearer than any repair
    best = with_insertions({state: 0 if state in FINAL else unfinished for state in STATES})
    for initial, fault in reversed(turns):
        before = {}
        for state in STATES:
            ways = [edited(DELETE_COST, DELETE, best[state])]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault else 0
                ways.append(edited(REROLE_COST + extra, REROLE, best[NEXT_ROLE[state][0]]))
                if initial and initial in FOLLOWERS[state]:
                    ways.append(edited(extra, KEEP, best[initial]))
            before[state] = min(ways)
        best = with_insertions(before)
    letters = format(best[""] & low, f"0{width // LETTER_BITS}o").rstrip("0")
    return best[""] >> width, letters.translate(str.maketrans("1234", "DIKR"))


@dataclass
class Conversation:
    """What is known of one conversation while its turns stream by."""

    conv_id: object
    turns: list[tuple[str, str]] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)  # first, last and how many different ones
    cost: int = 0
    audit: str = ""
    at: int = 0  # letters that are used up
    state: str = ""

    def look(self, turn: int | None, initial: str, fault: str) -> None:
        self.turns.append((initial, fault))
        if turn is not None:
            first, last, count = self.numbers or [turn, None, 0]
            self.numbers = [first, turn, count + (turn != last)]

    def decide(self) -> None:
        self.cost, self.audit = cheapest_edits(self.turns)

    def emit(self, role: str, text: str, edit: str) -> tuple[str, str, str]:
        self.at += 1
        self.state = role[0]
        return role, text, edit

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.audit[self.at : self.at + 1] == INSERT:
            yield self.emit(NEXT_ROLE[self.state], "", INSERT)

    def repair(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The repaired turns up to and including this one."""
        yield from self.inserted()
        edit = self.audit[self.at]
        if edit == DELETE:
            self.at += 1
        else:
            yield self.emit(NEXT_ROLE[self.state] if edit == REROLE else role, text, edit)

    def report(self) -> dict:
        first, last, count = self.numbers or (0, -1, 0)
        pairs = zip(self.turns, self.turns[1:], strict=False)
        return {"gaps": last - first + 1 - count,
                **{fault: sum(f == fault for _, f in self.turns) for fault in FAULTS},
                "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in pairs),
                "cost": self.cost, "audit": self.audit}


def streamed(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` in the order in which a task needs them: every
    conversation once without texts (``role`` null), then once with them."""
    whole = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                         *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    marked = whole.withColumn("copy", F.row_number().over(seen)).withColumn("place", F.row_number().over(order))
    none = F.lit(None).cast("string")
    passes = F.array(
        F.struct(F.lit(0).alias("step"), "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"),
                 none.alias("role"), none.alias("text")),
        F.struct(F.lit(1).alias("step"), "turn", none.alias("initial"), none.alias("fault"), "role", "text"))
    return marked.select("conv_id", "place", F.inline(passes)).sortWithinPartitions("conv_id", "step", "place")


def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, list | None]]:
    """For each conversation of a stream its repaired turns ``(role, text,
    edit)`` in small lists, and None when it is complete."""
    current = None
    for batch in batches:
        for row in batch.to_pylist():
            if current is None or row["conv_id"] != current.conv_id:
                if current:
                    yield current, list(current.inserted())
                    yield current, None
                current = Conversation(row["conv_id"])
            if row["step"] == 0:
                current.look(row["turn"], row["initial"], row["fault"])
            else:
                if not current.audit:
                    current.decide()
                yield current, list(current.repair(row["role"], row["text"]))
    if current:
        yield current, list(current.inserted())
        yield current, None


def _written(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part: list[dict] = []
    for row in rows:
        part.append(row)
        if len(part) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(part, schema=schema)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (see :func:`repair_report`):
    ``conv_id``, ``turn`` (numbered anew from 0), ``role``, ``text`` and the
    ``edit`` that made the turn: K kept, R given another role, I inserted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            turn = 0
            for conversation, found in repairs(batches):
                for role, text, edit in found or ():
                    yield {"conv_id": conversation.conv_id, "turn": turn, "role": role, "text": text, "edit": edit}
                    turn += 1
                turn = 0 if found is None else turn

        yield from _written(rows(), schema)

    schema = pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()})
    return streamed(turns).mapInArrow(run, "conv_id bigint, turn bigint, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations`` about its ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``), taken by turn, role and text:

    * ``gaps``: missing turn numbers between the first and the last;
    * ``blank``, ``duplicate`` (role and text seen before) and ``truncated``
      (no ``.``, ``!`` or ``?`` at the end): turns by their first fault;
    * ``illegal``: neighbours other than system-user, user-assistant and
      assistant-user, by the initials of their roles;
    * ``cost`` and ``audit``: the cheapest repair, one letter per edit (D
      deleted, I inserted, K kept, R given another role).  Faulty turns are
      deleted, truncated ones may stay at a price;
    * ``repaired_sha256`` of its ``role:text`` lines.

    A null role or text is one space, a null turn comes first and is no gap.
    A conversation without turns has zeros, no edits and the digest of nothing.
    Repeated rows are duplicates.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            digest, lines = hashlib.sha256(), 0
            for conversation, found in repairs(batches):
                for role, text, _ in found or ():
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
                if found is None:
                    yield {"conv_id": conversation.conv_id, **conversation.report(), "repaired_sha256": digest.hexdigest()}
                    digest, lines = hashlib.sha256(), 0

        yield from _written(rows(), schema)

    counts = ("gaps", *FAULTS, "illegal", "cost")
    schema = pa.schema({"conv_id": pa.int64(), **dict.fromkeys(counts, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()})
    found = streamed(turns).mapInArrow(
        run, f"conv_id bigint, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")
    nothing = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    wanted = conversations.select(F.col("conv_id").cast("bigint").alias("wanted")).distinct()
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed(
        "wanted", "conv_id").fillna(nothing, [*nothing])
