"""Repair the structure of conversations by their cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Each
turn is kept (free), given the role user or assistant (1) or deleted (2), and turns with empty text may be
inserted (5). Blank and repeated turns have to go; a truncated turn that stays costs 5 more. Of equally
cheap repairs the one whose edits, written as D, I, K and R, come first in the alphabet is taken.

The search is a Viterbi search over what the conversation so far ends in. Its survivors, one per ending, are
leaves of a tree of edits that counts references. Once all of them descend from one edit, everything up to
it is settled, given out and forgotten. So memory holds the unsettled turns only, however long a conversation
is, and survivors that cost the same are still compared over all they differ in.

Turns are in order of `turn` (null first), then role and text. The order makes one task read a conversation
from start to end, sorted by Spark, which spills to disk; nothing gathers a conversation in memory.

Defined results: a null role or text counts as one space; a role is known by its first letter; a repeated row
is a duplicate; a conversation in which no turn can stay ends up empty; an empty table gives an empty result.
Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: What may surround the text of a turn, and how a finished one ends.
BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: What a repaired conversation may end in so far, and the role that has to follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}

EDITS = pa.schema({
    "conv_id": pa.int64(), "edit": pa.string(), "cost": pa.int64(), "turn": pa.int64(), "fault": pa.string(),
    "old_role": pa.string(), "role": pa.string(), "text": pa.string(),
})
REPORT = pa.schema({
    "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(),
    "truncated": pa.int64(), "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
    "repaired_sha256": pa.string(),
})
#: Rows given out at once.
BATCH = 2000


class Edit:
    """One edit in the tree, with the turn it is about, the role it leaves and how many need it."""

    __slots__ = ("parent", "depth", "letter", "cost", "row", "role", "needed_by")

    def __init__(self, parent: Edit | None, letter: str = "", cost: int = 0, row: dict | None = None, role: str | None = None):
        self.parent, self.letter, self.cost, self.row, self.role = parent, letter, cost, row, role
        self.depth = parent.depth + 1 if parent else 0
        self.needed_by = 0


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the edits up to a come before those up to b in the alphabet, read from where they part."""
    letter_a = letter_b = ""
    while a is not b:
        if a.depth >= b.depth:
            a, letter_a = a.parent, a.letter
        else:
            b, letter_b = b.parent, b.letter
    return letter_a < letter_b


class Repair:
    """The search over one conversation; turns go in one by one, settled edits come out."""

    def __init__(self) -> None:
        self.root = Edit(None)
        self.survivors = {NOTHING: (0, self.root)}
        self.root.needed_by = 1

    @staticmethod
    def offer(best: dict, state: int, cost: int, edit: Edit) -> None:
        if state not in best or cost < best[state][0] or (cost == best[state][0] and comes_first(edit, best[state][1])):
            best[state] = (cost, edit)

    def with_inserted(self) -> dict:
        """The survivors, also after inserting up to two turns, without those that can no longer win."""
        best = dict(self.survivors)
        for _ in range(2):
            for state, (cost, edit) in list(best.items()):
                role = NEXT_ROLE[state]
                self.offer(best, AFTER[role], cost + INSERT_COST, Edit(edit, INSERT, INSERT_COST, None, role))
        # after an assistant turn all can follow that follows nothing, but for a system turn, which can be deleted
        bound = best[ASSISTANT][0]
        return {s: b for s, b in best.items() if b[0] <= bound + {NOTHING: DELETE_COST, SYSTEM: 0}.get(s, b[0])}

    def add(self, row: dict) -> Iterator[Edit]:
        best: dict = {}
        extra = TRUNCATED_COST if row["fault"] == "truncated" else 0
        for state, (cost, edit) in self.with_inserted().items():
            self.offer(best, state, cost + DELETE_COST, Edit(edit, DELETE, DELETE_COST, row))
            if row["fault"] in ("blank", "duplicate"):
                continue
            role = NEXT_ROLE[state]
            if row["role"][:1] == role[0]:
                self.offer(best, AFTER[role], cost + extra, Edit(edit, KEEP, extra, row, row["role"]))
            else:
                self.offer(best, AFTER[role], cost + REROLE_COST + extra, Edit(edit, REROLE, REROLE_COST + extra, row, role))
            if state == NOTHING and row["role"][:1] == "s":
                self.offer(best, SYSTEM, cost + extra, Edit(edit, KEEP, extra, row, row["role"]))
        self.replace_survivors(best)
        return self.settled()

    def finish(self) -> Iterator[Edit]:
        best = self.with_inserted()
        ends = [best[s] for s in (NOTHING, ASSISTANT) if s in best]
        last = ends[0]
        for cost, edit in ends[1:]:
            if cost < last[0] or (cost == last[0] and comes_first(edit, last[1])):
                last = (cost, edit)
        self.replace_survivors({ASSISTANT: last})
        return self.settled()

    def replace_survivors(self, best: dict) -> None:
        for _, edit in best.values():
            self.need(edit)
        for _, edit in self.survivors.values():
            self.release(edit)
        self.survivors = best

    @staticmethod
    def need(edit: Edit) -> None:
        """Counts one more reference, and those along the way up where the edit is new to the tree."""
        edit.needed_by += 1
        while edit.needed_by == 1 and edit.parent:
            edit = edit.parent
            edit.needed_by += 1

    @staticmethod
    def release(edit: Edit | None) -> None:
        while edit:
            edit.needed_by -= 1
            if edit.needed_by:
                return
            edit = edit.parent

    def settled(self) -> Iterator[Edit]:
        """The edits that all survivors share, which leave the tree."""
        held = {id(edit) for _, edit in self.survivors.values()}
        if self.root.needed_by > 1 or id(self.root) in held:
            return
        path, edit = [], next(iter(self.survivors.values()))[1]
        while edit is not self.root:
            path.append(edit)
            edit = edit.parent
        while path and self.root.needed_by == 1 and id(self.root) not in held:
            self.root = path.pop()
            self.root.parent = None
            yield self.root


def with_faults(conversations: DataFrame) -> DataFrame:
    """Each turn with its first fault, in order within its conversation, which lies in one partition."""
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) - 1
    filled = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(filled == "", "blank")
        .when(F.col("earlier") > 0, "duplicate")
        .when(~F.right(filled, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    )
    marked = turns.withColumn("earlier", earlier).withColumn("fault", fault).drop("earlier")
    return marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            yield from batch.slice(at, BATCH).to_pylist()


def in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def edits_of(conv_id: int, turns: Iterator[dict]) -> Iterator[dict]:
    repair = Repair()

    def found() -> Iterator[Edit]:
        for turn in turns:
            yield from repair.add(turn)
        yield from repair.finish()

    for edit in found():
        row = edit.row or {"turn": None, "fault": None, "role": None, "text": ""}
        yield {
            "conv_id": conv_id, "edit": edit.letter, "cost": edit.cost, "turn": row["turn"], "fault": row["fault"],
            "old_role": row["role"], "role": edit.role, "text": row["text"],
        }


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(rows_of(batches), key=lambda row: row["conv_id"])
    return in_batches((edit for key, turns in conversations for edit in edits_of(key, turns)), EDITS)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per edit: what happens to each turn, and the turns inserted, in order within each partition.

    `role` is the role after the edit and null for a deleted turn, so the rows that have one are the
    repaired conversation. `old_role` is null for an inserted turn.
    """
    return with_faults(conversations).mapInArrow(repair_batches, from_arrow_schema(EDITS))


def summarise(conv_id: int, edits: Iterator[dict]) -> dict:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = cost = distinct = 0
    audit, repaired = bytearray(), hashlib.sha256()
    first = last = before = None
    started = False
    for edit in edits:
        audit += edit["edit"].encode()
        cost += edit["cost"]
        if edit["role"] is not None:
            repaired.update(("\n" * started + f"{edit['role']}:{edit['text']}").encode())
            started = True
        if edit["edit"] == INSERT:
            continue
        if edit["fault"]:
            faults[edit["fault"]] += 1
        initial = edit["old_role"][:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if edit["turn"] is not None and edit["turn"] != last:
            first, last, distinct = edit["turn"] if first is None else first, edit["turn"], distinct + 1
    gaps = last - first + 1 - distinct if distinct else 0
    return {
        "conv_id": conv_id, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": audit.decode(),
        "repaired_sha256": repaired.hexdigest(),
    }


def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(rows_of(batches), key=lambda row: row["conv_id"])
    return in_batches((summarise(key, edits) for key, edits in conversations), REPORT)


def report_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the missing turn numbers, the edits and a hash of what they leave.

    `illegal` counts neighbouring turns whose roles may not follow each other. The hash is over the lines
    `role:text` of the repaired conversation.
    """
    return repair_conversations(conversations).mapInArrow(summarise_batches, from_arrow_schema(REPORT))
