"""Repair the structure of conversations: a system turn at most at the start, then user and assistant in turn.

Whole conversations follow the pattern ``(system? (user assistant)+)?``. Edits
turn a damaged one into such a conversation at the least cost:

    Keep     leave a turn as it is                        0
    Rerole   give a turn to the user or the assistant     2
    Insert   add an empty turn of the user or assistant   2
    Delete   drop a turn; blank and repeated ones must go 3

A truncated turn that stays costs 1 more. Of several cheapest repairs, the one
whose edits' initials are least in ASCII counts.

The search is Viterbi's: for each role that the repaired text could end with,
it carries the cheapest edits so far. These survivors are the leaves of a tree
in which every edit points back to the one before it and counts those after
it. As soon as all survivors descend from one edit, it is final and leaves the
tree, with its turn's text. So a task holds the turns on which the survivors
still disagree, not conversations. Only a stretch in which two readings stay
equally good to its end, such as turns that all lack a known role, waits whole.

Ties are decided by the whole unresolved edits. No survivor's edits are the
beginning of another's, since all cover the same turns and end with one of
them; so the order of two survivors never changes, and it is enough to carry
their ranks along.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubstar.llm.batches import SPACE, WORD, slices

KEEP, REROLE, INSERT, DELETE = 0, 2, 2, 3
TRUNCATED = 1

#: Roles by initial, and the role that must follow an ending; "" is a conversation without turns.
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}

#: Edits that complete each ending.
COMPLETION = {"": "", "s": "II", "u": "I", "a": ""}

#: No ending is worth more than this over another: at worst a turn of the user is inserted and a system turn deleted.
LEAD = INSERT + DELETE


class Edit:
    """The edits of one turn, in the tree of survivors."""

    __slots__ = ("before", "after", "initials", "ending", "row")

    def __init__(self, before: Edit | None, initials: str, ending: str, row: Any):
        self.before, self.initials, self.ending, self.row = before, initials, ending, row
        self.after: set[Edit] = set()  # its size is the reference count
        if before:
            before.after.add(self)

    def release(self) -> None:
        """Leave the tree, with all earlier edits that no other survivor needs."""
        edit = self
        while edit.before and not edit.after:
            before, edit.before = edit.before, None
            before.after.discard(edit)
            edit = before


class Repair:
    """Finds the cheapest edits of one conversation while its turns come in."""

    def __init__(self) -> None:
        self.root = Edit(None, "", "", None)
        self.survivors = [(0, self.root)]  # by rank

    def add(self, initial: str, must_go: bool, truncated: bool, row: Any) -> Iterator[Edit]:
        """Take the next turn; yields the edits that have become final."""
        best: dict[str, tuple] = {}

        def offer(cost: int, rank: int, initials: str, ending: str, before: Edit) -> None:
            found = (cost, rank, initials, before)
            if ending not in best or found[:3] < best[ending][:3]:
                best[ending] = found

        for rank, (cost, edit) in enumerate(self.survivors):
            offer(cost + DELETE, rank, "D", edit.ending, edit)
            if must_go:
                continue
            cost += TRUNCATED * truncated
            if initial == "s" and edit.ending == "":
                offer(cost + KEEP, rank, "K", "s", edit)
            for inserted in ("", "I"):
                ending = FOLLOWS[edit.ending]
                if inserted:
                    cost, ending = cost + INSERT, FOLLOWS[ending]
                if initial == ending:
                    offer(cost + KEEP, rank, inserted + "K", ending, edit)
                offer(cost + REROLE, rank, inserted + "R", ending, edit)
        least = min(found[0] for found in best.values())
        kept = sorted(((found[1:3], ending, found) for ending, found in best.items() if found[0] <= least + LEAD),
                      key=lambda k: k[0])
        before = [edit for _, edit in self.survivors]
        self.survivors = [(found[0], Edit(found[3], found[2], ending, row)) for _, ending, found in kept]
        for edit in before:
            edit.release()
        while len(self.root.after) == 1:
            yield from self._advance()

    def _advance(self) -> Iterator[Edit]:
        (self.root,) = self.root.after
        self.root.before = None
        yield self.root

    def finish(self) -> Iterator[Edit]:
        """The remaining edits, at least one."""
        _, _, added, last = min((cost + INSERT * len(COMPLETION[edit.ending]), rank, COMPLETION[edit.ending], edit)
                                for rank, (cost, edit) in enumerate(self.survivors))
        path, edit = [], last
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        yield from reversed(path)
        yield Edit(None, added, "a" if added else last.ending, None)


def _ordered_turns(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with what is wrong with them, each conversation together in one partition and in order."""
    space = lambda c: F.coalesce(conversations[c].cast("string"), F.lit(" "))
    rows = conversations.select(conversations[key].alias("key"), conversations[turn].cast("long").alias("turn"),
                                space(role).alias("role"), space(text).alias("text"))
    seen = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(seen, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return rows.withColumn("fault", fault).repartition("key").sortWithinPartitions(
        "key", F.asc_nulls_first("turn"), "role", "text")


def repair_conversations(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every edit of every conversation, in order within each partition, and each conversation in one partition:

    key, place (from 0), edit (one initial), turn, old_role and fault of the
    original turn (all null for Insert), and role and text after the repair
    (both null for Delete). fault is blank (no word), duplicate (role and text
    stood earlier in the conversation), truncated (does not end with one of
    ``.!?``) or null, whichever applies first.

    Turns are taken by number, null first; equal numbers by role and text. A
    null role or text counts as one space. Null keys are one conversation.
    Roles go by their first letter, and one without a letter fits nowhere. An
    empty table gives no rows; further columns are left out.
    """
    rows = _ordered_turns(conversations, key, turn, role, text)
    kind = rows.schema["key"].dataType.simpleString()
    schema = "key {}, place long, edit string, turn long, old_role string, fault string, role string, text string"
    names = [c.split()[0] for c in schema.split(", ")]
    key_type = rows.limit(0).toArrow().schema.field("key").type
    types = [key_type, pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, current, place, out = None, None, 0, []

        def record(edits: Iterator[Edit]) -> None:
            nonlocal place
            for edit in edits:
                for at, initial in enumerate(edit.initials):
                    following = len(edit.initials) - at - 1
                    now = edit.ending if following % 2 == 0 else FOLLOWS[edit.ending]
                    row = (None, None, None, None) if initial == "I" else edit.row
                    new = {"I": (ROLES.get(now), ""), "R": (ROLES.get(now), row[3]), "K": (row[1], row[3]), "D": (None, None)}
                    out.append((current[0], place, initial, *row[:3], *new[initial]))
                    place += 1

        def taken() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [()] * len(names)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            out.clear()
            return batch

        for batch in slices(batches):
            for k, *row in zip(*(batch.column(c).to_pylist() for c in ("key", "turn", "role", "fault", "text")), strict=True):
                if current != (k,):
                    if repair:
                        record(repair.finish())
                    repair, current, place = Repair(), (k,), 0
                record(repair.add(row[1][:1], row[2] in ("blank", "duplicate"), row[2] == "truncated", row))
            yield taken()
        if repair:
            record(repair.finish())
            yield taken()

    return rows.mapInArrow(run, schema.format(kind)).withColumnRenamed("key", key)


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Summary:
    """Counts, edits and digest of one conversation, from its edits in order."""

    def __init__(self, key: Any):
        self.key, self.faults = key, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = None
        self.numbers = self.illegal = self.cost = 0
        self.initial, self.audit, self.digest = None, [], hashlib.sha256()
        self.lines = 0

    def add(self, edit: str, turn: int | None, old_role: str | None, fault: str | None, role: str | None,
            text: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": KEEP, "R": REROLE, "I": INSERT, "D": DELETE}[edit]
        self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.numbers += 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
        if edit != "D":
            self.digest.update(f"{chr(10) * (self.lines > 0)}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_summaries(edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation, from the result of ``repair_conversations`` as it is, with its order and partitions:

    gaps (numbers missing between the first and last turn), turns that are
    blank, duplicate and truncated, illegal neighbours of roles before the
    repair, cost and initials of the edits, and the SHA-256 of the repaired
    ``role:text`` lines.
    """
    key_type = edits.select(key).limit(0).toArrow().schema.field(key).type
    columns = ("edit", "turn", "old_role", "fault", "role", "text")
    names = ["key", *(c.split()[0] for c in SUMMARY.split(", "))]
    types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None

        def taken(done: list[tuple]) -> pa.RecordBatch:
            values = zip(*done, strict=True) if done else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            done = []
            for k, *edit in zip(*(batch.column(c).to_pylist() for c in ("key", *columns)), strict=True):
                if summary is None or summary.key != k:
                    if summary:
                        done.append(summary.row())
                    summary = Summary(k)
                summary.add(*edit)
            yield taken(done)
        if summary:
            yield taken([summary.row()])

    rows = edits.select(F.col(key).alias("key"), *columns)
    return rows.mapInArrow(run, f"key {edits.schema[key].dataType.simpleString()}, {SUMMARY}").withColumnRenamed("key", key)
