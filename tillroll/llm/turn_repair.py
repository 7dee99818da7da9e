"""Cheapest repair of conversations whose turns are missing, doubled, cut off or out of order.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant.  Dynamic programming over the
turns finds the cheapest edits: backwards it gathers what the rest costs from
each state, forwards it takes the first edit in the alphabet that keeps to that
cost.  Backward costs are kept only at checkpoints about a square root of the
turns apart, and worked out again block by block on the way forward.

Long conversations are cut into fragments that different tasks handle.  What a
fragment costs between any two states is a small table; these tables give the
costs behind every fragment, and then the state in which each one begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint

DELETE, CHANGE = 4, 3
WHITE_SPACE = " \t\n\x0b\f\r"
# A fragment has at most two to the power of this many turns.
FRAGMENT_BITS = 14

START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_ROLE = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The state after a turn whose role is free to choose.
AFTER_NEW = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

Costs = tuple[int, ...]
Mark = tuple[str, str]  # a turn's role initial and fault


def _with_insertions(costs: list[int]) -> list[int]:
    for _ in costs:
        costs = [min(cost, CHANGE + costs[AFTER_NEW[state]]) for state, cost in enumerate(costs)]
    return costs


NEVER = 1 << 40
END: Costs = tuple(_with_insertions([0, NEVER, NEVER, 0]))


def _levelled(costs: list[int]) -> tuple[Costs, int]:
    least = min(costs)
    return tuple(c - least if c < NEVER // 2 else NEVER for c in costs), least


def _choices(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order, each with its cost and the state after it."""
    yield "D", DELETE, state
    if fault not in (BLANK, DUPLICATE):
        left = CHANGE if fault == TRUNCATED else 0
        if (state, role) in AFTER_ROLE:
            yield "K", left, AFTER_ROLE[state, role]
        yield "R", left + CHANGE, AFTER_NEW[state]


@cache
def before(role: str, fault: str, after: Costs) -> tuple[Costs, int]:
    """Costs by state ahead of a turn, given those after it; the least cost is split off."""
    costs = _with_insertions([min(cost + after[to] for _, cost, to in _choices(role, fault, state)) for state in range(4)])
    return _levelled(costs)


@cache
def cheapest(role: str, fault: str, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, first in the alphabet, and the state they lead to."""
    here, least = before(role, fault, after)
    made = ""
    while True:
        tight = [(edit, to) for edit, cost, to in _choices(role, fault, state) if cost + after[to] == here[state] + least]
        if CHANGE + here[AFTER_NEW[state]] == here[state]:
            tight.append(("I", AFTER_NEW[state]))
        edit, state = min(tight)
        made += edit
        if edit != "I":
            return made, state


def walk(marks: list[Mark], state: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """Each turn's edits with the states before and after them, holding two square roots' worth of costs."""
    width, kept = isqrt(len(marks)) + 1, [after]
    for k in range(len(marks) - 1, -1, -1):
        after, _ = before(*marks[k], after)
        if k % width == 0:
            kept.append(after)
    kept.pop()
    for at in range(0, len(marks), width):
        block, costs = marks[at : at + width], [kept.pop()]
        for mark in reversed(block[1:]):
            costs.append(before(*mark, costs[-1])[0])
        for mark in block:
            made, following = cheapest(*mark, state, costs.pop())
            yield made, state, following
            state = following


def _marks(turns: list[dict]) -> list[Mark]:
    return [(turn["initial"], turn["fault"]) for turn in turns]


def _add_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each fragment costs from state to state: four numbers for every state to end in."""
    for batch in batches:
        tables = []
        for turns in batch.column("turns").to_pylist():
            tables.append([])
            for end in range(4):
                costs, total = tuple(0 if state == end else NEVER for state in range(4)), 0
                for mark in reversed(_marks(turns)):
                    costs, least = before(*mark, costs)
                    total += least
                tables[-1] += [c + total for c in costs]
        yield batch.select(["conv_id", "fragment"]).append_column("costs", pa.array(tables, pa.list_(pa.int64())))


def _costs_behind(frame: pd.DataFrame) -> pd.DataFrame:
    """The costs after each fragment of one conversation, from the last fragment to the first."""
    frame, after, behind = frame.sort_values("fragment", ascending=False), END, []
    for table in frame["costs"]:
        behind.append(list(after))
        after, _ = _levelled([min(int(table[4 * end + state]) + after[end] for end in range(4)) for state in range(4)])
    return frame[["fragment"]].assign(behind=behind)


def _add_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each fragment's cheapest edits end, for every state to begin in."""
    for batch in batches:
        ends, last = [], []
        for turns, behind in zip(batch.column("turns").to_pylist(), batch.column("behind").to_pylist()):
            ends.append([])
            for state in range(4):
                for _, _, end in walk(_marks(turns), state, tuple(behind)):
                    pass
                ends[-1].append(end)
            last.append(turns[-1]["initial"])
        yield (
            batch.select(["conv_id", "fragment", "behind"]).append_column("ends", pa.array(ends, pa.list_(pa.int32())))
            .append_column("last_initial", pa.array(last, pa.string()))
        )


def _beginnings(frame: pd.DataFrame) -> pd.DataFrame:
    """Where each fragment of one conversation begins: its state, the role before it, and whether it is the last."""
    frame = frame.sort_values("fragment")
    states = [START]
    for ends in frame["ends"]:
        states.append(int(ends[states[-1]]))
    return frame[["fragment", "behind"]].assign(
        state=states[:-1], role_before=frame["last_initial"].shift(fill_value=""), is_last=[False] * (len(frame) - 1) + [True]
    )


_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("fragment", pa.int64()), ("step", pa.int32()), ("turn", pa.int64()), ("edit", pa.string()),
     ("fault", pa.string()), ("illegal", pa.bool_()), ("cost", pa.int64()), ("new_role", pa.string()), ("name", pa.string())]
)
_EDITS = (
    "conv_id long, fragment long, step int, turn long, edit string, fault string, illegal boolean, cost long, "
    "new_role string, name string"
)


def _edits_of(fragment: dict) -> list[tuple]:
    """One row per edit: deleted, inserted, kept and re-assigned turns in their new order."""
    key, rows = (fragment["conv_id"], fragment["fragment"]), []
    state, role_before = fragment["state"], fragment["role_before"]

    def insert() -> int:
        to = AFTER_NEW[state]
        rows.append((*key, len(rows), None, "I", None, False, CHANGE, ROLES[to], None))
        return to

    for turn, (made, _, following) in zip(
        fragment["turns"], walk(_marks(fragment["turns"]), state, tuple(fragment["behind"]))
    ):
        for _ in made[:-1]:
            state = insert()
        edit, initial, fault = made[-1], turn["initial"], turn["fault"]
        illegal = role_before != "" and role_before + initial not in SOUND_PAIRS
        cost = DELETE if edit == "D" else CHANGE * ((edit == "R") + (fault == TRUNCATED))
        new_role, name = ROLES[following] if edit == "R" else None, None if edit == "D" else turn["name"]
        rows.append((*key, len(rows), turn["turn"], edit, fault, illegal, cost, new_role, name))
        state, role_before = following, initial
    while fragment["is_last"] and state in (SYSTEM, USER):
        state = insert()
    return rows


def _add_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for fragment in batch.to_pylist() for row in _edits_of(fragment)]
        columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def _read(conversations: DataFrame) -> DataFrame:
    """Turns with a hash ``name`` of role and text; a null role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("name"),
    )


def _fragments(conversations: DataFrame, bits: int) -> DataFrame:
    """Turns in order, each reduced to its role's initial, its fault and its name, in arrays of bounded length."""
    said = F.btrim("text", F.lit(WHITE_SPACE))
    order = ["conv_id", "turn", "role", "_beginning", "name", "_row"]
    turns = _read(conversations).withColumns(
        {
            "initial": F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x"),
            "fault": F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED),
            "_beginning": F.left("text", F.lit(32)),
            "_row": F.monotonically_increasing_id(),  # so that equal turns can lie in different ranges
        }
    ).drop("text")
    placed = checkpoint(
        turns.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "initial", "fault", "name", F.monotonically_increasing_id().alias("_at"))
    )
    first = placed.groupBy("conv_id", "name").agg(F.min("_at").alias("_at")).select("_at", F.lit(True).alias("_first"))
    repeated = F.col("_first").isNull() & (F.col("fault") != BLANK)
    marked = placed.join(first, "_at", "left").withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("fault")))
    return checkpoint(
        marked.groupBy("conv_id", F.shiftright("_at", bits).alias("_range")).agg(
            F.min("_at").alias("fragment"),
            F.sort_array(F.collect_list(F.struct("_at", "turn", "initial", "fault", "name"))).alias("turns"),
        ).drop("_range")
    )


def plan_edits(conversations: DataFrame, fragment_bits: int = FRAGMENT_BITS) -> DataFrame:
    """The cheapest edits of every conversation; of equally cheap ones the first in the alphabet.

    One row per edit, ordered by ``fragment`` and ``step``: K keeps a turn, R
    gives it ``new_role``, D deletes it and I inserts an empty one.  Blank turns
    and those equal to an earlier one in role and text must go; a cut-off turn
    that stays costs extra.  ``illegal`` marks a turn that could not follow the
    one before it.  Turns are taken by number, those without one first, and
    equal numbers by role and text.  Rows without ``conv_id`` are a
    conversation of their own; an empty table gives an empty result.
    """
    fragments = _fragments(conversations, fragment_bits)
    several = (
        fragments.groupBy("conv_id").agg(F.collect_list("fragment").alias("fragment"))
        .where(F.size("fragment") > 1).select(F.explode("fragment").alias("fragment"))
    )
    split = checkpoint(fragments.join(several, "fragment"))
    behind = (
        split.mapInArrow(_add_costs, "conv_id long, fragment long, costs array<long>")
        .groupBy("conv_id").applyInPandas(_costs_behind, "fragment long, behind array<long>")
    )
    beginnings = (
        split.join(behind, "fragment")
        .mapInArrow(_add_ends, "conv_id long, fragment long, behind array<long>, ends array<int>, last_initial string")
        .groupBy("conv_id")
        .applyInPandas(_beginnings, "fragment long, behind array<long>, state int, role_before string, is_last boolean")
    )
    whole = {"behind": F.array(*[F.lit(c).cast("long") for c in END]), "state": F.lit(START), "role_before": F.lit(""), "is_last": F.lit(True)}
    return (
        fragments.join(beginnings, "fragment", "left")
        .withColumns({name: F.coalesce(name, value) for name, value in whole.items()})
        .mapInArrow(_add_edits, _EDITS)
    )


def repair_conversations(conversations: DataFrame, together: bool = False, fragment_bits: int = FRAGMENT_BITS) -> DataFrame:
    """The planned edits with the ``role`` and ``text`` of every turn that stays or is new.

    Without the rows whose ``edit`` is D these are the repaired conversations,
    in the order of ``fragment`` and ``step``.  ``together`` puts each conversation into
    one partition, for readers that go through it in order.
    """
    edits = plan_edits(conversations, fragment_bits)
    columns = [c for c in edits.columns if c not in ("conv_id", "name")]
    planned = edits.select(
        "conv_id",
        F.coalesce("name", F.concat_ws(":", "fragment", "step")).alias("name"),
        F.struct(*columns).alias("_edit"),
        F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("text"),
    )
    said = _read(conversations).select("conv_id", "name", F.lit(None).cast(planned.schema["_edit"].dataType).alias("_edit"), "role", "text")
    both = planned.unionByName(said)
    if together:
        both = both.repartition("conv_id")
    # A turn that stays is the only one with its name, however many copies it has.
    met = both.groupBy("conv_id", "name").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("_edit", "role", "text")])
    new = F.col("_edit.edit") == "I"
    return met.where("_edit is not null").select(
        "conv_id",
        *[F.col(f"_edit.{c}") for c in columns if c != "new_role"],
        F.coalesce("_edit.new_role", "role").alias("role"),
        F.when(new, "").otherwise(F.col("text")).alias("text"),
    )


_REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


class _Summary:
    """Running figures of one conversation whose edits arrive in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND), 0), 0, 0
        self.first = self.last = None
        self.numbers, self.audit, self.hash, self.between = 0, [], sha256(), b""

    def add(self, turn, edit, fault, illegal, cost, role, text) -> None:
        self.audit.append(edit)
        self.cost += cost
        self.illegal += illegal
        if edit != "I":
            self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
        if edit != "D":
            self.hash.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "gaps": self.last - self.first + 1 - self.numbers if self.numbers else 0,
            "blank": self.faults[BLANK], "duplicate": self.faults[DUPLICATE], "truncated": self.faults[TRUNCATED],
            "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest(),
        }


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in _REPORT.split(", ")])
    now = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now:
                    done.append(now.row())
                now = _Summary(conv_id)
            now.add(*edit)
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], schema)


def repair_report(conversations: DataFrame, fragment_bits: int = FRAGMENT_BITS) -> DataFrame:
    """Per conversation: its faults, the edits' cost and letters, and a hash of the repaired turns.

    A hash runs from the first turn to the last, so each conversation is read
    by one task, a batch of turns at a time.
    """
    edits = repair_conversations(conversations, together=True, fragment_bits=fragment_bits)
    return (
        edits.sortWithinPartitions("conv_id", "fragment", "step")
        .select("conv_id", "turn", "edit", "fault", "illegal", "cost", "role", "text").mapInArrow(_summarise, _REPORT)
    )
