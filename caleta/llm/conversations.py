"""Repair of conversation structure at the least cost.

A sound conversation may open with a system turn and then alternates between user and assistant, ending with the
assistant. Turns may be kept, given another role, deleted or inserted, each at a cost.

1. Every turn becomes a symbol: the initial of its role and its fault. Equal consecutive symbols form a run.
2. What a symbol costs between any two states of the conversation is a min-plus matrix. A run advances by the binary
   powers of its matrix, which are kept, so a run of a million turns takes twenty steps.
3. From the costs to the end, the choices are unrolled forward, again by powers of two. They are the audit, one letter
   per edit, and applied to the turns they give the repaired conversation.

A conversation is one ordered text, so its turns pass through one task, as a sorted stream. The task holds a letter
per turn, never the turns themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.llm.batches import slices
from caleta.operators.joins import join_dimension

REROLE, INSERT, DELETE, CUT_SHORT = 3, 3, 4, 3  # costs; the last is that of a turn that stays cut short
ARROW = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
WHITE = " \t\n\x0b\f\r"

# What the repaired conversation holds so far: nothing, or turns that end with one of these roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ADDED = (USER, USER, ASSISTANT, USER)  # the state that a new or re-roled turn leads to
TO_END = (0, 2 * INSERT, INSERT, 0)  # cost of ending in each state
KEPT = {("s", NOTHING): SYSTEM, ("a", USER): ASSISTANT} | {("u", state): USER for state in (NOTHING, SYSTEM, ASSISTANT)}
SOUND, TRUNCATED, DROPPED = range(3)
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def _choices(symbol: tuple[str, int], state: int) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with a turn, in the order of their letters: letter, cost and next state."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault != DROPPED:
        extra = CUT_SHORT if fault == TRUNCATED else 0
        if (initial, state) in KEPT:
            yield "K", extra, KEPT[initial, state]
        yield "R", REROLE + extra, ADDED[state]


@lru_cache(4096)
def _power(symbol: tuple[str, int], k: int) -> np.ndarray:
    """Least cost between any two states over 2**k turns of one symbol, with turns inserted before each."""
    if k:
        half = _power(symbol, k - 1)
        return (half[:, :, None] + half[None]).min(axis=1)
    costs = np.full((4, 4), np.inf)
    for state in range(4):
        for _, cost, after in _choices(symbol, state):
            costs[state, after] = min(costs[state, after], cost)
    for _ in range(3):  # more insertions in a row never pay
        costs = np.minimum(costs, INSERT + costs[list(ADDED)])
    return costs


@lru_cache(1 << 16)
def _costs_before(symbol: tuple[str, int], k: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Least costs to the end before 2**k turns, from those after them: their minimum, and what exceeds it by state."""
    costs = (_power(symbol, k) + np.array(after)).min(axis=1).astype(int).tolist()
    return min(costs), tuple(cost - min(costs) for cost in costs)


@lru_cache(1 << 14)
def _unrolled(symbol: tuple[str, int], k: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits over 2**k turns, the first in order if several are, and the state they lead to."""
    if k:
        first, middle = _unrolled(symbol, k - 1, state, _costs_before(symbol, k - 1, after)[1])
        second, last = _unrolled(symbol, k - 1, middle, after)
        return first + second, last
    least, over = _costs_before(symbol, 0, after)
    edits = ""
    while True:
        here = least + over[state]
        options = [(letter, cost + after[target], target) for letter, cost, target in _choices(symbol, state)]
        inserted = ("I", INSERT + least + over[ADDED[state]], ADDED[state])
        letter, _, state = min(option for option in [*options, inserted] if option[1] == here)
        edits += letter
        if letter != "I":
            return edits, state


def cheapest_edits(runs: Iterable[tuple[tuple[str, int], int]]) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation, given as (symbol, length) runs."""
    parts = [(symbol, k) for symbol, length in runs for k in range(length.bit_length()) if length >> k & 1]
    costs, total = [TO_END], 0
    for symbol, k in reversed(parts):
        least, over = _costs_before(symbol, k, costs[-1])
        total += least
        costs.append(over)
    total += costs.pop()[NOTHING]
    edits, state = [], NOTHING
    for symbol, k in parts:
        done, state = _unrolled(symbol, k, state, costs.pop())
        edits.append(done)
    return total, "".join(edits) + "I" * (TO_END[state] // INSERT)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _judge(turns: Iterable[tuple]) -> tuple:
    """Counts of faults, cost and edits of one conversation from its ordered (id, turn, key, initial, fault, repeat)."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    distinct = illegal = 0
    runs: list[list] = []
    for _, turn, key, initial, fault, repeated in turns:
        if turn is not None and (before is None or turn != before[0]):
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        illegal += before is not None and (before[2], initial) not in LEGAL
        if fault != "blank" and (repeated or (before is not None and before[:2] == (turn, key))):
            fault = "duplicate"
        if fault:
            faults[fault] += 1
        before = turn, key, initial
        symbol = initial, SOUND if not fault else TRUNCATED if fault == "truncated" else DROPPED
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *faults.values(), illegal, *cheapest_edits(runs)


def _prepared(turns: DataFrame, id_column: str) -> DataFrame:
    """The columns that the repair needs, with a checksum of role and text as ``key``."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    key = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256))
    return turns.select(F.col(id_column).alias("id"), F.col("turn").cast("bigint").alias("turn"), key.alias("key"),
                        role.alias("role"), text.alias("text"))


def plan_repairs(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """How to repair every conversation at the least cost.

    ``turns`` has ``id_column``, ``turn``, ``role`` and ``text``. Turns are taken by number, those without one first;
    equal numbers by role, then by a checksum of the text. A turn's fault is ``blank`` (nothing but white space),
    ``duplicate`` (role and text stand earlier in the conversation) or ``truncated`` (the last character is no end
    of a sentence), whichever comes first. Blank and duplicate turns must go.

    Returns ``id_column``, ``gaps`` (missing turn numbers), the numbers of ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` (neighbours whose roles do not follow each other), ``cost`` and ``audit``: a letter for every
    edit in order, K(eep), R(erole), D(elete) or I(nsert), the first in order where several repairs cost the same.

    Null roles and texts read as one space. Turns without an id form one conversation. An empty table gives no rows.
    """
    rows = _prepared(turns, id_column)
    shown = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = F.when(shown == "", "blank").when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("")
    small = rows.select("id", F.struct("id").alias("of"), "turn", "key", "role", initial.alias("initial"),
                        fault.alias("fault"))
    # Texts that come back under a later number. Equal ones under the same number are neighbours in the stream.
    number = F.struct("turn")
    again = small.groupBy("of", "key").agg(F.min(number).alias("first"), F.max(number).alias("last")) \
        .where("first != last").select("of", "key", "first")
    ordered = join_dimension(small, again, ["of", "key"]) \
       .withColumn("repeated", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))) \
        .repartition("id").sortWithinPartitions("id", "turn", "role", "key") \
        .select("id", "turn", "key", "initial", "fault", "repeated")

    def plan(batches):
        judged = ((key, *_judge(group)) for key, group in groupby(_rows(batches), itemgetter(0)))
        yield from _batches(judged, schema)

    schema = _schema(turns, id_column, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                       "cost bigint, audit string")
    return ordered.mapInArrow(plan, schema).withColumnRenamed("id", id_column)


def _schema(turns: DataFrame, id_column: str, rest: str) -> str:
    return f"id {turns.schema[id_column].dataType.simpleString()}, {rest}"


def _batches(rows: Iterable[tuple], schema: str, size: int = 1024) -> Iterator[pa.RecordBatch]:
    """Rows packed into Arrow batches with the column names of ``schema``."""
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    rows = iter(rows)
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, ARROW[k]) for c, k in zip(zip(*held), kinds)], names=names)


def _edited(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of the repaired conversation."""
    previous, turns = "", iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if previous == "u" else "user"
        previous = role[:1]
        yield role, text


def _with_plans(turns: DataFrame, plans: DataFrame, id_column: str) -> DataFrame:
    """Every conversation's plan, followed by its turns in order; a conversation is whole in one partition."""
    facts = F.struct(*(c for c in plans.columns if c not in (id_column, "audit")))
    lead = plans.select(F.col(id_column).alias("id"), F.col("audit").alias("text"), facts.alias("facts"))
    return _prepared(turns, id_column).unionByName(lead, allowMissingColumns=True).repartition("id") \
        .withColumn("place", F.col("facts").isNull()).sortWithinPartitions("id", "place", "turn", "role", "key") \
        .select("id", "facts", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``id_column``, ``turn`` (from 0 without gaps), ``role`` and ``text``.

    ``plans`` is what ``plan_repairs`` returns for the same turns. Inserted turns have an empty text, to be filled in.
    """
    def repair(batches):
        for key, group in groupby(_rows(batches), itemgetter(0)):
            audit = next(group)[3]
            edited = _edited(audit, (row[2:] for row in group))
            yield from _batches(((key, place, *turn) for place, turn in enumerate(edited)), schema)

    schema = _schema(turns, id_column, "turn bigint, role string, text string")
    return _with_plans(turns, plans, id_column).mapInArrow(repair, schema).withColumnRenamed("id", id_column)


def repair_report(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What ``plan_repairs`` returns and ``repaired_sha256``, a checksum of the repaired conversation.

    The checksum is that of its ``role:text`` lines.
    """
    def report(batches):
        def rows():
            for key, group in groupby(_rows(batches), itemgetter(0)):
                _, facts, _, audit = next(group)
                digest, gap = hashlib.sha256(), b""
                for role, text in _edited(audit, (row[2:] for row in group)):
                    digest.update(gap + f"{role}:{text}".encode())
                    gap = b"\n"
                yield key, *facts.values(), audit, digest.hexdigest()

        yield from _batches(rows(), schema)

    plans = plan_repairs(turns, id_column)
    counts = ", ".join(f"{name} bigint" for name in plans.columns if name not in (id_column, "audit"))
    schema = _schema(turns, id_column, f"{counts}, audit string, repaired_sha256 string")
    return _with_plans(turns, plans, id_column).mapInArrow(report, schema).withColumnRenamed("id", id_column)
