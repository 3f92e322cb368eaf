"""Repairs the turn structure of conversations at the least cost, with an audit of every edit.

A well-formed conversation is an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, given the user's or the assistant's role, deleted, or
inserted without text. Spark marks the fault of every turn and gathers one symbol for
each; texts stay behind. Equal consecutive symbols form a run, and a run is worth one
matrix of costs between the states of the format, raised to its length through powers of
two. With the costs to the end known at every border, the edits are read off forwards.

The texts pass once, in order, beside the finished edits of their conversation, so no task
holds the text of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from newsflow.session import ship_package

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; a turn that stays as it is costs nothing
NEVER = 1 << 60
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
NEXT_TURN = (2, 2, 3, 2)  # the state after the user or assistant turn that may come next
MAY_END = (True, False, False, True)
SPACE = " \t\n\v\f\r"
FOUND = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

Costs = tuple[int, ...]


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``conv_id, turn, role, text``.

    Returns ``conv_id``, then as numbers ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate`` (role and text were there before) and ``truncated``
    turns (no full stop, question or exclamation mark at the end), each turn counted under its
    first fault, ``illegal`` (neighbours whose roles may not follow each other) and ``cost``;
    ``audit``, the edits in order as Keep, Rerole, Delete, Insert by their initials, the first
    in the alphabet among equally cheap ones; and ``repaired_sha256`` of the repaired
    conversation, written as lines of role, colon and text.

    Turns come in the order of their number, those without one first; at the same number
    role and a hash of the text decide. A null text is blank, a null role fits nowhere, and
    turns without a ``conv_id`` are one conversation. Repeated rows are duplicates. Other
    columns are ignored. Conversations of ``ids`` that have no turns are returned as empty
    ones.
    """
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in FOUND],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    return _beside_edits(turns, ids).mapInArrow(_digests(to_arrow_schema(schema)), schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place, edit, role, text``.

    ``place`` counts from 0 and ``edit`` is what was done to the turn: Keep, Rerole or Insert.
    Odd input is treated as in ``repair_conversations``.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("place", T.LongType()), T.StructField("edit", T.StringType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return _beside_edits(turns, None).mapInArrow(_rows(to_arrow_schema(schema)), schema)


def _beside_edits(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each conversation's findings and edits, followed by its turns in order."""
    ship_package(turns.sparkSession)
    turns = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key"))
    plans = plan_repairs(turns)
    if ids is not None:
        unused = ids.select("conv_id").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
        none = [F.lit(0).cast("long").alias(c) for c in FOUND]
        plans = plans.unionByName(unused.select("conv_id", *none, F.lit("").alias("audit")))
    headers = plans.select("conv_id", F.struct(*FOUND, "audit").alias("plan"))
    return (headers.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("plan").isNull(), "turn", "role", "key")
            .select("conv_id", "plan", "role", "text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Findings and edits of every conversation of ``conv_id, turn, role, text, key``, ``key`` a hash of the text."""
    order = [F.asc_nulls_first("turn"), "role", "key"]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    said = Window.partitionBy("conv_id", "role", "key").orderBy(*order)
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    marked = (turns.select("conv_id", "turn", "role", "key", end.alias("end"), F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"))
              .select("*", F.row_number().over(said).alias("time"), F.row_number().over(talk).alias("place"),
                      F.lag("initial").over(talk).alias("before"), F.lag("turn").over(talk).alias("turn_before"))
              .withColumn("fault", F.when(F.col("end") == "", "blank").when(F.col("time") > 1, "duplicate")
                          .when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known))
              .otherwise(known))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn)

    def faults(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    found = marked.withColumn("symbol", symbol).groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), faults("blank"), faults("duplicate"), faults("truncated"),
        F.count_if(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda s: s["symbol"]), "").alias("symbols"))
    schema = T.StructType([*[f for f in found.schema if f.name != "symbols"], T.StructField("cost", T.LongType()),
                           T.StructField("audit", T.StringType())])
    return found.mapInArrow(_planned, schema)


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edits = [cheapest_edits(s) if len(s) > 64 else _usual_edits(s) for s in batch.column("symbols").to_pylist()]
        kept = [n for n in batch.schema.names if n != "symbols"]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(n) for n in kept], pa.array([c for c, _ in edits], pa.int64()), pa.array([a for _, a in edits], pa.string())],
            names=[*kept, "cost", "audit"])


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and edits for the turns of one conversation.

    A turn is ``s``, ``u``, ``a`` by its role or ``x`` for another, in capitals when truncated,
    and ``-`` when it has to go.
    """
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    after = [_to_the_end()]
    for symbol, length in reversed(runs):
        after.append(_advance(symbol, length, after[-1]))
    cost = after.pop()[0]
    state, edits = 0, []
    for symbol, length in runs:
        done, state = _unroll(symbol, length, state, _from_zero(after.pop()))
        edits.append(done)
    while not MAY_END[state]:
        edits.append("I")
        state = NEXT_TURN[state]
    return cost, "".join(edits)


_usual_edits = lru_cache(1 << 14)(cheapest_edits)


@lru_cache(None)
def _inserting() -> tuple[Costs, ...]:
    """Costs from state to state by inserted turns alone."""
    rows = []
    for start in STATES:
        costs, state, cost = [NEVER] * 4, start, 0
        while cost < costs[state]:
            costs[state] = cost
            state, cost = NEXT_TURN[state], cost + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


@lru_cache(None)
def _to_the_end() -> Costs:
    return _times(_inserting(), tuple(0 if MAY_END[s] else NEVER for s in STATES))


@lru_cache(None)
def _choices(symbol: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """What may be done with a turn in a state: edit, cost and next state, in the order of the edits' letters."""
    found = [("D", DELETE, state)]
    if symbol != "-":
        extra, role = (TRUNCATED if symbol.isupper() else 0), symbol.lower()
        fits = {"s": state == 0, "u": NEXT_TURN[state] == 2, "a": NEXT_TURN[state] == 3}.get(role, False)
        if fits:
            found.append(("K", extra, 1 if role == "s" else NEXT_TURN[state]))
        found.append(("R", extra + REROLE, NEXT_TURN[state]))
    return tuple(found)


def _times(matrix: tuple[Costs, ...], costs: Costs) -> Costs:
    return tuple(min(NEVER, *(a + b for a, b in zip(row, costs))) for row in matrix)


@lru_cache(None)
def _power(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """Costs from state to state over 2 ** ``doublings`` turns of one symbol, insertions before each included."""
    if doublings:
        half = _power(symbol, doublings - 1)
        columns = [_times(half, tuple(row[s] for row in half)) for s in STATES]
    else:
        turn = [[min((c for _, c, to in _choices(symbol, s) if to == t), default=NEVER) for t in STATES] for s in STATES]
        columns = [_times(_inserting(), tuple(row[t] for row in turn)) for t in STATES]
    return tuple(zip(*columns))


def _advance(symbol: str, length: int, after: Costs) -> Costs:
    """Costs to the end before a run, from those after it."""
    return reduce(lambda costs, bit: _times(_power(symbol, bit), costs) if length >> bit & 1 else costs,
                  range(length.bit_length()), after)


def _from_zero(costs: Costs) -> Costs:
    """Costs above the least of them, which decide in the same way and repeat along a run."""
    return tuple(c if c == NEVER else c - min(costs) for c in costs)


@lru_cache(1 << 12)
def _unroll(symbol: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of a run entered in ``state``, and the state it is left in."""
    if length > 1:
        half = length // 2
        first, state = _unroll(symbol, half, state, _from_zero(_advance(symbol, length - half, after)))
        second, state = _unroll(symbol, length - half, state, after)
        return first + second, state
    before, inserted = _advance(symbol, 1, after), ""
    while True:
        best = {edit: to for edit, cost, to in _choices(symbol, state) if cost + after[to] == before[state]}
        if "D" in best or before[NEXT_TURN[state]] + INSERT != before[state]:
            edit = min(best)
            return inserted + edit, best[edit]
        inserted, state = inserted + "I", NEXT_TURN[state]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each conversation ``(conv_id, plan, None, None)``, then ``(conv_id, edit, role, text)`` for each turn it ends up with."""
    conv, edits, place, last = None, "", 0, ""

    def inserted():
        nonlocal place, last
        while place < len(edits) and edits[place] == "I":
            place, last = place + 1, "assistant" if last[:1] == "u" else "user"
            yield conv, "Insert", last, ""

    for batch in batches:
        for key, plan, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "plan", "role", "text")]):
            if plan is not None:
                yield from inserted()
                conv, edits, place, last = key, plan["audit"], 0, ""
                yield key, plan, None, None
                continue
            yield from inserted()
            edit, place = edits[place], place + 1
            if edit == "R":
                role = "assistant" if last[:1] == "u" else "user"
            if edit != "D":
                last = role
                yield conv, "Keep" if edit == "K" else "Rerole", role, text
    yield from inserted()


def _digests(schema: pa.Schema):
    def digests(batches):
        rows, held, digest, lines = [], None, None, 0
        for conv, what, role, text in _repaired(batches):
            if role is None:
                if held:
                    rows.append((*held, digest.hexdigest()))
                held, digest, lines = (conv, *[what[c] for c in FOUND], what["audit"]), hashlib.sha256(), 0
                if len(rows) == 4096:
                    yield _batch(rows, schema)
                    rows = []
            else:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        if held:
            yield _batch([*rows, (*held, digest.hexdigest())], schema)

    return digests


def _rows(schema: pa.Schema):
    def turns(batches):
        rows, size, place = [], 0, 0
        for conv, what, role, text in _repaired(batches):
            if role is None:
                place = 0
                continue
            rows.append((conv, place, what, role, text))
            place, size = place + 1, size + len(text)
            if len(rows) == 4096 or size > 1 << 24:
                yield _batch(rows, schema)
                rows, size = [], 0
        if rows:
            yield _batch(rows, schema)

    return turns


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for f, c in zip(schema, zip(*rows))], schema=schema)
