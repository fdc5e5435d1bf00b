"""Cheapest edits that turn damaged conversations into ones a chat model can learn from.

A repaired conversation is empty, or has an optional system turn and then user and assistant in turn,
ending with the assistant. Blank and repeated turns go; others may stay, change their role or go, and
empty turns may be put in. The least total cost from a turn to the end depends on four states only
(start, after system, after user, after assistant). These cost vectors are computed backwards, but
kept only at checkpoints, a square root of the turns apart; walking forward, the vectors between two
checkpoints are computed again, and the alphabetically first of the cheapest edits is taken.

A long conversation is cut into segments, which are such checkpoints too: each is summed up in a table of
least costs from state to state, so that segments are worked on in different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_tabular.llm.common import discard, saved

#: What white space is: the space and the control characters 9 to 13.
BLANK = " \t\n\v\f\r"
#: Turns in a segment; a conversation of n turns has n / 4096 of them.
SEGMENT = 4096
DELETE, INSERT, RENAME, UNFINISHED = 2, 5, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a role that may follow a state, and the role that a new turn gets there.
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
ADDED = "uuau"
#: Cost at the end of a conversation: it may end at the start or after the assistant.
LAST = (0.0, inf, inf, 0.0)


def _with_inserts(costs: tuple[float, ...]) -> tuple[float, ...]:
    for _ in range(2):
        costs = tuple(min(c, INSERT + costs[FOLLOWS[q][ADDED[q]]]) for q, c in enumerate(costs))
    return costs


def _choices(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn in alphabetical order, each with its cost and the state after it."""
    yield "D", DELETE, state
    if code != "-":
        toll, role = UNFINISHED * code.isupper(), code.lower()
        if role in FOLLOWS[state]:
            yield "K", toll, FOLLOWS[state][role]
        yield "R" + ADDED[state], RENAME + toll, FOLLOWS[state][ADDED[state]]


def _before(code: str, after: tuple[float, ...]) -> tuple[float, ...]:
    return _with_inserts(tuple(min(cost + after[then] for _, cost, then in _choices(code, q)) for q in range(4)))


def cheapest_edits(codes: str, start: int = START, end: tuple[float, ...] = LAST) -> tuple[list[str], int]:
    """The edits of each turn, and the state after the last one.

    A turn's code is ``s``, ``u``, ``a`` or ``x`` (another role), in capitals if its text is cut off, or ``-``
    if it must go. Its edits are ``D`` (delete), ``K`` (keep), ``Ru`` and ``Ra`` (give it that role), with ``Iu``
    and ``Ia`` for turns put in before it; those after the last turn follow its own edit.
    """
    step = isqrt(len(codes)) + 1
    costs, kept = _with_inserts(end), {}
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % step == 0 or i + 1 == len(codes):
            kept[i // step] = costs
        costs = _before(codes[i], costs)
    state, edits = start, []
    for block in range(0, len(codes), step):
        part = codes[block:block + step]
        vectors = [kept[block // step]]
        for code in reversed(part):
            vectors.append(_before(code, vectors[-1]))
        for code in part:
            here, after, made = vectors.pop(), vectors[-1], ""
            while True:
                delete, *others = _choices(code, state)
                inserted = ("I" + ADDED[state], INSERT, FOLLOWS[state][ADDED[state]])
                edit, _, then = next(e for e in (delete, inserted, *others) if e[1] + (here if e is inserted else after)[e[2]] == here[state])
                made, state = made + edit, then
                if edit[0] != "I":
                    break
            edits.append(made)
    while edits and end[state] == inf:
        edits[-1] += "I" + ADDED[state]
        state = FOLLOWS[state][ADDED[state]]
    return edits, state


def least_costs(codes: str) -> list[float]:
    """The least cost of some turns from each state (rows) to each state (columns)."""
    columns = []
    for to in range(4):
        costs = _with_inserts(tuple(0.0 if q == to else inf for q in range(4)))
        for code in reversed(codes):
            costs = _before(code, costs)
        columns.append(costs)
    return [columns[to][q] for q in range(4) for to in range(4)]


def in_order(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns with ``at``, which numbers them by conversation and turn (nulls first), and their ``fault``.

    Faults are ``blank`` (no text but white space), ``duplicate`` (role and text seen earlier in the conversation)
    and ``truncated`` (the text doesn't end with ``.``, ``!`` or ``?``); the first that fits counts. Rows with the same turn
    number follow each other by role and a hash of the text. Other columns are left out.
    """
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    rows = rows.withColumns({"hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = ["conv", "turn", "role", "hash", "row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("hash", "row").withColumn("at", F.monotonically_increasing_id())
    ordered = saved(rows, "turns")
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANK))
    same = F.sha2(F.to_json(F.struct("conv", "role", "text")), 256)
    marked = ordered.withColumns({"end": F.substring(trimmed, -1, 1), "same": same})
    first = marked.where("end != ''").groupBy("same").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("end") == "", "blank").when(F.col("at") > F.col("first"), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    return marked.join(first, "same", "left").select(*ordered.columns, fault.alias("fault"))


def _segments(marked: DataFrame, size: int) -> DataFrame:
    role = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    turns = F.sort_array(F.collect_list(F.struct("at", code.alias("code"))))
    cut = marked.groupBy("conv", F.call_function("div", F.col("at"), F.lit(size)).alias("segment")).agg(turns.alias("turns"))
    return cut.select("conv", F.col("turns.at").alias("ats"), F.array_join("turns.code", "").alias("codes"), F.count(F.lit(1)).over(Window.partitionBy("conv")).alias("parts"))


def _segment_costs(codes: Column) -> Column:
    """The table of least costs of each segment."""
    @F.pandas_udf("array<double>")
    def compute(codes: pd.Series) -> pd.Series:
        return codes.map(least_costs)
    return compute(codes)


def _costs_after(tables: Column) -> Column:
    """The cost vector at the end of each segment of a conversation."""
    def backwards(of_one) -> list[tuple[float, ...]]:
        costs, found = LAST, []
        for table in reversed(of_one):
            found.append(costs)
            costs = tuple(min(table[4 * q + to] + costs[to] for to in range(4)) for q in range(4))
        return found[::-1]

    @F.pandas_udf("array<array<double>>")
    def compute(tables: pd.Series) -> pd.Series:
        return tables.map(backwards)
    return compute(tables)


def _edits_from_each_state(codes: Column, end: Column) -> Column:
    @F.pandas_udf("array<struct<edits: array<string>, state: int>>")
    def compute(codes: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("edits", "state"), cheapest_edits(c, q, tuple(e)))) for q in range(4)] for c, e in zip(codes, end)])
    return compute(codes, end)


def _edits_of_whole(codes: Column) -> Column:
    @F.pandas_udf("array<string>")
    def compute(codes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = lru_cache(1 << 12)(lambda c: cheapest_edits(c)[0])
        for batch in codes:
            yield batch.map(known)
    return compute(codes)


def _along(conv_rows: DataFrame, value: str) -> DataFrame:
    """One row per conversation with the ``value`` of its segments in order."""
    rows = conv_rows.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("ats", value))).alias("rows"))
    return rows.select(F.transform("rows", lambda r: r["ats"][0]).alias("firsts"), F.col(f"rows.{value}").alias(value))


def _edits_of_long(segments: DataFrame) -> DataFrame:
    """The edits of conversations with several segments: costs go backwards over the segments, states forward."""
    ends = _along(segments.withColumn("table", _segment_costs("codes")), "table").select("firsts", _costs_after("table").alias("ends"))
    ends = ends.select(F.explode(F.arrays_zip("firsts", "ends")).alias("e")).select(F.col("e.firsts").alias("first"), F.col("e.ends").alias("end"))
    walked = segments.withColumn("first", F.col("ats")[0]).join(ends, "first").withColumn("walks", _edits_from_each_state("codes", "end"))
    walked = saved(walked.select("conv", "first", "ats", "walks"), "walks")
    states = _along(walked.select("conv", "ats", F.col("walks.state").alias("next")), "next")
    passed = F.aggregate("next", F.array(F.lit(START)), lambda seen, then: F.concat(seen, F.array(then[F.element_at(seen, -1)])))
    states = states.select(F.explode(F.arrays_zip("firsts", F.slice(passed, 1, F.size("firsts")).alias("state"))).alias("s"))
    states = states.select(F.col("s.firsts").alias("first"), F.col("s.state").alias("state"))
    return walked.join(states, "first").select("ats", F.col("walks")[F.col("state")]["edits"].alias("edits"))


def plan_edits(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", segment: int = SEGMENT) -> DataFrame:
    """The turns as ``in_order`` returns them, each with its ``edits`` as ``cheapest_edits`` writes them.

    Null roles count as unknown ones, null texts as blank, and rows without a conversation as one conversation.
    Repeated rows are duplicates, so one of them stays. Columns other than the four named are left out.
    """
    marked = saved(in_order(turns, conv, turn, role, text), "marked-turns")
    segments = saved(_segments(marked, segment), "segments")
    edits = segments.where("parts = 1").select("ats", _edits_of_whole("codes").alias("edits"))
    long = segments.where("parts > 1")
    if not long.isEmpty():
        edits = edits.unionByName(_edits_of_long(long))
    edits = edits.select(F.explode(F.arrays_zip("ats", "edits")).alias("e")).select(F.col("e.ats").alias("at"), F.col("e.edits").alias("edits"))
    planned = saved(marked.join(edits, "at"), "edited-turns")
    discard(marked, segments)
    return planned


def repaired_turns(planned: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv``, ``turn`` (from 0, without gaps within ``at``), ``role`` and ``text``.

    Sort by ``conv``, ``at`` and ``part`` to read them in order.
    """
    edits = F.regexp_extract_all("edits", F.lit("D|K|[IR][ua]"), F.lit(0))
    rows = planned.select("conv", "at", "role", "text", F.posexplode(edits).alias("part", "edit")).where("edit != 'D'")
    named = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit").endswith("u"), "user").otherwise("assistant")
    return rows.select("conv", "at", "part", named.alias("role"), F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"))


class _Report:
    """Counts, edits and checksum of one conversation, of which only a turn at a time is held."""

    def __init__(self, conv) -> None:
        self.conv, self.faults, self.illegal, self.cost = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.turns, self.least, self.latest, self.initial = 0, None, None, None
        self.audit, self.repaired, self.begun = [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edits: str) -> None:
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.latest:
            self.turns, self.latest, self.least = self.turns + 1, turn, turn if self.least is None else self.least
        initial = (role or "")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        for i, edit in enumerate(edits):
            if edit in "ua":
                continue
            self.audit.append(edit)
            self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}[edit] + UNFINISHED * (fault == "truncated" and edit in "KR")
            if edit != "D":
                name = role or "" if edit == "K" else {"u": "user", "a": "assistant"}[edits[i + 1]]
                self.repaired.update(f"{chr(10) * self.begun}{name}:{'' if edit == 'I' else text or ''}".encode())
                self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.least is None else self.latest - self.least + 1 - self.turns
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()


def report_repairs(planned: DataFrame) -> DataFrame:
    """One row per conversation with what was wrong and what it took to repair it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours with roles that may not follow each other,
    ``audit`` holds the initials of all edits, and ``repaired_sha256`` is a checksum of the repaired turns as
    ``role:text`` lines. A checksum needs its text in order, so each conversation streams through one task.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([planned.schema["conv"], *(T.StructField(c, T.LongType()) for c in counts), T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv != current.conv:
                    done += [current.row()] if current else []
                    current = _Report(conv)
                current.add(*turn)
            yield pack(done, batch.schema.field(0).type)
        if current:
            yield pack([current.row()], batch.schema.field(0).type)

    def pack(rows: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
        kinds = [conv, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], schema.names)

    rows = planned.select("conv", "turn", "role", "text", "fault", "edits", "at").repartition("conv").sortWithinPartitions("conv", "at")
    return rows.drop("at").mapInArrow(report, schema)
