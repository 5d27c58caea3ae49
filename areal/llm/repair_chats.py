"""Conversations repaired at the least cost, as shortest paths found by an auction.

A repair walks through a conversation's turns and keeps, renames or deletes each, or inserts one
between. What it has written so far is in one of four states, so all repairs are paths through a
lattice of columns (places between turns) and states. Prices are bids for how much it still costs
to reach the end: a path grows along an arc whose cost equals the difference of prices; where
there is none, the price of its last node rises and the path shrinks by it. In the end the prices
are exact, so every arc that costs as much as the prices differ lies on a cheapest repair, and
the first such arc by letter gives the first repair in the order of letters.

Very long conversations are cut into stretches, which are solved side by side: first what each
costs between all states at its ends, then the prices and states at the cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areal.llm.storage import written

#: ASCII white space.
SPACE = " \t\n\x0b\x0c\r"
#: What may stand at the end of a whole turn.
SENTENCE_ENDS = (".", "!", "?")
#: First letters of neighbouring roles that are in order.
ORDERLY = ("su", "ua", "au")
RENAME, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: States of what a repair has written: nothing, a system turn, up to a user turn, up to an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that may follow: one of these roles can always be given or inserted.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLE_OF = ("", "system", "user", "assistant")
#: Where a turn of a role may be kept: role code and state before it, and the state after it.
KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
#: More than two states at one place can differ in price: any can do what another does after at most one deletion and two insertions.
FAR = 64
#: Turns that one task solves together.
STRETCH = 10_000

Prices = tuple[int, ...]


def _arcs(turn: str | None, state: int) -> list[tuple[str, int, bool, int]]:
    """What a repair can do in a state before a turn (None: at the end), by letter: letter, cost, whether it passes the turn, state after it.

    A turn is its role's first letter, with `x` if it has to go and `t` if it is cut short.
    """
    insert = ("I", INSERT, False, FOLLOWING[state])
    if turn is None:
        return [("", 0, True, state), insert] if state in (NOTHING, ASSISTANT) else [insert]
    arcs = [("D", DELETE, True, state), insert]
    if not turn.endswith("x"):
        more = CUT_SHORT * turn.endswith("t")
        if (turn[0], state) in KEPT:
            arcs.append(("K", more, True, KEPT[turn[0], state]))
        arcs.append(("R", RENAME + more, True, FOLLOWING[state]))
    return arcs


@lru_cache(maxsize=100_000)
def auction(turn: str | None, ahead: Prices) -> tuple[Prices, tuple[tuple[str, int], ...]]:
    """Exact prices of the four states before a turn, from those after it, and the first letter and state of a cheapest way on from each."""
    arcs = [_arcs(turn, state) for state in range(4)]
    prices = [min(ahead)] * 4
    value = lambda arc: arc[1] + (ahead if arc[2] else prices)[arc[3]]
    for origin in range(4):
        path = [origin]
        while True:
            best = min(arcs[path[-1]], key=value)
            if prices[path[-1]] < value(best):
                prices[path[-1]] = value(best)
                path = path[:-1] or path
            elif best[2]:
                break
            else:
                path.append(best[3])
    tight = [next(a for a in arcs[state] if value(a) == prices[state]) for state in range(4)]
    return tuple(prices), tuple((letter, state) for letter, _, _, state in tight)


def solve(turns: list[str], after: Prices | None) -> tuple[Prices, list[tuple[tuple[str, int], ...]]]:
    """Prices before the first turn and the ways on from every place; `after` has the prices behind the last turn, None at a conversation's end."""
    base, ahead, ways = 0, after or (0, 0, 0, 0), []
    for turn in [*([None] if after is None else []), *reversed(turns)]:
        low = min(ahead)
        ahead, way = auction(turn, tuple(p - low for p in ahead))
        base += low
        ways.append(way)
    return tuple(base + p for p in ahead), ways[::-1]


def follow(ways: list[tuple[tuple[str, int], ...]], state: int) -> tuple[list[tuple[int, str, int]], int]:
    """The edits (place, letter, state after it) from a state before the first turn, and the last state."""
    edits = []
    for place, way in enumerate(ways):
        letter = "I"
        while letter == "I":
            letter, state = way[state]
            if letter:
                edits.append((place, letter, state))
    return edits, state


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation and name the first fault of each.

    `turns` has conv_id, turn, role and text; they are taken in order of `turn` (nulls first),
    those of equal number by role and text. Null roles and texts are empty. Adds number (from 0),
    last, fault (blank, duplicate, truncated or null) and orderly (false if the roles of this turn
    and the one before can't follow each other).
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.left("role", F.lit(1))
    numbered = rows.select(
        "*",
        (F.row_number().over(in_order) - 1).cast("long").alias("number"),
        F.lead("role").over(in_order).isNull().alias("last"),
        F.coalesce(F.concat(F.lag(initial).over(in_order), initial).isin(*ORDERLY), F.lit(True)).alias("orderly"),
        F.md5("text").alias("same"),
    )
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "same").orderBy("number"))
    held = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = F.when(held == "", "blank").when(copies > 1, "duplicate").when(~F.right(held, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    return numbered.withColumn("fault", fault).drop("same")


def repair(checked: DataFrame) -> DataFrame:
    """The cheapest edits that leave an optional system turn and then pairs of user and assistant turns, or nothing.

    Takes the rows of `find_faults`. Blank and repeated turns have to go. Of equally cheap repairs
    the one whose letters come first counts. Returns a row for each edit: conv_id, number (of the
    turn that it concerns or stands before), step (order within it), edit (K keep, R rename,
    D delete, I insert), cost, role and text. Conversations of any length, empty tables and
    repeated rows are allowed; rows without a conv_id form one conversation.
    """
    kind = F.concat(
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(""),
    )
    stretch = F.floor(F.col("number") / STRETCH).cast("long")
    conv = F.coalesce("conv_id", F.lit(-(2**63)).cast("long"))
    rows = checked.select(conv.alias("conv"), stretch.alias("stretch"), "number", "last", kind.alias("kind"), "conv_id", "role", "text")
    long = written(rows.where(F.col("number") == STRETCH).select("conv"), "long-chats")
    if long.isEmpty():
        placed = rows.withColumns({"after": F.lit(None).cast("array<long>"), "entry": F.lit(NOTHING).cast("long")})
    else:
        placed = rows.join(_cuts(rows.join(long, "conv").select("conv", "stretch", "number", "last", "kind")), ["conv", "stretch"], "left")
        placed = placed.withColumn("entry", F.coalesce("entry", F.lit(NOTHING).cast("long")))
    columns = ["conv", "stretch", "number", "last", "kind", "after", "entry", "conv_id", "role", "text"]
    return _in_stretches(placed.select(*columns), _edits, f"conv_id {checked.schema['conv_id'].dataType.simpleString()}, number long, step long, edit string, cost long, role string, text string")


def _edits(rows: pa.Table) -> pa.RecordBatch:
    """Edits of one or more whole stretches."""
    kinds, numbers = rows.column("kind").to_pylist(), rows.column("number").to_numpy()
    taken, letters, costs, roles, steps, places = [], [], [], [], [], []
    for first, end in _bounds(rows):
        after = None if rows.column("last")[end - 1].as_py() else tuple(rows.column("after")[first].as_py())
        _, ways = solve(kinds[first:end], after)
        edits, _ = follow(ways, rows.column("entry")[first].as_py())
        before = -1
        for place, letter, state in edits:
            steps.append(steps[-1] + 1 if place == before else 0)
            before = place
            own = min(first + place, end - 1)
            taken.append(own)
            places.append(int(numbers[first]) + place)
            letters.append(letter)
            short = CUT_SHORT * kinds[own].endswith("t")
            costs.append({"K": short, "R": RENAME + short, "D": DELETE, "I": INSERT}[letter])
            roles.append(ROLE_OF[state] if letter in "RI" else None)
    index = pa.array(taken, pa.int64())
    given = pa.array(roles, pa.string())
    role = pc.coalesce(given, rows.column("role").combine_chunks().take(index).cast(pa.string()))
    text = pc.if_else(pa.array([x == "I" for x in letters], pa.bool_()), "", rows.column("text").combine_chunks().take(index).cast(pa.string()))
    columns = [rows.column("conv_id").combine_chunks().take(index), pa.array(places, pa.int64()), pa.array(steps, pa.int64()), pa.array(letters, pa.string()), pa.array(costs, pa.int64()), role, text]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", "number", "step", "edit", "cost", "role", "text"])


def _cuts(rows: DataFrame) -> DataFrame:
    """Prices behind every stretch of long conversations and the state in which the chosen repair enters it: conv, stretch, after, entry."""

    def costs(table: pa.Table) -> pa.RecordBatch:
        kinds, found = table.column("kind").to_pylist(), []
        for first, end in _bounds(table):
            last = table.column("last")[end - 1].as_py()
            ends = [None if last else tuple(0 if k == state else FAR for k in range(4)) for state in range(4)]
            found.append([p for after in ends for p in solve(kinds[first:end], after)[0]])
        return _per_stretch(table, found)

    def exits(table: pa.Table) -> pa.RecordBatch:
        kinds, found = table.column("kind").to_pylist(), []
        for first, end in _bounds(table):
            after = None if table.column("last")[end - 1].as_py() else tuple(table.column("after")[first].as_py())
            _, ways = solve(kinds[first:end], after)
            found.append([follow(ways, state)[1] for state in range(4)])
        return _per_stretch(table, found)

    def prices(table: pa.Table) -> pa.Table:
        table = table.sort_by([("stretch", "descending")])
        ahead, after = np.zeros(4, np.int64), []
        for found in table.column("found").to_pylist():
            after.append(ahead.tolist())
            ahead = (np.array(found).reshape(4, 4) + ahead[:, None]).min(axis=0)
        return pa.table([table.column("conv"), table.column("stretch"), pa.array(after, pa.list_(pa.int64()))], names=["conv", "stretch", "after"])

    def entries(table: pa.Table) -> pa.Table:
        table = table.sort_by("stretch")
        state, entered = NOTHING, []
        for found in table.column("found").to_pylist():
            entered.append(state)
            state = found[state]
        return pa.table([*table.select(["conv", "stretch", "after"]).columns, pa.array(entered, pa.int64())], names=["conv", "stretch", "after", "entry"])

    found = "conv long, stretch long, found array<long>"
    tables = written(_in_stretches(rows, costs, found), "stretch-costs")
    after = written(tables.groupBy("conv").applyInArrow(prices, "conv long, stretch long, after array<long>"), "stretch-prices")
    through = written(_in_stretches(rows.join(after, ["conv", "stretch"]), exits, found), "stretch-exits")
    return written(through.join(after, ["conv", "stretch"]).groupBy("conv").applyInArrow(entries, "conv long, stretch long, after array<long>, entry long"), "stretch-entries")


def _per_stretch(table: pa.Table, found: list[list[int]]) -> pa.RecordBatch:
    firsts = pa.array([first for first, _ in _bounds(table)], pa.int64())
    keys = [table.column(c).combine_chunks().take(firsts) for c in ("conv", "stretch")]
    return pa.RecordBatch.from_arrays([*keys, pa.array(found, pa.list_(pa.int64()))], names=["conv", "stretch", "found"])


def _bounds(rows: pa.Table) -> list[tuple[int, int]]:
    """First row and end of each stretch in a table sorted by conv and stretch."""
    conv, stretch = rows.column("conv").to_numpy(), rows.column("stretch").to_numpy()
    cuts = np.flatnonzero((conv[1:] != conv[:-1]) | (stretch[1:] != stretch[:-1])) + 1
    edges = [0, *cuts.tolist(), len(conv)]
    return list(zip(edges, edges[1:], strict=False))


def _in_stretches(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply `work` to tables of whole stretches, as they pass through the tasks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            begun = _bounds(table)[-1][0]
            if begun:
                yield work(table.slice(0, begun))
            rest = table.slice(begun)
        if rest is not None:
            yield work(rest)

    return rows.repartition("conv", "stretch").sortWithinPartitions("conv", "stretch", "number").mapInArrow(run, schema)


def repair_digests(edits: DataFrame) -> DataFrame:
    """For each conversation its edits' letters in order, their cost, and the SHA-256 of its repaired turns (`role:text`, one a line)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, letters, cost, lines, digest = None, [], 0, 0, hashlib.sha256()
        done = []
        for batch in batches:
            for conv_id, edit, price, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv_id,) != current:
                    if current:
                        done.append((*current, "".join(letters), cost, digest.hexdigest()))
                    current, letters, cost, lines, digest = (conv_id,), [], 0, 0, hashlib.sha256()
                letters.append(edit)
                cost += price
                if edit != "D":
                    digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                    lines += 1
            yield _digest_rows(done)
            done = []
        if current:
            yield _digest_rows([(*current, "".join(letters), cost, digest.hexdigest())])

    kept = edits.repartition("conv_id").sortWithinPartitions("conv_id", "number", "step").select("conv_id", "edit", "cost", "role", "text")
    return kept.mapInArrow(run, "conv_id long, audit string, cost long, sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["conv_id", "audit", "cost", "sha256"])
