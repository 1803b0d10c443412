"""Repairs the turn order of conversations at the least cost, and says how.

A sound conversation may begin with a system turn, and then user and assistant
take turns; the assistant has the last word. Turns can be kept, given the other
role, deleted or inserted. Which edits are cheapest is found by a depth-first
search over the rows: a stack holds the branches still open, a lower bound for
the remaining rows cuts those that can't beat the best repair so far, and a
table of the least cost at which each row and role state was reached cuts those
that arrive there at no less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SOLID = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
_PAIRS = frozenset(("su", "ua", "au"))

#: What came before: nothing, a system turn, a user's, an assistant's. From each, the states that a role leads to.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
#: The user or assistant turn that may follow each state, as a new role or a new turn.
_DUE = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
_COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
_TRUNCATED_COST = 3


class Turn(NamedTuple):
    """What a repair has to know of a turn: the first letter of its role, and its fault."""

    initial: str
    fault: str = ""


def turn_faults(turns: Sequence[tuple[str, str]]) -> list[Turn]:
    """The first fault of each turn (role and text): blank, duplicate of an earlier one, truncated or none."""
    seen, found = set(), []
    for role, text in turns:
        if not _SOLID.search(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if _LAST.search(text)[1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(Turn(role[:1], fault))
    return found


def _edits(turn: Turn | None, state: int) -> list[tuple[str, int, int]]:
    """Edits open at a turn (None: after the last), in the order of their letters, with cost and next state."""
    found = [] if turn is None else [(DELETE, _COST[DELETE], state)]
    found.append((INSERT, _COST[INSERT], _NEXT[state][_DUE[state]]))
    if turn is not None and turn.fault in ("", "truncated"):
        more = _TRUNCATED_COST * (turn.fault == "truncated")
        if turn.initial in _NEXT[state]:
            found.append((KEEP, _COST[KEEP] + more, _NEXT[state][turn.initial]))
        found.append((REROLE, _COST[REROLE] + more, _NEXT[state][_DUE[state]]))
    return found


def _with_insertions(least: list[float]) -> list[float]:
    for _ in range(2):  # a third insertion in a row comes back to a state that was left
        least = [min(least[state], _COST[INSERT] + least[_NEXT[state][_DUE[state]]]) for state in range(4)]
    return least


def _least_costs(turns: Sequence[Turn]) -> list[list[float]]:
    """For each turn and state, what repairing the turns from there on costs at least."""
    bounds = [_with_insertions([0, float("inf"), float("inf"), 0])]
    for turn in reversed(turns):
        after = bounds[-1]
        bounds.append(_with_insertions([min(cost + after[to] for edit, cost, to in _edits(turn, state) if edit != INSERT) for state in range(4)]))
    return bounds[::-1]


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """The cost of the cheapest repair and the letters of its edits; of equally cheap ones the first in ASCII order.

    Branches are taken in the order of their letters. So whatever reaches a turn
    and state later, at no less cost, has the greater letters too.
    """
    bounds = _least_costs(turns)
    best_cost, best = bounds[0][_START] + 1, ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, _START, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bounds[at][state] >= best_cost or reached.get((at, state), cost + 1) <= cost:
            continue
        reached[at, state] = cost
        del path[max(depth - 1, 0) :]
        path.append(edit)
        if at == len(turns) and state in (_START, _ASSISTANT):
            best_cost, best = cost, "".join(path)
            continue
        for edit, more, to in reversed(_edits(turns[at] if at < len(turns) else None, state)):
            stack.append((at + (edit != INSERT), to, cost + more, depth + 1, edit))
    return int(best_cost), best


def edited_turns(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The conversation after the edits. Inserted turns have no text."""
    state, rest, result = _START, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = _ROLES[_DUE[state]]
        state = _NEXT[state][role[0]]
        result.append((role, text))
    return result


_RESULT = "repair struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, edits: string, turns: array<struct<role: string, text: string>>>"


def _repair(said: Sequence[dict]) -> dict:
    turns = [(t["role"], t["text"]) for t in said]
    found = turn_faults(turns)
    numbers = {t["turn"] for t in said} - {None}
    faults = [t.fault for t in found]
    cost, edits = cheapest_edits(found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a.initial + b.initial not in _PAIRS for a, b in zip(found, found[1:])),
        "cost": cost,
        "edits": edits,
        "turns": [{"role": role, "text": text} for role, text in edited_turns(turns, edits)],
    }


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Finds the faults of every conversation and repairs it.

    conversations: ``conv_id``, ``turn`` (whole numbers), ``role``, ``text``,
        one row per turn; other columns are ignored. Turns follow one another by
        number, null first, those with equal numbers by role and text. A null
        role or text is an empty one. Rows without ``conv_id`` form one
        conversation.

    Blank turns and exact repeats of earlier ones must go. Keeping a turn costs
    nothing, a new role 3, deleting 4, an empty new turn 3, and a truncated turn
    that stays, 3 more.

    Returns ``conv_id`` and ``repair``: numbers missing between the first and the
    last turn (``gaps``), turns by fault, neighbours whose roles don't follow
    each other (``illegal``), the ``cost``, the ``edits`` (K, R, D, I) and the
    repaired ``turns``. A conversation comes back as one row, so it must fit in
    a task's memory.
    """
    said = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_RESULT).fields])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = to_arrow_schema(schema)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                repaired = pa.array([_repair(said) for said in part["turns"].to_pylist()], fields.field("repair").type)
                yield pa.record_batch([part["conv_id"], repaired], schema=fields)

    return turns.mapInArrow(repair, schema)


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The outcome of each repair in columns, with a digest of the repaired turns."""
    repair = F.col("repair")
    lines = F.array_join(F.transform(repair["turns"], lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = [repair[name].alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return repair_conversations(conversations).select("conv_id", *counts, repair["edits"].alias("audit"), F.sha2(lines.cast("binary"), 256).alias("repaired_sha256"))
