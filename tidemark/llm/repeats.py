"""Finds every run of units (bytes or words) that occurs more than once in a corpus, without comparing all with all.

A *window* is ``length`` consecutive units of one text. Equal windows contain
the same rarest-by-hash ``gram`` (their *anchor*), so each window is looked up
only in the shard of its anchor:

1. Texts are dealt into slices of a few megabytes. Each slice reports its
   anchors once, and the shards answer which of them occur again anywhere.
2. Slices send the stretches of text around repeated anchors to the shards,
   each different stretch once per slice, however many copies the slice holds.
   An anchor with very many different surroundings (a common line) is replaced
   by the hash of the whole window, which only true copies share.
3. A shard indexes its stretches (``index``: a suffix array or an FM-index) and
   returns, for each window that occurs again, where it occurs first.
4. The slices apply these answers to their texts.

Rows that cross the network are arrays for a slice and a shard, and no step
gathers one anchor's occurrences row by row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.arrays import Sequence, mix, ranges, text_bytes, text_column

_POSITION_BITS = 28
#: Different surroundings in all slices together from which an anchor counts as common.
COMMON = 4096



def _schema(numbers: str, lists: str, *others: T.StructField) -> T.StructType:
    plain = [T.StructField(n, T.LongType()) for n in numbers.split()]
    return T.StructType([*plain, *(T.StructField(n, T.ArrayType(T.LongType())) for n in lists.split()), *others])


_ANCHORS = _schema("slice shard kind", "anchors contexts")
_STRETCHES = _schema("slice shard kind", "stretch id at several bytes", T.StructField("text", T.BinaryType()))
_ANSWERS = _schema("slice kind", "a b c d e")


@dataclass(frozen=True)
class Units:
    """What a window consists of.

    split: from bytes and row offsets to a code for each unit, the offset of
        each row's units, and start and end of each unit in the bytes.
    index: from bytes, codes and offsets of a shard's stretches and the window
        length to the start of every window, the start of the first equal one
        and the number of equal ones.
    """

    length: int
    gram: int
    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    index: Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Repeats:
    """Repeated windows of a slice: row, start in the row's units, number of consecutive windows, and where the first copy starts."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    first_id: np.ndarray
    first_start: np.ndarray


def _column(values: np.ndarray) -> pa.Array:
    values = np.ascontiguousarray(values).view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)


def _ids(table: pa.Table, name: str) -> np.ndarray:
    """Row ids; rows without one come after all others."""
    return table[name].cast(pa.int64()).fill_null(2**63 - 1).to_numpy()


def _in_order(table: pa.Table, name: str) -> pa.Table:
    return table.take(pa.array(np.argsort(_ids(table, name), kind="stable")))


def _stretches(text: Sequence, offsets: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window and number of windows of every stretch with one anchor in one place, and the anchor's hash."""
    least = text.least_grams(units.gram, units.length, _POSITION_BITS)
    beyond = offsets[1:] - units.length + 1
    edges = np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, offsets[:-1], beyond[beyond > offsets[:-1]], [len(least)]])
    edges = np.unique(edges[edges <= len(least)])
    start, count = edges[:-1], np.diff(edges)
    row = np.searchsorted(offsets, start, "right") - 1
    inside = start < beyond[np.minimum(row, len(beyond) - 1)]
    start, count = start[inside], count[inside]
    at = (least[start] & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    return start, count, text.hashes(at, at + units.gram)


def _report_anchors(units: Units, text: str, shards: int):
    def report(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table[text])
        codes, offsets, _, _ = units.split(data, offsets)
        sequence = Sequence(codes)
        start, count, anchor = _stretches(sequence, offsets, units)
        if not len(start):
            return _empty(_ANCHORS)
        pairs = np.stack([anchor, sequence.hashes(start, start + count + units.length - 1)], 1)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        fresh = np.ones(len(pairs), bool)
        fresh[1:] = (pairs[1:] != pairs[:-1]).any(1)
        values, first, copies = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        contexts = np.add.reduceat(fresh.astype(np.int64), first)
        # one context seen twice must count as a repeat too
        contexts = np.where((contexts == 1) & (copies > 1), 2, contexts)
        return _deal(key[0].as_py(), values, shards, 0, {"anchors": values, "contexts": contexts})

    return report


def _deal(slice_id: int, keys: np.ndarray, shards: int, kind: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row of arrays for each shard that the keys fall into."""
    shard = (mix(keys) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    found, first = np.unique(shard[order], return_index=True)
    offsets = pa.array(np.append(first, len(order)), pa.int32())
    lists = {name: pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(x[order]).view(np.int64))) for name, x in columns.items()}
    same = {"slice": np.full(len(found), slice_id), "shard": found, "kind": np.full(len(found), kind)}
    return pa.table({**{k: pa.array(v, pa.int64()) for k, v in same.items()}, **lists})


def _empty(schema: T.StructType) -> pa.Table:
    return to_arrow_schema(schema).empty_table()


def _rows(schema: T.StructType, rows: list[dict]) -> pa.Table:
    """A table from rows whose lists are arrays of one row already."""
    fields = to_arrow_schema(schema)
    columns = [pa.concat_arrays([r[f.name] if isinstance(r[f.name], pa.Array) else pa.array([r[f.name]], f.type) for r in rows]) for f in fields]
    return pa.table(columns, names=fields.names)


def _answer_anchors(table: pa.Table) -> pa.Table:
    """Tells each slice which of its anchors occur again, and which of those are common."""
    anchors, contexts = _flat(table, "anchors"), _flat(table, "contexts")
    _, which = np.unique(anchors, return_inverse=True)
    total = np.bincount(which, contexts)[which]
    sizes = table["anchors"].combine_chunks().value_lengths().to_numpy()
    rows, end = [], np.cumsum(sizes)
    for slice_id, low, high in zip(table["slice"].to_pylist(), end - sizes, end, strict=True):
        again = np.flatnonzero(total[low:high] > 1) + low
        if len(again):
            none = _column(np.zeros(0))
            rows.append({"slice": slice_id, "kind": 0, "a": _column(anchors[again]), "b": _column(total[again] > COMMON), "c": none, "d": none, "e": none})
    return _rows(_ANSWERS, rows) if rows else _empty(_ANSWERS)


def _contested(codes: np.ndarray, offsets: np.ndarray, answers: pa.Table, units: Units):
    """The stretches whose anchors occur again: first window, number of windows, key that picks the shard, hash of all units."""
    known = answers.filter(pa.compute.equal(answers["kind"], 0))
    again, common = _flat(known, "a").view(np.uint64), _flat(known, "b")
    if not len(again):
        return None
    sequence = Sequence(codes)
    start, count, key = _stretches(sequence, offsets, units)
    order = np.argsort(again)
    again, common = again[order], common[order].astype(bool)
    place = np.minimum(np.searchsorted(again, key), len(again) - 1)
    kept = again[place] == key
    start, count, key, common = start[kept], count[kept], key[kept], common[place[kept]]
    single = ranges(start[common], count[common])
    start, count = np.append(start[~common], single), np.append(count[~common], np.ones(len(single), np.int64))
    hashes = sequence.hashes(start, start + count + units.length - 1)
    return start, count, np.append(key[~common], hashes[len(hashes) - len(single) :]), hashes


def _send_stretches(units: Units, name: str, text: str, shards: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _empty(_STRETCHES)
        table = _in_order(table, name)
        data, rows = text_bytes(table[text])
        codes, offsets, low, high = units.split(data, rows)
        found = _contested(codes, offsets, answers, units)
        if found is None:
            return _empty(_STRETCHES)
        start, count, keys, hashes = found
        by_place = np.argsort(start, kind="stable")
        start, count, keys, hashes = start[by_place], count[by_place], keys[by_place], hashes[by_place]
        _, one, copies = np.unique(hashes, return_index=True, return_counts=True)
        first, count = start[one], count[one]
        row = np.searchsorted(offsets, first, "right") - 1
        from_byte, to_byte = low[first], high[first + count + units.length - 2]
        out = []
        shard = (mix(keys[one]) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        found, cuts = np.unique(shard[order], return_index=True)
        ids = _ids(table, name)
        for s, part in zip(found, np.split(order, cuts[1:]), strict=True):
            size = to_byte[part] - from_byte[part]
            taken = data[ranges(from_byte[part], size)]
            out.append({"slice": key[0].as_py(), "shard": int(s), "kind": 1, "stretch": _column(hashes[one][part]), "id": _column(ids[row[part]]), "at": _column(first[part] - offsets[row[part]]), "several": _column(copies[part] > 1), "bytes": _column(size), "text": text_column(taken, np.array([0, len(taken)]), pa.binary())})
        return _rows(_STRETCHES, out)

    return send


def _answer_stretches(units: Units):
    def answer(table: pa.Table) -> pa.Table:
        """Tells each slice which windows of its stretches occur again, and where first."""
        several, sizes = _flat(table, "several"), _flat(table, "bytes")
        ids, at, stretch = _flat(table, "id"), _flat(table, "at"), _flat(table, "stretch")
        owner = np.repeat(table["slice"].to_numpy(), table["id"].combine_chunks().value_lengths().to_numpy())
        data, _ = text_bytes(table["text"])
        # in the order of ids and places, an earlier position in the shard is an earlier copy; equal stretches go in once
        order = np.lexsort((at, ids))
        _, one, which, copies = np.unique(stretch[order], return_index=True, return_inverse=True, return_counts=True)
        rank = np.argsort(np.argsort(one))
        which, copies = rank[which], copies[np.argsort(rank)]
        asked, by_which = owner[order], np.argsort(which, kind="stable")
        order = order[np.sort(one)]
        again = np.bincount(which, several[np.lexsort((at, ids))]) + (copies > 1) > 0
        data = data[ranges((np.cumsum(sizes) - sizes)[order], sizes[order])]
        ids, at, stretch = ids[order], at[order], stretch[order]
        codes, offsets, _, _ = units.split(data, np.append(0, np.cumsum(sizes[order])))
        starts, first, equal = units.index(data, codes, offsets, units.length)
        row = np.searchsorted(offsets, starts, "right") - 1
        copied = np.zeros(len(codes) + 1, bool)
        copied[first[again[row]]] = True
        known = (equal > 1) | copied[first]
        starts, first, row = starts[known], first[known], row[known]
        if not len(starts):
            return _empty(_ANSWERS)
        # consecutive windows whose first copies are consecutive too make one entry
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(starts) != 1) | (np.diff(first) != 1) | (np.diff(row) != 0)
        origin = np.searchsorted(offsets, first, "right") - 1
        new[1:] |= np.diff(origin) != 0
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(starts)))
        row, origin, starts, first = row[begin], origin[begin], starts[begin], first[begin]
        columns = {"a": stretch[row], "b": starts - offsets[row], "c": count, "d": ids[origin], "e": at[origin] + first - offsets[origin]}
        # to every slice that sent the stretch
        sent = np.bincount(which)
        entry = np.repeat(np.arange(len(row)), sent[row])
        to = asked[by_which][ranges((np.cumsum(sent) - sent)[row], sent[row])]
        by_slice = np.argsort(to, kind="stable")
        found, cuts = np.unique(to[by_slice], return_index=True)
        by_slice = entry[by_slice]
        by_slice_parts = np.split(by_slice, cuts[1:])
        return _rows(_ANSWERS, [{"slice": int(s), "kind": 1, **{k: _column(v[part]) for k, v in columns.items()}} for s, part in zip(found, by_slice_parts, strict=True)])

    return answer


def _found(codes, offsets, answers: pa.Table, units: Units) -> Repeats:
    none = np.zeros(0, np.int64)
    contested = _contested(codes, offsets, answers, units) if answers.num_rows else None
    known = answers.filter(pa.compute.equal(answers["kind"], 1))
    if contested is None or not known.num_rows:
        return Repeats(none, none, none, none, none)
    begin, _, _, hashes = contested
    stretch, at, count, first_id, first_start = (_flat(known, c) for c in "abcde")
    order = np.argsort(hashes.view(np.int64), kind="stable")
    hashes, begin = hashes.view(np.int64)[order], begin[order]
    low, high = np.searchsorted(hashes, stretch, "left"), np.searchsorted(hashes, stretch, "right")
    entry = np.repeat(np.arange(len(stretch)), high - low)
    start = begin[ranges(low, high - low)] + at[entry]
    row = np.searchsorted(offsets, start, "right") - 1
    return Repeats(row, start - offsets[row], count[entry], first_id[entry], first_start[entry])


def map_repeats(documents: DataFrame, id_column: str, text_column: str, units: Units, finish: Callable[..., pa.Table], schema: T.StructType, slice_bytes: int = 3 << 20) -> DataFrame:
    """Applies ``finish`` to slices of the documents, with the repeated windows in each.

    finish(table, ids, data, offsets, codes' offsets, unit starts, unit ends, repeats)
    returns a table of ``schema``. The documents are shuffled once.
    """
    total = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    shards = int(total // slice_bytes) + 16
    names = {c.lower() for c in documents.columns}
    place = next(n for n in ("slice", *(f"slice_{i}" for i in range(len(names) + 1))) if n not in names)
    dealt = documents.withColumn(place, F.pmod(F.xxhash64(id_column, text_column), F.lit(shards)))

    def apply(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _empty(schema)
        table = _in_order(table.drop_columns([place]), id_column)
        data, rows = text_bytes(table[text_column])
        codes, offsets, low, high = units.split(data, rows)
        return finish(table, _ids(table, id_column), data, rows, offsets, low, high, _found(codes, offsets, answers, units))

    by_slice = dealt.groupBy(place)
    anchors = by_slice.applyInArrow(_report_anchors(units, text_column, shards), _ANCHORS)
    known = anchors.groupBy("shard").applyInArrow(_answer_anchors, _ANSWERS)
    stretches = by_slice.cogroup(known.groupBy("slice")).applyInArrow(_send_stretches(units, id_column, text_column, shards), _STRETCHES)
    answers = known.unionAll(stretches.groupBy("shard").applyInArrow(_answer_stretches(units), _ANSWERS))
    return by_slice.cogroup(answers.groupBy("slice")).applyInArrow(apply, schema)

