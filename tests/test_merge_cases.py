"""Merge edge cases of one replica and one change batch, key ``id``."""

from pyspark.sql import types as T

from rows import change_rows, payload_of, replica_rows
from tidemark.operators.merge import (
    apply_changes,
    current_state,
    latest_per_key,
    merge_delete,
    merge_insert,
    merge_update,
)

PAYLOAD = [("id", T.IntegerType()), ("v", T.StringType())]

REPLICA = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (9, "i", 50), (10, "j"), (None, "n")]

CHANGES = [
    (2, "b1", 10, 1, 4), (2, "b2", 10, 2, 4),
    (3, "c", 11, 1, 1),
    (4, "d", 12, 1, 1), (4, "d1", 13, 1, 2),
    (5, "e1", 15, 9, 4), (5, "e2", 16, 1, 2),
    (6, "f", 17, 1, 4),
    (7, "g", 18, 1, 2), (7, "g", 19, 1, 1),
    (8, "h", 20, 1, 1),
    (9, "i0", 21, 1, 4),
    (10, "j1", 22, 1, 4), (10, "j2", 23, 1, None),
    (None, "n1", 24, 1, 4),
]

EXPECTED = sorted(
    [(1, "a"), (2, "b2"), (4, "d1"), (5, "e2"), (6, "f"), (9, "i0"), (10, "j"), (None, "n"), (None, "n1")],
    key=repr,
)


def frames(spark):
    return replica_rows(spark, PAYLOAD, REPLICA), change_rows(spark, PAYLOAD, CHANGES)


def test_apply_changes_edge_cases(spark):
    target, changes = frames(spark)
    assert payload_of(apply_changes(target, changes, ["id"]), ["id", "v"]) == EXPECTED


def test_clauses_together_equal_the_merge(spark):
    target, changes = frames(spark)
    stepwise = merge_insert(merge_update(merge_delete(target, changes, ["id"]), changes, ["id"]), changes, ["id"])
    # A NULL operation wins for key 10 and matches no clause; the separate clauses drop it the same way.
    assert payload_of(stepwise, ["id", "v"]) == EXPECTED


def test_merge_update_keeps_row_count(spark):
    target, changes = frames(spark)
    updated = merge_update(target, changes, ["id"])
    assert updated.count() == target.count()
    values = dict(payload_of(updated.where("id is not null"), ["id", "v"]))
    assert values[2] == "b2" and values[9] == "i0"
    # a winning delete and a winning NULL operation update nothing
    assert values[3] == "c" and values[10] == "j"


def test_merge_insert_adds_only_unknown_keys(spark):
    target, changes = frames(spark)
    inserted = payload_of(merge_insert(target, changes, ["id"]), ["id", "v"])
    assert (6, "f") in inserted and (7, "g") not in inserted and (8, "h") not in inserted
    assert (None, "n1") in inserted


def test_merge_delete_only_removes(spark):
    target, changes = frames(spark)
    kept = payload_of(merge_delete(target, changes, ["id"]), ["id", "v"])
    assert (3, "c") not in kept and (4, "d") in kept and len(kept) == len(REPLICA) - 1


def test_latest_per_key_keeps_deletes_and_groups_null_keys(spark):
    _, changes = frames(spark)
    latest = {r["id"]: (r["v"], r["cdc_operation"]) for r in latest_per_key(changes, ["id"]).collect()}
    assert latest[7] == ("g", 1) and latest[2] == ("b2", 4) and latest[5] == ("e2", 2)
    assert latest[None] == ("n1", 4)
    assert len(latest) == 10


def test_current_state_drops_winning_deletes_after_choosing(spark):
    _, changes = frames(spark)
    live = payload_of(current_state(changes, ["id"]), ["id", "v"])
    assert (7, "g") not in live and (4, "d1") in live
    assert all(k != 10 for k, _ in live)


def test_composite_key(spark):
    payload = [("a", T.StringType()), ("b", T.IntegerType()), ("v", T.StringType())]
    target = replica_rows(spark, payload, [("x", 1, "old"), ("x", 2, "keep"), ("X", 1, "case")])
    changes = change_rows(spark, payload, [("x", 1, "new", 5, 1, 4), ("x", 3, "add", 6, 1, 2), ("X", 1, "gone", 7, 1, 1)])
    merged = payload_of(apply_changes(target, changes, ["a", "b"]), ["a", "b", "v"])
    assert merged == sorted([("x", 1, "new"), ("x", 2, "keep"), ("x", 3, "add")], key=repr)
