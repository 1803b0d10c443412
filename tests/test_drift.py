"""Change batches whose columns differ from the replica's."""

import pytest
from pyspark.sql import types as T

from rows import change_rows, replica_rows
from tidemark.operators.merge import SchemaDriftError, apply_changes

PAYLOAD = [("id", T.IntegerType()), ("a", T.StringType()), ("b", T.StringType())]


@pytest.fixture(scope="module")
def target(spark):
    return replica_rows(spark, PAYLOAD, [(1, "a1", "b1"), (2, "a2", "b2")])


def merged(df):
    return {r["id"]: (r["a"], r["b"]) for r in df.collect()}


def test_columns_in_another_order_match_by_name(spark, target):
    changes = change_rows(spark, PAYLOAD, [(1, "x", "y", 5, 1, 4)]).select(
        "b", "cdc_operation", "id", "sync_time", "a", "cdc_start_lsn", "cdc_seqval", "cdc_update_mask")
    assert merged(apply_changes(target, changes, ["id"]))[1] == ("x", "y")


def test_null_in_an_update_overwrites(spark, target):
    changes = change_rows(spark, PAYLOAD, [(1, "x", None, 5, 1, 4)])
    assert merged(apply_changes(target, changes, ["id"]))[1] == ("x", None)


def test_missing_column_kept_on_update_null_on_insert(spark, target):
    changes = change_rows(spark, PAYLOAD, [(1, "x", "-", 5, 1, 4), (3, "new", "-", 6, 1, 2), (2, "-", "-", 7, 1, 1)])
    out = apply_changes(target, changes.drop("b"), ["id"])
    assert merged(out) == {1: ("x", "b1"), 3: ("new", None)}
    assert out.columns == target.columns


def test_extra_column_fails_before_anything_runs(spark, target):
    changes = change_rows(spark, PAYLOAD + [("c", T.StringType())], [(1, "x", "y", "z", 5, 1, 4)])
    with pytest.raises(SchemaDriftError):
        apply_changes(target, changes, ["id"])
