"""Physical plans: filters reach the scan, newest-per-key reduces before its shuffle, no Python runs per row."""

import pytest

from tidemark.operators.changes import clean_changes
from tidemark.operators.merge import apply_changes, latest_per_key
from tidemark.queries import feed, merges
from tidemark.queries.common import RANGE_HI, RANGE_LO, SYNC_TIME
from tidemark.sources.scans import change_range_scan


def formatted(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def changes(spark, tables_small):
    return spark.read.parquet(f"{tables_small}/dbo_receipts_ct.parquet")


def test_range_filter_is_pushed_to_the_scan(changes):
    text = formatted(change_range_scan(changes, RANGE_LO, RANGE_HI))
    assert "PushedFilters: [IsNotNull(ct_start_lsn), GreaterThanOrEqual(ct_start_lsn" in text
    assert "LessThanOrEqual(ct_start_lsn" in text


def test_misplaced_positions_are_found_without_an_unfiltered_scan(changes):
    text = formatted(change_range_scan(changes, RANGE_LO, RANGE_HI, unplaced=True))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "LessThanOrEqual(ct_start_lsn" in pushed and "IsNull(ct_start_lsn)" in pushed and "GreaterThan(ct_start_lsn" in pushed


def test_latest_per_key_limits_rows_before_the_shuffle(changes):
    text = formatted(latest_per_key(clean_changes(changes, SYNC_TIME), ["pr_key"]))
    tree = text.split("\n\n\n")[0]
    # the tree lists nodes top-down: final limit, sort, exchange, then the partial limit below it
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("Exchange") < tree.rindex("WindowGroupLimit")
    assert "Partial" in text and "Final" in text


def test_watermark_reads_only_the_position_column(spark, tables_small):
    text = formatted(feed.change_table_low_watermarks(spark, tables_small))
    assert "ReadSchema: struct<ct_start_lsn:binary>" in text


def test_merge_has_no_python_and_anti_joins(spark, tables_small):
    df = merges.receipts_apply_range(spark, tables_small)
    text = formatted(df)
    assert "LeftAnti" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_merge_keeps_the_replica_unshuffled_when_the_batch_is_small(spark, tables_small):
    replica = spark.read.parquet(f"{tables_small}/receipts.parquet")
    changes = spark.read.parquet(f"{tables_small}/dbo_receipts_ct.parquet")
    from tidemark.plans.sync import initial_replica

    target = initial_replica(replica, ["pr_key"], SYNC_TIME)
    batch = clean_changes(change_range_scan(changes, RANGE_LO, RANGE_HI), SYNC_TIME)
    text = formatted(apply_changes(target, batch, ["pr_key"]))
    assert "BroadcastHashJoin LeftAnti BuildRight" in text or "BroadcastExchange" in text
