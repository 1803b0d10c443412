"""Version history, net changes per day and daily summaries on small tables with hand-written results."""

from datetime import date, datetime

import pytest
from pyspark.sql import types as T

from rows import change_rows, pos
from tidemark.operators.history import net_changes_by_day, sync_day_ends, version_history
from tidemark.sinks.daily import DailySummary
from tidemark.session import new_run_root

RAW = "id int, v string, ct_start_lsn binary, ct_seqval binary, ct_operation int, ct_update_mask binary"


def raw_changes(spark, rows):
    data = [(k, v, n.to_bytes(10), seq.to_bytes(10), op, b"\xff") for k, v, n, seq, op in rows]
    return spark.createDataFrame(data, RAW)


@pytest.mark.parametrize("bounds", [[], [pos(5)], [pos(n) for n in range(1, 9)]])
def test_versions_hold_until_the_next_change(spark, bounds):
    snapshot = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    changes = raw_changes(spark, [
        (1, "a", 3, 1, 3), (1, "c", 3, 1, 4), (1, "c", 3, 1, 4),  # an update, delivered twice
        (1, "d", 5, 1, 4), (1, "e", 5, 2, 4),  # two changes in one transaction
        (1, "e", 7, 1, 1), (1, "f", 9, 1, 2),  # deleted, then back
        (2, "b", 6, 1, 4),  # changes no value
        (3, None, 4, 1, 2), (3, None, 4, 2, 1),  # inserted and deleted at once
    ])
    got = {tuple(r) for r in version_history(snapshot, changes, ["id"], bounds).collect()}
    assert got == {
        (1, "a", pos(0), pos(3)), (1, "c", pos(3), pos(5)), (1, "e", pos(5), pos(7)), (1, "f", pos(9), None),
        (2, "b", pos(0), pos(6)), (2, "b", pos(6), None),
    }


def test_keys_count_once_per_day(spark):
    changes = change_rows(spark, [("id", T.IntegerType())], [
        (1, 1, 1, 2), (1, 2, 1, 4), (1, 4, 1, 1),  # inserted on the first day, deleted on the third
        (2, 2, 1, 4), (2, 2, 1, 4), (2, 3, 1, 4),  # only updated
        (3, 3, 1, 2), (3, 4, 1, 1),  # came and went on the third day
        (4, 9, 1, 2),  # after the last day's end
    ])
    days = [date(2024, 1, n) for n in (1, 2, 3)]
    # the second day's checkpoint went back, so that day covers nothing
    got = net_changes_by_day(changes, ["id"], dict(zip(days, [pos(2), pos(1), pos(5)])))
    assert sorted(tuple(r) for r in got.collect()) == [(days[0], 1, 1, 0), (days[1], 0, 0, 0), (days[2], 0, 1, 1)]


def test_unreadable_checkpoints_end_no_day(spark):
    rows = [("t", pos(3), datetime(2024, 1, 1, 5)), ("t", pos(10).upper(), datetime(2024, 1, 1, 9)), ("t", "0x12", datetime(2024, 1, 2)),
            ("t", None, datetime(2024, 1, 3)), ("u", pos(4), datetime(2024, 1, 4))]
    checkpoints = spark.createDataFrame(rows, "table_id string, last_lsn string, written_at timestamp_ntz")
    assert sync_day_ends(checkpoints, "t") == {date(2024, 1, 1): pos(10)}


def test_refresh_replaces_only_its_days(spark):
    schema = "day date, n long"
    days = [date(2024, 1, n) for n in (1, 2, 3)]
    summary = DailySummary(spark, new_run_root(spark, "summary"), T.StructType.fromDDL(schema), "day")

    def refresh(rows, touched):
        summary.refresh(spark.createDataFrame([(d,) for d in touched], "day date"), lambda _: spark.createDataFrame(rows, schema))

    refresh([(days[0], 1), (days[1], 2), (days[2], 3)], days)
    refresh([(days[1], 5)], [days[1], days[2], None])
    assert sorted(tuple(r) for r in summary.read().collect()) == [(days[0], 1), (days[1], 5)]
    with pytest.raises(ZeroDivisionError):
        summary.refresh(spark.createDataFrame([(days[0],)], "day date"), lambda _: 1 / 0)
    assert summary.read().count() == 2
