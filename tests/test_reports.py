"""Reports without a SQL statement of their result, checked against exact or brute-force answers."""

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators.profiling import (
    estimate_changed_keys,
    reconcile_replica,
    snapshot_duplicate_keys,
    split_valid_changes,
    top_changed_keys,
)
from tidemark.queries import feed
from tidemark.queries.common import CHANGE_TABLES


def test_changed_key_estimates_are_within_two_percent(spark, tables_medium):
    estimates = {r["source_table"]: r["changed_keys"] for r in feed.changed_keys_estimate(spark, tables_medium).collect()}
    for name, keys in CHANGE_TABLES.items():
        changes = spark.read.parquet(f"{tables_medium}/{name.replace('.', '_')}_ct.parquet")
        exact = (
            changes.where(~F.col("ct_operation").eqNullSafe(3))
            .dropna(subset=list(keys)).select(*keys).distinct().count()
        )
        assert abs(estimates[name] - exact) <= 0.02 * exact, (name, estimates[name], exact)


def test_estimate_ignores_null_keys_and_before_images(spark):
    rows = [(1, 4, "a"), (1, 3, "b"), (None, 2, "c"), (2, 3, None), (3, 1, "d"), (3, 1, None)]
    df = spark.createDataFrame(rows, "k int, ct_operation int, j string")
    df = df.withColumn("ct_start_lsn", F.lit(b"\x00" * 10)).withColumn("ct_seqval", F.lit(b"\x00" * 10))
    got = estimate_changed_keys({"single": (df, ["k"]), "pair": (df, ["k", "j"])}).collect()
    assert {r["source_table"]: r["changed_keys"] for r in got} == {"single": 2.0, "pair": 2.0}


def test_reconcile_against_brute_force(spark):
    replica = spark.createDataFrame(
        [(1, "a", 1.0, "x"), (2, "b", None, "x"), (3, "c", 3.0, "x"), (5, None, 5.0, "x")],
        "id int, v string, w double, cdc_start_lsn string",
    )
    snapshot = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (4, "d", 4.0), (5, None, 5.0)],
                                     "id int, v string, w double")
    got = {r["id"]: (r["status"], list(r["columns"])) for r in reconcile_replica(replica, snapshot, ["id"]).collect()}
    rep = {r["id"]: (r["v"], r["w"]) for r in replica.collect()}
    snap = {r["id"]: (r["v"], r["w"]) for r in snapshot.collect()}
    expected = {}
    for k in rep.keys() | snap.keys():
        if k not in rep:
            expected[k] = ("missing", [])
        elif k not in snap:
            expected[k] = ("extra", [])
        elif rep[k] != snap[k]:
            expected[k] = ("different", [c for c, a, b in zip(("v", "w"), rep[k], snap[k]) if a != b])
    assert got == expected


def test_duplicate_snapshot_keys_compare_whole_rows(spark):
    # made-up rows: key 1 has an exact copy and a different row, key 2 repeats a NULL-bearing row
    rows = [(1, "a", None), (1, "a", None), (1, "b", None), (2, None, 5), (2, None, 5), (3, "z", 1)]
    df = spark.createDataFrame(rows, "k int, v string, n int")
    got = {r["k"]: (r["copies"], r["distinct_rows"]) for r in snapshot_duplicate_keys(df, "k").collect()}
    assert got == {1: (3, 2), 2: (2, 1)}


def test_top_changed_keys_counts_distinct_changes(spark):
    def lsn(n):
        return bytes([0] * 9 + [n])

    rows = [(7, lsn(1), 2), (7, lsn(1), 2), (7, lsn(2), 4), (7, lsn(2), 3), (5, lsn(3), 4), (5, lsn(4), 1), (9, lsn(5), 2)]
    df = spark.createDataFrame(rows, "pr_key bigint, ct_start_lsn binary, ct_operation int")
    df = df.withColumn("ct_seqval", F.col("ct_start_lsn"))
    got = [(r["rank"], r["pr_key"], r["changes"]) for r in top_changed_keys(df, "pr_key", 2).collect()]
    assert got == [(1, 5, 2), (2, 7, 2)]


def test_split_valid_changes_names_every_fault(spark):
    good, short = bytes(10), bytes(3)
    rows = [(1, good, good, 2), (None, good, good, 2), (2, short, None, 7), (3, None, good, None)]
    df = spark.createDataFrame(rows, "pr_key bigint, ct_start_lsn binary, ct_seqval binary, ct_operation int")
    valid, rejected = split_valid_changes(df, ["pr_key"])
    assert [r["pr_key"] for r in valid.collect()] == [1]
    faults = {r["pr_key"]: sorted(r["tidemark_faults"]) for r in rejected.collect()}
    assert faults == {
        None: ["null_key"],
        2: ["bad_operation", "bad_position", "bad_seqval"],
        3: ["bad_operation", "bad_position"],
    }


def test_key_columns_query_matches_brute_force(spark, tables_medium):
    got = {(r["connection_id"], r["target_table"]): (r["key_columns"], r["error"])
           for r in feed.manifest_key_columns(spark, tables_medium).collect()}
    manifest = spark.read.parquet(f"{tables_medium}/sync_manifest.parquet").collect()
    for entry in manifest:
        snapshot_name = entry["source_table"].split(".", 1)[1]
        try:
            columns = spark.read.parquet(f"{tables_medium}/{snapshot_name}.parquet").columns
        except Exception:
            columns = None
        keys, error = got[(entry["connection_id"], entry["target_table"])]
        if columns is None:
            assert keys is None and error
            continue
        matches = [[c for c in columns if c.lower() == k.lower()] for k in entry["primary_key"]]
        if all(len(m) == 1 for m in matches):
            assert keys == [m[0] for m in matches] and error is None
        else:
            assert keys is None and error


def test_initial_sync_time_is_the_run_time(spark, tables_small):
    stamped = feed.receipts_stamped(spark, tables_small)
    assert {r["sync_time"] for r in stamped.select("sync_time").distinct().collect()} == {datetime(2026, 6, 1)}
