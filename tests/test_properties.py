"""Merge laws checked against a plain-Python model on generated change batches."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from rows import change_rows, pos, replica_rows
from tidemark.operators.merge import apply_changes, apply_newer_changes

PAYLOAD = [("id", T.IntegerType()), ("v", T.StringType())]
TOMBSTONES = "id int, cdc_start_lsn string, cdc_seqval string"

batches = st.lists(
    st.tuples(st.integers(0, 5), st.text("abc", min_size=1, max_size=2), st.sampled_from([1, 2, 4])),
    min_size=1, max_size=14,
)
replicas = st.sets(st.integers(0, 5), max_size=4)


def numbered(changes):
    """Give every change a distinct position; a few share one transaction."""
    rows, lsn = [], 10
    for i, (key, value, op) in enumerate(changes):
        lsn += 0 if i % 3 == 2 else 1
        rows.append((key, value, lsn, i, op))
    return rows


def model(replica_keys, rows):
    state = {k: f"r{k}" for k in replica_keys}
    for key, value, _, _, op in sorted(rows, key=lambda r: (r[2], r[3])):
        if op == 1:
            state.pop(key, None)
        else:
            state[key] = value
    return state


def as_dict(df):
    out = {r["id"]: r["v"] for r in df.collect()}
    assert len(out) == df.count(), "keys are not unique"
    return out


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(replica_keys=replicas, changes=batches, cut=st.integers(0, 20), seed=st.integers(0, 1000))
def test_batch_laws(spark, replica_keys, changes, cut, seed):
    rows = numbered(changes)
    target = replica_rows(spark, PAYLOAD, [(k, f"r{k}") for k in sorted(replica_keys)])
    expected = model(replica_keys, rows)
    whole = apply_changes(target, change_rows(spark, PAYLOAD, rows), ["id"])
    assert as_dict(whole) == expected

    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    assert as_dict(apply_changes(target, change_rows(spark, PAYLOAD, shuffled), ["id"])) == expected

    boundary = 10 + cut
    first = [r for r in rows if r[2] <= boundary]
    second = [r for r in rows if r[2] >= boundary]
    step = target
    for part in (first, second):
        if part:
            step = apply_changes(step, change_rows(spark, PAYLOAD, part), ["id"])
    assert as_dict(step) == expected

    replayed = apply_changes(whole, change_rows(spark, PAYLOAD, rows), ["id"])
    assert as_dict(replayed) == expected


@SETTINGS
@given(replica_keys=replicas, changes=batches, seed=st.integers(0, 1000))
def test_stream_merge_ignores_arrival_order(spark, replica_keys, changes, seed):
    rows = numbered(changes)
    rng = random.Random(seed)
    arrival = rows + rng.sample(rows, k=min(2, len(rows)))
    rng.shuffle(arrival)
    cuts = sorted(rng.sample(range(1, len(arrival)), k=min(2, len(arrival) - 1))) if len(arrival) > 1 else []
    pieces = [arrival[i:j] for i, j in zip([0, *cuts], [*cuts, len(arrival)])]
    replica = replica_rows(spark, PAYLOAD, [(k, f"r{k}") for k in sorted(replica_keys)])
    tombstones = spark.createDataFrame([], TOMBSTONES)
    for piece in pieces:
        replica, tombstones = apply_newer_changes(replica, tombstones, change_rows(spark, PAYLOAD, piece), ["id"])
        # each committed version is read back from files in a stream; rebuilding the frames does the same here
        replica = spark.createDataFrame(replica.collect(), replica.schema)
        tombstones = spark.createDataFrame(tombstones.collect(), tombstones.schema)
    assert as_dict(replica) == model(replica_keys, rows)
    deleted = {r["id"]: r["cdc_start_lsn"] for r in tombstones.collect()}
    for key in deleted:
        assert key not in as_dict(replica)
        assert deleted[key] == pos(max(r[2] for r in rows if r[0] == key))
