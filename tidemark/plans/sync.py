"""Single-table jobs: initial load, incremental sync and catch-up in ranges.

Order of effects, which makes every job safe to rerun:

1. the high watermark is fixed first (collected eagerly), so changes made
   while the job reads are replayed by the next run;
2. the replica is written to a new directory and committed to the replica
   log;
3. only then is the watermark appended as the new checkpoint.

A merge rewrites only the replica's files that hold a key of the batch; the
other files are carried over into the new version unchanged.

A failure between 2 and 3 leaves the old checkpoint, so the rerun applies the
same range again; every change is a full row image, so re-applying it alters
no payload (delivery is at least once). Only small values reach the driver:
positions, row counts and commit records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import OPERATION, SEQVAL, START_LSN, SYNC_DATE
from tidemark.functions.positions import ZERO_POSITION, require_position
from tidemark.operators.changes import clean_changes, drop_end_lsn, snapshot_as_changes
from tidemark.operators.keys import resolve_key_columns
from tidemark.operators.merge import (
    SchemaDriftError,
    current_state,
    deleted_positions,
    latest_per_key,
    merge_latest,
    newer_changes,
)
from tidemark.operators.profiling import FAULTS, flag_faults
from tidemark.plans.manifest import TableSpec
from tidemark.sinks.quarantine import QuarantineTable
from tidemark.sinks.replica import ReplicaStore, ReplicaVersion
from tidemark.sinks.staging import StagingTable
from tidemark.sources.catalog import TableNotFoundError
from tidemark.state.checkpoints import CheckpointLog
from tidemark.state.watermarks import WatermarkLog


class CheckpointAheadError(RuntimeError):
    """A checkpoint names a position past the end of the change log."""


class CheckpointBehindRetentionError(RuntimeError):
    """A checkpoint is older than the oldest change the source still keeps, so changes were lost."""


@dataclass
class SyncContext:
    """Where a job reads from and writes to."""

    spark: SparkSession
    catalog: object
    replicas: ReplicaStore
    checkpoints: CheckpointLog
    staging_root: str
    watermarks: WatermarkLog | None = None

    def __post_init__(self):
        self.watermarks = self.watermarks or WatermarkLog(self.spark, f"{self.replicas.root}/_watermarks")

    @classmethod
    def under(cls, spark: SparkSession, catalog, root: str, checkpoints: CheckpointLog | None = None) -> SyncContext:
        """Replicas, staging and checkpoints all below one root directory."""
        root = root.rstrip("/")
        return cls(
            spark=spark,
            catalog=catalog,
            replicas=ReplicaStore(spark, root),
            checkpoints=checkpoints or CheckpointLog(spark, f"{root}/_checkpoints"),
            staging_root=root,
        )


@dataclass
class SyncResult:
    table_id: str
    mode: str
    status: str = "ok"
    rows: int | None = None
    staged_rows: int | None = None
    from_lsn: str | None = None
    to_lsn: str | None = None
    error: str | None = None
    replica: ReplicaVersion | None = None
    quarantined_rows: int = 0
    quarantine_path: str | None = None


def orderable_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Columns of atomic type, usable as deterministic tie-breaks."""
    return [
        f.name for f in df.schema.fields
        if f.name not in exclude and not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))
    ]


def initial_replica(
    snapshot: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """The replica rows of a first load, before they are written.

    The snapshot becomes inserts at position zero, is cleaned like a change
    range and collapsed to one row per key. Repeated keys in a source that does
    not enforce its key are resolved by ``tie_break`` (descending), then by
    every other atomic column (descending, NULLs last), so the choice never
    depends on file order.
    """
    tie = list(tie_break or ())
    tie += [c for c in orderable_columns(snapshot, keys) if c not in tie]
    cleaned = clean_changes(snapshot_as_changes(snapshot), run_time)
    return current_state(cleaned, keys, tie_break=tie)


def initial_load(
    ctx: SyncContext,
    spec: TableSpec,
    run_time: datetime,
    watermark: str | None = None,
    replay_log: bool = False,
) -> SyncResult:
    """First load of a table: snapshot to replica, then checkpoint.

    ``watermark`` is the position to checkpoint; by default the newest position
    of the table's change table (position zero if it has none), read before the
    snapshot. With ``replay_log`` the checkpoint is position zero instead (the
    oldest retained position for a source that discards old changes), so the
    next incremental run replays the whole retained log over the snapshot: use
    it when the snapshot is not known to match a log position.
    """
    ctx.catalog.refresh(spec.source_table)
    oldest = None
    if watermark is None or replay_log:
        try:
            oldest, newest = ctx.catalog.bounds(spec.source_table)
        except TableNotFoundError:
            newest = None
        watermark = watermark or newest or ZERO_POSITION
    checkpoint = require_position(watermark)
    if replay_log:
        checkpoint = (oldest if ctx.catalog.retention_bounded else None) or ZERO_POSITION
    # rows committed from here on are in the snapshot, after the checkpoint, or both
    snapshot = ctx.catalog.snapshot(spec.source_table)
    keys = resolve_key_columns(spec.primary_key, snapshot.columns)
    rows = initial_replica(snapshot, keys, run_time, spec.tie_break)
    version = ctx.replicas.write(spec.table_id, rows, written_at=run_time, last_lsn=checkpoint, cluster_by=keys)
    ctx.checkpoints.commit(spec.table_id, checkpoint, run_time, data_path=version.data_path, replica_version=version.version)
    return SyncResult(spec.table_id, "snapshot", rows=version.rows, to_lsn=checkpoint, replica=version)


def load_from_log(ctx: SyncContext, spec: TableSpec, run_time: datetime) -> SyncResult:
    """First load of a table that has no snapshot: an empty replica to which its whole log is applied."""
    ctx.catalog.refresh(spec.source_table)
    columns = ctx.catalog.changes(spec.source_table).limit(0)
    keys = resolve_key_columns(spec.primary_key, columns.columns)
    empty = clean_changes(drop_end_lsn(columns), run_time)
    version = ctx.replicas.write(spec.table_id, empty, written_at=run_time, last_lsn=ZERO_POSITION, cluster_by=keys)
    ctx.checkpoints.commit(spec.table_id, ZERO_POSITION, run_time, data_path=version.data_path, replica_version=version.version)
    return incremental_sync(ctx, spec, run_time)


def log_end(ctx: SyncContext, spec: TableSpec, last: str | None) -> tuple[str | None, str]:
    """The oldest retained position, if it is needed, and the position up to which the table's log is known.

    Only positions from the checkpoint on are read, if there is one. A table
    that has been quiet since its connection was further on is known up to its
    checkpoint.
    """
    if last is not None and not ctx.catalog.retention_bounded:
        newest = ctx.catalog.newest(spec.source_table, last)
        if newest is not None:
            return None, newest
    low, newest = ctx.catalog.bounds(spec.source_table)
    newest = newest or ZERO_POSITION
    if last is not None and newest < last <= (ctx.watermarks.current(spec.connection_id) or ZERO_POSITION):
        newest = last
    return low, newest


def incremental_sync(
    ctx: SyncContext,
    spec: TableSpec,
    run_time: datetime,
    watermark: str | None = None,
    validate: bool = True,
    more_follows: bool = False,
) -> SyncResult:
    """Apply the change range from the checkpoint up to the high watermark.

    Without a replica this is an initial load. The range is
    ``[checkpoint, watermark]``, both inclusive; with no readable checkpoint it
    starts at the oldest position of the change table. A valid checkpoint equal
    to the watermark means nothing to do, and one above it fails the table. An
    empty range only advances the checkpoint.

    With ``validate`` every row's envelope and key are checked as it is staged
    (a position or sequence value that is not 10 bytes, an operation outside 1
    to 4, a NULL key part). Failing rows are set aside in a quarantine table
    with the names of their faults, each once however many runs meet it, and
    only valid rows are merged. ``more_follows`` says that the log is known to
    go on after the watermark; misplaced positions are left to the last range.

    Once a stream has written to a replica, changes are compared with the
    positions that it holds, since it may be ahead of the checkpoint.
    """
    current = ctx.replicas.current(spec.table_id)
    if current is None:
        return initial_load(ctx, spec, run_time, watermark=watermark)
    ctx.catalog.refresh(spec.source_table)
    keys = resolve_key_columns(spec.primary_key, current.schema.fieldNames())
    checkpoint = ctx.checkpoints.current(spec.table_id)
    last = checkpoint.last_lsn if checkpoint else None
    low = None
    if watermark is None:
        low, watermark = log_end(ctx, spec, last)
    hi = require_position(watermark)
    if last is not None and last == hi:
        return SyncResult(spec.table_id, "none", rows=current.rows, from_lsn=last, to_lsn=hi, replica=current)
    if last is not None and last > hi:
        raise CheckpointAheadError(f"{spec.table_id}: checkpoint {last} is past the log's end {hi}")
    if last is not None and ctx.catalog.retention_bounded:
        oldest = low if low is not None else ctx.catalog.bounds(spec.source_table)[0]
        if oldest is not None and last < oldest:
            raise CheckpointBehindRetentionError(
                f"{spec.table_id}: checkpoint {last} is older than the oldest retained change {oldest}")
    if last is None:
        if low is None:
            low = ctx.catalog.bounds(spec.source_table)[0]
        lo = low or hi
    else:
        lo = last
    if validate and not more_follows and not ctx.catalog.retention_bounded:  # a database has no malformed positions
        ranged = ctx.catalog.change_range(spec.source_table, lo, hi, unplaced=True)
    else:
        ranged = ctx.catalog.change_range(spec.source_table, lo, hi)
    replica_columns = [c for c in current.schema.fieldNames() if c != SYNC_DATE]
    extra = [c for c in clean_changes(ranged, run_time).columns if c not in replica_columns]
    if extra:
        raise SchemaDriftError(f"{spec.table_id}: change rows have columns the replica lacks: {', '.join(extra)}")
    batch, result = stage_batch(ctx, spec, clean_changes(flag_faults(ranged, keys) if validate else ranged, run_time))
    result.from_lsn, result.to_lsn, version = lo, hi, current
    if batch is not None:
        compared = current.stream_id is not None
        version = merge_batch(ctx, spec, current, batch, run_time, hi, compared) or current
    result.rows, result.replica = version.rows, version
    ctx.checkpoints.commit(spec.table_id, hi, run_time, data_path=version.data_path, replica_version=version.version)
    return result


def stage_batch(ctx: SyncContext, spec: TableSpec, cleaned: DataFrame) -> tuple[DataFrame | None, SyncResult]:
    """Write a batch's rows and read the sound ones back (None if there are none); faulty ones are set aside."""
    staging = StagingTable(ctx.spark, ctx.staging_root, spec.table_id)
    staged = staging.stage(cleaned, first=True)
    batch, result = staging.read(), SyncResult(spec.table_id, "changes", staged_rows=staged)
    faulty = staging.observed.get("faulty", 0)
    if faulty:
        aside = QuarantineTable(ctx.spark, ctx.staging_root, spec.table_id)
        result.quarantined_rows, result.quarantine_path = aside.add(batch.where(F.size(FAULTS) > 0))
    if FAULTS in batch.columns:
        batch = batch.where(F.size(FAULTS) == 0).drop(FAULTS)
    return (batch if staged > faulty else None), result


def merge_batch(ctx: SyncContext, spec: TableSpec, current: ReplicaVersion, batch: DataFrame, run_time: datetime, last_lsn: str | None,
                compared: bool, stream: tuple[str | None, int | None] | None = None) -> ReplicaVersion | None:
    """Merge a staged batch into the replica's files that it touches, as the next version.

    With ``compared`` only changes newer than what the replica holds of their
    key count; None if there are none. ``stream`` is the id of a stream and of
    its micro-batch; other writers carry over the replica's own.
    """
    keys = resolve_key_columns(spec.primary_key, current.schema.fieldNames())
    touched = ctx.replicas.touched_parts(current, keys, batch)
    target = ctx.replicas.read_parts(current, touched)
    if compared:
        types = {f.name: f.dataType for f in current.schema.fields}
        text = [T.StructField(c, T.StringType()) for c in (START_LSN, SEQVAL)]
        tombstones = ctx.replicas.read_tombstones(current, T.StructType([T.StructField(k, types[k]) for k in keys] + text))
        newest = newer_changes(target, tombstones, batch, keys)
    else:
        newest = latest_per_key(batch, keys, spec.tie_break or ()).where(F.col(OPERATION).isNotNull())
    # written once; the merge and the tombstones both read them
    staging = StagingTable(ctx.spark, ctx.staging_root, spec.table_id + ".newest")
    if staging.stage(newest, first=True) == 0 and compared:
        return None
    latest = staging.read()
    stream_id, batch_id = stream or (current.stream_id, current.stream_batch_id)
    return ctx.replicas.write(
        spec.table_id, merge_latest(target, latest, keys), written_at=run_time, last_lsn=last_lsn, cluster_by=keys,
        keep=[part for part in current.parts if part not in touched], deleted=deleted_positions(latest, keys),
        stream_id=stream_id, stream_batch_id=batch_id,
    )


def split_positions(ranged: DataFrame, lo: str, hi: str, ranges: int) -> list[str]:
    """Upper bounds of ``ranges`` consecutive ranges covering ``[lo, hi]``, given the raw changes of that range.

    Bounds are approximate quantiles of the positions in the range, computed
    with one distributed ``percentile_approx`` over the first seven bytes of
    each position (an 80-bit value does not fit a 64-bit integer). The last
    bound is ``hi``; bounds strictly increase.
    """
    if ranges <= 1:
        return [hi]
    lsn = [c for c in ranged.columns if c.endswith("start_lsn")][0]
    prefix = F.conv(F.hex(F.substring(F.col(lsn), 1, 7)), 16, 10).cast("long")
    fractions = [i / ranges for i in range(1, ranges)]
    row = ranged.agg(F.percentile_approx(prefix, fractions, 10_000).alias("q")).first()
    bounds = []
    for value in (row["q"] or []) if row else []:
        if value is None:
            continue
        bound = format(int(value), "014x") + "000000"
        if lo < bound < hi and (not bounds or bound > bounds[-1]):
            bounds.append(bound)
    return bounds + [hi]


def catch_up_sync(
    ctx: SyncContext,
    spec: TableSpec,
    run_time: datetime,
    ranges: int = 4,
    bounds: Sequence[str] | None = None,
) -> list[SyncResult]:
    """Bring a replica up to date as consecutive ranges, each merged and
    checkpointed before the next.

    The ranges share their boundary positions, so boundary transactions are
    applied twice, which changes nothing. After a stop, calling this again
    resumes from the last checkpoint. ``bounds`` fixes the upper bounds;
    otherwise ``ranges`` bounds are chosen from the data.
    """
    if ctx.replicas.current(spec.table_id) is None:
        raise LookupError(f"{spec.table_id} has no replica to catch up")
    ctx.catalog.refresh(spec.source_table)
    low, high = ctx.catalog.bounds(spec.source_table)
    if high is None:
        return [incremental_sync(ctx, spec, run_time, watermark=ZERO_POSITION)]
    checkpoint = ctx.checkpoints.current(spec.table_id)
    start = checkpoint.last_lsn if checkpoint and checkpoint.last_lsn else low
    if start > high:
        raise CheckpointAheadError(f"{spec.table_id}: checkpoint {start} is past the log's end {high}")
    if bounds is None:
        if start < high:
            ranged = ctx.catalog.change_range(spec.source_table, start, high)
            bounds = split_positions(ranged, start, high, ranges)
        else:
            bounds = [high]
    results = []
    bounds = sorted(require_position(b) for b in bounds)
    for bound in bounds:
        current = ctx.checkpoints.current(spec.table_id)
        if current is not None and current.last_lsn is not None and current.last_lsn > bound:
            continue
        results.append(incremental_sync(ctx, spec, run_time, watermark=bound, more_follows=bound < bounds[-1]))
    return results


def sync_table(ctx: SyncContext, spec: TableSpec, run_time: datetime, watermark: str | None = None) -> SyncResult:
    """Initial load when the table has no replica, else an incremental sync."""
    return incremental_sync(ctx, spec, run_time, watermark=watermark)

