"""End-to-end jobs: initial load, incremental and catch-up syncs, multi-table runs, run planning."""

from tidemark.plans.manifest import TableSpec, active_entries
from tidemark.plans.pending import pending_ranges
from tidemark.plans.replicate import ReplicationFailed, raise_if_failed, replicate_tables
from tidemark.plans.sync import (
    CheckpointAheadError,
    SyncContext,
    SyncResult,
    catch_up_sync,
    incremental_sync,
    initial_load,
    initial_replica,
    sync_table,
)

__all__ = [
    "CheckpointAheadError",
    "ReplicationFailed",
    "SyncContext",
    "SyncResult",
    "TableSpec",
    "active_entries",
    "catch_up_sync",
    "incremental_sync",
    "initial_load",
    "initial_replica",
    "pending_ranges",
    "raise_if_failed",
    "replicate_tables",
    "sync_table",
]
