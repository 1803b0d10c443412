"""DataFrame operators of change-data capture: clean-up, newest change per key, merges, reports."""

from tidemark.operators.changes import (
    clean_changes,
    conform_types,
    drop_before_images,
    drop_deletes,
    drop_replayed_rows,
    hex_encode_binary,
    rename_cdc_columns,
    snapshot_as_changes,
    stamp_sync_time,
)
from tidemark.operators.history import net_changes, net_changes_by_day, state_as_of_position, version_history
from tidemark.operators.keys import KeyResolutionError, resolve_key_columns
from tidemark.operators.merge import (
    SchemaDriftError,
    apply_changes,
    apply_newer_changes,
    current_state,
    latest_per_key,
    merge_delete,
    merge_insert,
    merge_update,
)

__all__ = [
    "KeyResolutionError",
    "SchemaDriftError",
    "apply_changes",
    "apply_newer_changes",
    "clean_changes",
    "conform_types",
    "current_state",
    "drop_before_images",
    "drop_deletes",
    "drop_replayed_rows",
    "hex_encode_binary",
    "latest_per_key",
    "merge_delete",
    "merge_insert",
    "merge_update",
    "net_changes",
    "net_changes_by_day",
    "rename_cdc_columns",
    "resolve_key_columns",
    "snapshot_as_changes",
    "stamp_sync_time",
    "state_as_of_position",
    "version_history",
]
