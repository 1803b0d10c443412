"""Incremental state: the checkpoint history of replicated tables."""

from tidemark.state.checkpoints import (
    CHECKPOINT_SCHEMA,
    Checkpoint,
    CheckpointLog,
    read_checkpoints,
)

__all__ = ["CHECKPOINT_SCHEMA", "Checkpoint", "CheckpointLog", "read_checkpoints"]
