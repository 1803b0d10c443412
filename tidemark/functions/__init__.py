"""Column-level helpers: log positions and envelope names."""

from tidemark.functions.envelope import (
    CLEAN_ENVELOPE,
    END_LSN,
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE_AFTER,
    OP_UPDATE_BEFORE,
    OPERATION,
    SEQVAL,
    START_LSN,
    SYNC_DATE,
    SYNC_TIME,
    UPDATE_MASK,
    is_envelope,
    payload_columns,
)
from tidemark.functions.positions import (
    ZERO_POSITION,
    PositionError,
    canonical_position,
    hex_text,
    normalize_position,
    position_bytes,
    raw_position_literal,
    require_position,
)

__all__ = [
    "CLEAN_ENVELOPE",
    "END_LSN",
    "OPERATION",
    "OP_DELETE",
    "OP_INSERT",
    "OP_UPDATE_AFTER",
    "OP_UPDATE_BEFORE",
    "PositionError",
    "SEQVAL",
    "START_LSN",
    "SYNC_DATE",
    "SYNC_TIME",
    "UPDATE_MASK",
    "ZERO_POSITION",
    "canonical_position",
    "hex_text",
    "is_envelope",
    "normalize_position",
    "payload_columns",
    "position_bytes",
    "raw_position_literal",
    "require_position",
]
