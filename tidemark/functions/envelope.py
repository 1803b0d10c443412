"""Names and codes of the change envelope.

A change row is a source row plus five envelope columns. In a raw change
table they carry the capture prefix (``ct_`` in exported tables, ``__$`` as the
database's change functions return them); cleaned rows use ``cdc_``.
"""

from __future__ import annotations

# Envelope column names without their prefix, in the order the source emits them.
ENVELOPE_FIELDS = ("start_lsn", "end_lsn", "seqval", "operation", "update_mask")

# Prefixes of raw envelope names: exported change tables, then the database's own.
RAW_PREFIXES = ("ct_", "__$")
CLEAN_PREFIX = "cdc_"

# Operation codes of the change log.
OP_DELETE = 1
OP_INSERT = 2
OP_UPDATE_BEFORE = 3
OP_UPDATE_AFTER = 4

START_LSN = CLEAN_PREFIX + "start_lsn"
END_LSN = CLEAN_PREFIX + "end_lsn"
SEQVAL = CLEAN_PREFIX + "seqval"
OPERATION = CLEAN_PREFIX + "operation"
UPDATE_MASK = CLEAN_PREFIX + "update_mask"
SYNC_TIME = "sync_time"
SYNC_DATE = "sync_date"

CLEAN_ENVELOPE = (START_LSN, SEQVAL, OPERATION, UPDATE_MASK)


def raw_name(field: str, prefix: str = "ct_") -> str:
    return prefix + field


def clean_name(field: str) -> str:
    return CLEAN_PREFIX + field


def envelope_field(name: str) -> str | None:
    """The envelope field a raw or clean column name stands for, else None."""
    for prefix in (*RAW_PREFIXES, CLEAN_PREFIX):
        if name.startswith(prefix) and name[len(prefix):] in ENVELOPE_FIELDS:
            return name[len(prefix):]
    return None


def is_envelope(name: str) -> bool:
    return envelope_field(name) is not None


def payload_columns(columns: list[str]) -> list[str]:
    """Source columns of a change or replica row: envelope and sync columns removed."""
    return [c for c in columns if not is_envelope(c) and c not in (SYNC_TIME, SYNC_DATE)]
