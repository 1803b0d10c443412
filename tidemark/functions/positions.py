"""Log positions (LSNs) as column expressions.

A position is the 10-byte log sequence number of a change's commit. Raw change
tables store it as binary; replicas and checkpoints store it as 20 lower-case
hex digits. Fixed-width lower-case hex sorts exactly like the unsigned bytes,
and Spark compares binary values as unsigned bytes, so either form can be
ordered and range-filtered with plain comparisons. An 80-bit value does not fit
a 64-bit integer, so positions are never converted to numbers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_BYTES = 10
POSITION_DIGITS = 2 * POSITION_BYTES

# The snapshot's position: it sorts below every logged change.
ZERO_POSITION = "0" * POSITION_DIGITS

_HEX_POSITION = re.compile(r"[0-9a-fA-F]{%d}" % POSITION_DIGITS)
HEX_POSITION_PATTERN = r"\A[0-9a-fA-F]{%d}\z" % POSITION_DIGITS


class PositionError(ValueError):
    """A value that should be a log position is not one."""


def normalize_position(text: str | None) -> str | None:
    """Return ``text`` as 20 lower-case hex digits, or None if it is no position.

    Upper case is accepted; a ``0x`` prefix, another length or other text is not.
    """
    if text is None or not _HEX_POSITION.fullmatch(text):
        return None
    return text.lower()


def require_position(text: str) -> str:
    """Validate a position given by a caller and return it in canonical form."""
    canonical = normalize_position(text)
    if canonical is None:
        raise PositionError(f"not a {POSITION_DIGITS}-digit hex log position: {text!r}")
    return canonical


def position_bytes(text: str) -> bytes:
    """The binary form of a hex position, for filters on raw change tables."""
    return bytes.fromhex(require_position(text))


def hex_text(col: Column | str) -> Column:
    """Lower-case hex of a binary column, two digits per byte; NULL stays NULL."""
    return F.lower(F.hex(F.col(col) if isinstance(col, str) else col))


def canonical_position(col: Column | str) -> Column:
    """A text column as a canonical position, or NULL when it is not one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(HEX_POSITION_PATTERN), F.lower(c))


def raw_position_literal(text: str) -> Column:
    """A binary literal for comparing with a raw position column."""
    return F.lit(bytearray(position_bytes(text)))


def zero_position_bytes() -> Column:
    return F.lit(bytearray(POSITION_BYTES))
