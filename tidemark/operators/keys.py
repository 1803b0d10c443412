"""Mapping configured key names to a table's columns.

Key names in a manifest may be written in any case; a replica uses the
source's own spelling. Resolution works on the schema alone, so a bad key is
reported before any data is read.
"""

from __future__ import annotations

from collections.abc import Sequence


class KeyResolutionError(ValueError):
    """A configured key names no column, or more than one."""


def resolve_key_columns(configured: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Return, in configured order, the column each key name stands for.

    An exact match wins; otherwise the name must equal exactly one column when
    case is ignored. Spaces are significant. An empty key is an error.
    """
    if isinstance(configured, str):
        configured = [configured]
    if not configured:
        raise KeyResolutionError("no key columns configured")
    resolved = []
    for name in configured:
        if name is None:
            raise KeyResolutionError("a key name is NULL")
        if name in columns:
            resolved.append(name)
            continue
        matches = [c for c in columns if c.lower() == name.lower()]
        if not matches:
            raise KeyResolutionError(f"key {name!r} matches no column of ({', '.join(columns)})")
        if len(matches) > 1:
            raise KeyResolutionError(f"key {name!r} matches several columns: {', '.join(matches)}")
        resolved.append(matches[0])
    if len(set(resolved)) != len(resolved):
        raise KeyResolutionError(f"key names repeat a column: {', '.join(resolved)}")
    return resolved
