"""The sync manifest: which source tables are replicated where, and by which key.

Columns: ``connection_id, source_table, target_dataset, target_table,
primary_key array<string>, active boolean``. ``active`` NULL counts as active.
Exact duplicate entries count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.catalog import change_table_name, snapshot_name


@dataclass(frozen=True)
class TableSpec:
    """One replicated table."""

    connection_id: str
    source_table: str
    target_dataset: str
    target_table: str
    primary_key: tuple[str, ...]
    tie_break: tuple[str, ...] | None = field(default=None)

    @property
    def table_id(self) -> str:
        return f"{self.connection_id}.{self.target_dataset}.{self.target_table}"

    @property
    def snapshot_name(self) -> str:
        return snapshot_name(self.source_table)

    @property
    def change_table_name(self) -> str:
        return change_table_name(self.source_table)

    @classmethod
    def from_row(cls, row, tie_break: Sequence[str] | None = None) -> TableSpec:
        keys = row["primary_key"]
        if isinstance(keys, str):
            keys = [keys]
        return cls(
            connection_id=row["connection_id"],
            source_table=row["source_table"],
            target_dataset=row["target_dataset"],
            target_table=row["target_table"],
            primary_key=tuple(keys or ()),
            tie_break=tuple(tie_break) if tie_break is not None else None,
        )


def active_entries(manifest: DataFrame) -> DataFrame:
    """Entries to run: ``active`` true or NULL, exact copies once."""
    return manifest.where(F.coalesce(F.col("active"), F.lit(True))).distinct()


def table_id_column() -> F.Column:
    return F.concat_ws(".", "connection_id", "target_dataset", "target_table")
