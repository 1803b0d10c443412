"""Sources: file and JDBC catalogs, snapshot and change-range scans, log bounds."""

from tidemark.sources.catalog import (
    FileCatalog,
    JdbcCatalog,
    TableNotFoundError,
    change_table_name,
    snapshot_name,
)
from tidemark.sources.scans import (
    change_range_scan,
    high_watermark,
    high_watermarks,
    low_watermark,
    snapshot_scan,
    table_bounds,
)

__all__ = [
    "FileCatalog",
    "JdbcCatalog",
    "TableNotFoundError",
    "change_range_scan",
    "change_table_name",
    "high_watermark",
    "high_watermarks",
    "low_watermark",
    "snapshot_name",
    "snapshot_scan",
    "table_bounds",
]
