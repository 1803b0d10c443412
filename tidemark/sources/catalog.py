"""Where snapshots and change tables come from.

A source table ``schema.table`` has a snapshot named ``table`` and a change
table named ``schema_table_ct``. A catalog turns those names into DataFrames.
:class:`FileCatalog` reads one directory or file per table in any Spark file
format; :class:`JdbcCatalog` reads a database through Spark's JDBC source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class TableNotFoundError(LookupError):
    """A catalog has no table of the requested name."""


def snapshot_name(source_table: str) -> str:
    """``dbo.receipts`` -> ``receipts``."""
    return source_table.split(".", 1)[-1]


def change_table_name(source_table: str) -> str:
    """``dbo.receipts`` -> ``dbo_receipts_ct``: the capture instance plus ``_ct``."""
    return source_table.replace(".", "_") + "_ct"


def capture_instance(source_table: str) -> str:
    """``dbo.receipts`` -> ``dbo_receipts``, checked to be a plain identifier before it goes into SQL."""
    import re

    instance = source_table.replace(".", "_")
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", instance):
        raise ValueError(f"not a plain capture instance name: {instance!r}")
    return instance


@dataclass
class FileCatalog:
    """Tables stored as ``<root>/<name><suffix>`` in one Spark file format.

    A table's files are listed once for each job: its bounds, change range and
    merge all read the same listing. ``refresh`` forgets it, so that the next
    job sees files added since.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    suffix: str = ".parquet"
    options: dict[str, str] = field(default_factory=dict)
    # An exported file's oldest row is not a retention bound: older changes were simply not exported.
    retention_bounded: bool = False
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        try:
            frame = self.spark.read.format(self.fmt).options(**self.options).load(self.path(name))
            self._frames[name] = frame
            return frame
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                raise TableNotFoundError(name) from None
            raise

    def find(self, name: str) -> DataFrame | None:
        try:
            return self.read(name)
        except TableNotFoundError:
            return None

    def refresh(self, source_table: str) -> None:
        """List the table's files anew when it is read next."""
        self._frames.pop(snapshot_name(source_table), None)
        self._frames.pop(change_table_name(source_table), None)

    def find_snapshot(self, source_table: str) -> DataFrame | None:
        return self.find(snapshot_name(source_table))

    def find_changes(self, source_table: str) -> DataFrame | None:
        return self.find(change_table_name(source_table))

    def snapshot(self, source_table: str) -> DataFrame:
        return self.read(snapshot_name(source_table))

    def changes(self, source_table: str) -> DataFrame:
        return self.read(change_table_name(source_table))

    def bounds(self, source_table: str) -> tuple[str | None, str | None]:
        """Oldest and newest well-formed start positions of the table's change table."""
        from tidemark.sources.scans import table_bounds

        return table_bounds(self.changes(source_table))

    def newest(self, source_table: str, since: str) -> str | None:
        """Newest position of the table's change table from ``since`` on; older row groups aren't read."""
        from tidemark.sources.scans import newest_position

        return newest_position(self.changes(source_table), since)

    def change_range(self, source_table: str, lo: str, hi: str, unplaced: bool = False) -> DataFrame:
        """Changes with ``lo <= start position <= hi``, before-images left out; see ``change_range_scan``."""
        from tidemark.sources.scans import change_range_scan

        return change_range_scan(self.changes(source_table), lo, hi, unplaced)


@dataclass
class JdbcCatalog:
    """Tables of one database, read with Spark's JDBC source.

    ``options`` holds ``url``, ``user``, ``password``, ``driver`` and the like;
    credentials are the caller's business. Snapshots and change ranges are read
    in pieces of about ``piece_rows`` rows, each by a task of its own. The
    database names the keys between the pieces, so a snapshot can be cut by any
    key that it can sort by; ``keys`` gives each source table's key columns.
    A table without an entry there is read by one task.
    """

    spark: SparkSession
    options: dict[str, str]
    fetch_size: int = 10_000
    piece_rows: int = 500_000
    keys: dict[str, Sequence[str]] = field(default_factory=dict)
    # The database discards changes older than its oldest available position.
    retention_bounded: bool = True

    def _reader(self):
        return self.spark.read.format("jdbc").options(**self.options).option("fetchsize", str(self.fetch_size))

    def read(self, name: str) -> DataFrame:
        return self._reader().option("dbtable", quote_table(name)).load()

    def refresh(self, source_table: str) -> None:
        """Nothing to forget: every read asks the database."""

    def find_snapshot(self, source_table: str) -> DataFrame | None:
        return self.read(source_table)

    def find_changes(self, source_table: str) -> DataFrame | None:
        """The change table, or None for a table without capture; a failing connection raises."""
        try:
            self.bounds(source_table)
        except TableNotFoundError:
            return None
        return self.changes(source_table)

    def snapshot(self, source_table: str) -> DataFrame:
        keys = self.keys.get(source_table)
        if not keys:
            return self.read(source_table)
        columns = [quote_ident(k) for k in keys]
        return self.read_pieces(quote_table(source_table), key_predicates(columns, self.borders(quote_table(source_table), columns)))

    def borders(self, table: str, columns: Sequence[str]) -> list[tuple]:
        """The keys between pieces of ``piece_rows`` rows, in the database's own order."""
        found = self.query(border_query(table, columns, self.piece_rows)).collect()
        return [tuple(row)[:-1] for row in sorted(found, key=lambda row: row["place"])]

    def query(self, text: str) -> DataFrame:
        """The rows that the database gives for a query."""
        return self._reader().option("query", text).load()

    def read_pieces(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """A table, or a query in parentheses with a name, read by a task for each condition."""
        options = {**self.options, "fetchsize": str(self.fetch_size)}
        return self.spark.read.jdbc(options.pop("url"), table, predicates=list(predicates), properties=options)

    def changes(self, source_table: str) -> DataFrame:
        return self.read("cdc." + change_table_name(source_table))

    def bounds(self, source_table: str) -> tuple[str | None, str | None]:
        """The capture instance's oldest available position and the database's newest one.

        The database answers position zero for a table that it doesn't capture.
        """
        instance = capture_instance(source_table)
        query = (
            f"SELECT CONVERT(VARCHAR(22), sys.fn_cdc_get_min_lsn('{instance}'), 2) AS lo, "
            f"CONVERT(VARCHAR(22), sys.fn_cdc_get_max_lsn(), 2) AS hi"
        )
        row = self.query(query).first()
        if row is None:
            return None, None
        if row["lo"] is None or not row["lo"].strip("0"):
            raise TableNotFoundError(change_table_name(source_table))
        return (row["lo"].lower() if row["lo"] else None), (row["hi"].lower() if row["hi"] else None)

    def newest(self, source_table: str, since: str) -> str | None:
        """The database's newest position, or None if it is older than ``since``."""
        newest = self.bounds(source_table)[1]
        return newest if newest is not None and newest >= since else None

    def change_range(self, source_table: str, lo: str, hi: str) -> DataFrame:
        """Changes read from the database's change function in pieces of similar numbers of changes."""
        from tidemark.sources.scans import jdbc_change_range

        return jdbc_change_range(self, source_table, lo, hi)


def quote_ident(name: str) -> str:
    """An identifier quoted for ANSI SQL, with embedded quotes doubled."""
    return '"' + name.replace('"', '""') + '"'


def quote_table(name: str) -> str:
    return ".".join(quote_ident(part) for part in name.split("."))


def border_query(table: str, columns: Sequence[str], piece_rows: int) -> str:
    """SQL for the key of every ``piece_rows``-th row and the first place where it stands so, NULLs left out."""
    listed = ", ".join(columns)
    known = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    numbered = f"SELECT {listed}, ROW_NUMBER() OVER (ORDER BY {listed}) AS place FROM {table} WHERE {known}"
    return f"SELECT {listed}, MIN(place) AS place FROM ({numbered}) AS numbered WHERE place % {piece_rows} = 0 GROUP BY {listed}"


def sql_literal(value) -> str:
    """A key value as SQL text; quotes in it are doubled."""
    if isinstance(value, bool):
        return str(int(value))
    if isinstance(value, (int, Decimal)):
        return str(value)
    if isinstance(value, (bytes, bytearray)):
        return "0x" + value.hex()
    text = value.isoformat() if isinstance(value, date) else value
    if not isinstance(text, str):
        raise TypeError(f"a key of type {type(value).__name__} can't be cut into ranges")
    return ("" if text.isascii() else "N") + "'" + text.replace("'", "''") + "'"


def key_predicates(columns: Sequence[str], borders: Sequence[tuple]) -> list[str]:
    """Conditions that each row of a table meets exactly one of: keys up to each border, and those after the last.

    ``borders`` are different keys in the order of the database, which alone
    compares them: only it knows how it sorts text. Rows with a NULL in their
    key meet the first condition.
    """
    if not borders:
        return ["1 = 1"]

    def after(border: tuple) -> str:
        equal = [f"{c} = {sql_literal(v)}" for c, v in zip(columns, border, strict=True)]
        steps = (" AND ".join([*equal[:i], f"{c} > {sql_literal(v)}"]) for i, (c, v) in enumerate(zip(columns, border, strict=True)))
        return "(" + " OR ".join(f"({step})" for step in steps) + ")"

    known = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    later = [after(border) for border in borders]
    between = [f"{known} AND {a} AND NOT {b}" for a, b in zip(later, later[1:])]
    return [f"NOT ({known}) OR NOT {later[0]}", *between, f"{known} AND {later[-1]}"]
