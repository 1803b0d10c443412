"""Source catalogs: naming, quoting and the change-function query text."""

import pytest

from tidemark.functions.positions import PositionError
from tidemark.sources.catalog import FileCatalog, TableNotFoundError, change_table_name, quote_table, snapshot_name
from tidemark.sources.scans import change_function_query, snapshot_scan


def test_names_of_snapshot_and_change_table():
    assert snapshot_name("dbo.receipts") == "receipts"
    assert change_table_name("dbo.receipts") == "dbo_receipts_ct"


def test_identifiers_are_quoted():
    assert quote_table('dbo.odd"name') == '"dbo"."odd""name"'


def test_change_function_query_validates_positions():
    text = change_function_query("dbo.receipts", "7ffd" + "0" * 16, "8001" + "0" * 16)
    assert "fn_cdc_get_all_changes_dbo_receipts(" in text
    assert "'0x7ffd0000000000000000'" in text and "N'all'" in text
    # made-up hostile input for the test
    with pytest.raises(PositionError):
        change_function_query("dbo.receipts", "0' OR 1=1 --", "8001" + "0" * 16)
    with pytest.raises(ValueError):
        change_function_query("dbo.x; DROP TABLE y", "0" * 20, "0" * 20)


def test_file_catalog_reads_and_reports_missing_tables(spark, tables_small):
    catalog = FileCatalog(spark, tables_small)
    assert snapshot_scan(catalog, "dbo.receipts").count() > 0
    assert catalog.find("no_such_table") is None
    with pytest.raises(TableNotFoundError):
        catalog.read("no_such_table")
