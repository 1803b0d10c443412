"""Clean-up of raw change rows: names, binary encoding, load time and types."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.positions import normalize_position, position_bytes
from tidemark.operators.changes import (
    SyncTimeClashError,
    clean_changes,
    conform_types,
    drop_before_images,
    drop_deletes,
    hex_encode_binary,
    rename_cdc_columns,
    snapshot_as_changes,
    stamp_sync_time,
)
from tidemark.operators.keys import KeyResolutionError, resolve_key_columns
from tidemark.operators.merge import latest_per_key

RAW = T.StructType(
    [
        T.StructField("ID", T.IntegerType()),
        T.StructField("blob", T.BinaryType()),
        T.StructField("amount", T.DecimalType(38, 10)),
        T.StructField("qty", T.LongType()),
        T.StructField("seen", T.TimestampNTZType()),
        T.StructField("order date", T.StringType()),
        T.StructField("__$start_lsn", T.BinaryType()),
        T.StructField("__$seqval", T.BinaryType()),
        T.StructField("__$operation", T.IntegerType()),
        T.StructField("__$update_mask", T.BinaryType()),
    ]
)


def lsn(hex_digits: str) -> bytearray:
    return bytearray(bytes.fromhex(hex_digits.rjust(20, "0")))


@pytest.fixture(scope="module")
def raw(spark):
    big = Decimal("1234567890123456789.0123456789")
    rows = [
        (1, None, big, 2**53 + 1, datetime(2024, 1, 1, 12, 0, 0, 123456), "a b", lsn("7f"), lsn("1"), 2, bytearray(b"\x3f")),
        (2, bytearray(b"\x00\xab"), None, None, None, None, lsn("80"), lsn("1"), 4, bytearray(b"\x08")),
        (3, bytearray(b""), big, 7, None, "x", lsn("ff"), lsn("1"), 3, bytearray(b"\x08")),
        (4, bytearray(b"\x01"), big, 8, None, "y", lsn("1" + "0" * 16), lsn("1"), 1, bytearray(b"\x3f")),
    ]
    return spark.createDataFrame(rows, RAW)


def test_rename_replaces_only_envelope_prefixes(raw):
    renamed = rename_cdc_columns(raw)
    assert renamed.columns == ["ID", "blob", "amount", "qty", "seen", "order date",
                               "cdc_start_lsn", "cdc_seqval", "cdc_operation", "cdc_update_mask"]


def test_hex_encoding_follows_the_schema_not_the_first_row(raw):
    out = {r["ID"]: r["blob"] for r in hex_encode_binary(raw).collect()}
    assert out == {1: None, 2: "00ab", 3: "", 4: "01"}


def test_clean_changes_types_and_values(raw):
    cleaned = clean_changes(raw, datetime(2024, 2, 1))
    types = {f.name: f.dataType for f in cleaned.schema.fields}
    assert types["cdc_start_lsn"] == T.StringType() and types["cdc_operation"] == T.LongType()
    assert types["amount"] == T.DecimalType(38, 10) and types["qty"] == T.LongType()
    assert types["sync_time"] == T.TimestampNTZType()
    rows = {r["ID"]: r for r in cleaned.collect()}
    assert rows[1]["amount"] == Decimal("1234567890123456789.0123456789")
    assert rows[1]["qty"] == 2**53 + 1 and rows[2]["qty"] is None
    assert rows[1]["seen"] == datetime(2024, 1, 1, 12, 0, 0, 123456)
    assert rows[1]["cdc_start_lsn"] == "0000000000000000007f"
    assert {r["sync_time"] for r in rows.values()} == {datetime(2024, 2, 1)}


def test_positions_sort_as_unsigned_bytes(raw):
    ordered = [r["ID"] for r in rename_cdc_columns(raw).orderBy("cdc_start_lsn").collect()]
    assert ordered == [1, 2, 3, 4]
    latest = latest_per_key(clean_changes(raw, datetime(2024, 2, 1)).withColumn("k", F.lit(1)), ["k"]).first()
    assert latest["ID"] == 4


def test_timestamps_become_zone_free(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 8, 30),)], "t timestamp")
    assert conform_types(df).schema["t"].dataType == T.TimestampNTZType()


def test_sync_time_clash_is_an_error(spark):
    df = spark.createDataFrame([(1, None)], "id int, Sync_Time timestamp")
    with pytest.raises(SyncTimeClashError):
        stamp_sync_time(df, datetime(2024, 2, 1))


def test_snapshot_as_changes_envelope(spark):
    snap = snapshot_as_changes(spark.createDataFrame([(1, "a")], "id int, v string"))
    row = snap.first()
    assert bytes(row["ct_start_lsn"]) == bytes(10) and bytes(row["ct_seqval"]) == bytes(10)
    assert row["ct_operation"] == 2 and bytes(row["ct_update_mask"]) == b"\x00"


def test_operation_filters(raw, spark):
    assert sorted(r["ID"] for r in drop_before_images(raw).collect()) == [1, 2, 4]
    nulls = spark.createDataFrame([(1, None), (2, 3), (3, 1)], "id int, cdc_operation bigint")
    assert [r["id"] for r in drop_before_images(nulls).orderBy("id").collect()] == [1, 3]
    assert [r["id"] for r in drop_deletes(nulls).collect()] == [2]


def test_key_names_resolve_ignoring_case():
    columns = ["ID", "order date", "Workstation_Id"]
    assert resolve_key_columns(["id", "WORKSTATION_ID"], columns) == ["ID", "Workstation_Id"]
    assert resolve_key_columns(["order date"], columns) == ["order date"]
    with pytest.raises(KeyResolutionError):
        resolve_key_columns(["id "], columns)
    with pytest.raises(KeyResolutionError):
        resolve_key_columns(["TABLE_CODE"], columns)
    with pytest.raises(KeyResolutionError):
        resolve_key_columns([], columns)


def test_position_text_validation():
    assert normalize_position("7FFCF2F1A89B6B000000") == "7ffcf2f1a89b6b000000"
    for bad in (None, "", "0x7ffcf29c78d954000000", "7ffd6c018bff6500", "not-a-position"):
        assert normalize_position(bad) is None
    assert position_bytes("80" + "0" * 18)[0] == 0x80
