"""Small change batches and replicas built by the tests, with positions given as integers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

RUN = datetime(2024, 2, 1)


def pos(n: int | None) -> str | None:
    """A position or sequence value as 20 lower-case hex digits."""
    return None if n is None else format(n, "020x")


def clean_schema(payload: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(
        [T.StructField(n, t) for n, t in payload]
        + [
            T.StructField("cdc_start_lsn", T.StringType()),
            T.StructField("cdc_seqval", T.StringType()),
            T.StructField("cdc_operation", T.LongType()),
            T.StructField("cdc_update_mask", T.StringType()),
            T.StructField("sync_time", T.TimestampNTZType()),
        ]
    )


def change_rows(spark, payload, rows, run_time=RUN):
    """``rows`` are (payload values..., lsn, seq, operation) with integer positions."""
    n = len(payload)
    data = [tuple(r[:n]) + (pos(r[n]), pos(r[n + 1]), r[n + 2], "ff", run_time) for r in rows]
    return spark.createDataFrame(data, clean_schema(payload))


def replica_rows(spark, payload, rows, run_time=datetime(2024, 1, 1)):
    """``rows`` are payload values, optionally followed by an integer position."""
    n = len(payload)
    data = []
    for r in rows:
        lsn = r[n] if len(r) > n else 0
        data.append(tuple(r[:n]) + (pos(lsn), pos(0), 2, "00", run_time))
    return spark.createDataFrame(data, clean_schema(payload))


def payload_of(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)
