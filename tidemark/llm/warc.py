"""Writes pages as WARC archives whose contents depend on the pages alone, and reads them back.

Records are dealt into shards by ranges of page ids and sorted in them. A task
writes its files under temporary names and reports them; only reported files
get their final names and a place in the manifest, so attempts that fail or run
twice leave no trace in what readers see.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_root

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "name string, temporary string, records long, bytes long, sha256 string"
_RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _open(place: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark knows by a URI or a path."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", place))


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20%\x7f]", lambda c: c[0] if c[0] == "%" else f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "WARC-Refers-To": None if refers_to is None else _page_urn(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``same``, the hash of payloads of enough bytes, and rows without payload that say which copies refer to what.

    Of equal payloads, all but the one with the largest id refer to it. Such a
    row has ``refers_to`` and holds for the pages with its id and hash.
    """
    pages = pages.withColumn("same", F.when(F.length("payload") >= least_bytes, F.sha2("payload", 256)))
    keys = pages.select("page_id", "same").where("same is not null")
    last = keys.groupBy("same").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(last, "same").where("page_id < refers_to").select("page_id", "same", "refers_to").distinct()
    # a union deals each payload once, where a join would deal it once more
    return pages.unionByName(revisits, allowMissingColumns=True)


def _shards(pages: DataFrame, shard_bytes: int, cells: int = 1 << 16) -> F.Column:
    """The shard of a page: ranges of ids with about equal numbers of bytes, the same on every run.

    The ranges are put together from cells between ids chosen by their hash, so
    cells are narrow where ids are dense, and don't depend on partitions.
    """
    every = max(1, pages.count() // cells)
    chosen = pages.select("page_id").where(f"pmod(xxhash64(page_id), {every}) = 0 and page_id is not null").distinct()
    limits = np.sort(chosen.toArrow()["page_id"].to_numpy())

    @F.pandas_udf("long")
    def cell(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, ids, "right"))

    ids = pages.select(F.coalesce("page_id", F.lit(-(1 << 63))).alias("page_id"), (F.length("payload") + 512).alias("bytes"))
    filled, starts = 0, []
    for i, size in sorted(map(tuple, ids.groupBy(cell("page_id")).agg(F.sum("bytes")).collect())):
        if filled and filled + size > shard_bytes:
            starts.append(int(limits[i - 1]))
            filled = 0
        filled += size
    starts = np.array(starts, np.int64)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids, "right"))

    return shard(F.coalesce("page_id", F.lit(-(1 << 63))))


def write_archives(pages: DataFrame, place: str, date: str, least_revisit_bytes: int = 1000, file_bytes: int = 1 << 30, shard_bytes: int = 4 << 30) -> DataFrame:
    """Writes a record per page (``page_id``, ``url``, ``html``) into gzipped WARC files below ``place``, a new folder.

    A file is closed once it has ``file_bytes`` of compressed data. ``date`` is
    the WARC date of all records. Returns the manifest, also written to
    ``place/manifest``: name, records, bytes and SHA-256 of each file.

    A null ``html`` is an empty payload, a null ``url`` leaves its field out,
    control characters in it are percent-encoded. Pages with equal ids get a
    record each; of equal payloads, those under the largest id are responses.
    Pages without an id are responses. No pages give an empty manifest.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    dealt = _with_revisits(pages, least_revisit_bytes).withColumn("shard", _shards(pages, shard_bytes))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(place)
        files.create_dir(folder)
        current, shard, number, copy = None, None, 0, (None, None, None)

        def close() -> pa.RecordBatch:
            current["out"].close()
            return pa.record_batch([[current["name"]], [current["temporary"]], [current["records"]], [current["bytes"]], [current["hash"].hexdigest()]], ["name", "temporary", "records", "bytes", "sha256"])

        for batch in batches:
            for row in zip(*(batch[c] for c in ("shard", "page_id", "url", "payload", "same", "refers_to")), strict=True):
                to, page_id, url, payload, same, refers_to = (v.as_py() for v in row)
                if refers_to is not None:
                    copy = page_id, same, refers_to
                    continue
                if same is not None and copy[:2] == (page_id, same):
                    refers_to = copy[2]
                if current and (to != shard or current["bytes"] >= file_bytes):
                    yield close()
                    current = None
                if to != shard:
                    shard, number = to, 0
                if current is None:
                    name = f"pages-{shard:06d}-{number:05d}.warc.gz"
                    temporary = f"{name}.{uuid4().hex}.tmp"
                    current = {"name": name, "temporary": temporary, "out": files.open_output_stream(f"{folder}/{temporary}", compression=None), "hash": hashlib.sha256(), "records": 0, "bytes": 0}
                    number += 1
                data = gzip.compress(record(page_id, url, payload, refers_to, date), 6, mtime=0)
                current["out"].write(data)
                current["hash"].update(data)
                current["records"] += 1
                current["bytes"] += len(data)
        if current:
            yield close()

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(place)
        for batch in batches:
            for name, temporary in zip(batch["name"].to_pylist(), batch["temporary"].to_pylist(), strict=True):
                # a repeated attempt finds the file in its place
                if files.get_file_info(f"{folder}/{temporary}").type != fs.FileType.NotFound:
                    files.move(f"{folder}/{temporary}", f"{folder}/{name}")
            yield batch

    in_order = dealt.repartition("shard").sortWithinPartitions("shard", "page_id", "same", F.desc_nulls_last("refers_to"), "url", "payload")
    in_order.mapInArrow(write, _FILES).write.parquet(f"{place}/written")
    spark.read.parquet(f"{place}/written").mapInArrow(commit, _FILES).drop("temporary").write.parquet(f"{place}/manifest")
    return spark.read.parquet(f"{place}/manifest")


def _members(stream) -> Iterator[bytes]:
    """The records of a gzipped archive, read piece by piece."""
    data, unzip, parts = stream.read(1 << 20), zlib.decompressobj(31), []
    while data:
        parts.append(unzip.decompress(data))
        data = unzip.unused_data
        if unzip.eof:
            yield b"".join(parts)
            unzip, parts = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)
    if parts:
        raise ValueError("an archive ends within a record")


def parse_record(data: bytes) -> dict:
    """The fields of a record that this module has written; raises if its digests don't fit its contents."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"]
    if _digest(block) != fields["WARC-Block-Digest"] or kind == "response" and _digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    return {
        "page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": kind,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": base64.b32decode(digest[5:]).hex(),
        "refers_to": number(fields.get("WARC-Refers-To")), "payload": payload if kind == "response" else None,
    }


def read_archives(spark: SparkSession, place: str) -> DataFrame:
    """Reads the files of the manifest in ``place``, a task for each; revisits have no payload of their own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(place)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch["name"].to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                    for data in _members(stream):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = spark.read.parquet(f"{place}/manifest").select("name")
    # a stated number of partitions isn't merged again
    return names.repartition(max(1, names.count())).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to archives in a new shared folder, and returns what the archives hold."""
    place = new_run_root(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), place, "2026-01-01T00:00:00Z", file_bytes=8 << 20, shard_bytes=16 << 20)
    return read_archives(spark, place).drop("payload", "url")
