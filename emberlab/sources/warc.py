"""Read web archives in the WARC format (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.text import trim_whitespace
from emberlab.operators.partitioning import repartition_across_cores
from emberlab.sources.files import relative_path

_WARC_HEADERS_BY_COLUMN = {
    "record_uri": b"warc-record-id",
    "record_type": b"warc-type",
    "url": b"warc-target-uri",
    "date": b"warc-date",
}
_TEXT_COLUMNS = ("archive_file", *_WARC_HEADERS_BY_COLUMN, "problem")
_BATCH_BYTES = 16 * 2**20
_READ_CHUNK_BYTES = 2**24
# A Spark row and a column of an Arrow batch must each stay under 2 GiB.
_MAX_VALUE_BYTES = 2**31 - 2 * _BATCH_BYTES


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all plain or gzip-compressed WARC files under `folder`.

    Columns: `record_id`, `archive_file`, `record_type`, `url`, `fetched_at`, `payload` and `problem`. A
    corrupt record, or the unreadable remainder of a file, produces a row with a non-null `problem`. `record_id`
    is the numeric suffix after the last colon of the WARC record ID, falling back to a hash of that ID.

    Compressed files are not splittable, so each file is streamed by a single task and never fully loaded into memory.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    files = repartition_across_cores(
        listing.select(
            "path", relative_path(spark, "path", folder).alias("archive_file")
        )
    )
    records = files.mapInArrow(
        _read_files,
        f"{', '.join(f'{name} string' for name in _TEXT_COLUMNS)}, payload binary",
    )
    numeric_id = F.regexp_extract("record_uri", r":(-?[0-9]+)>\z", 1).try_cast("long")
    return records.select(
        F.coalesce(numeric_id, F.xxhash64("record_uri")).alias("record_id"),
        "archive_file",
        "record_type",
        F.nullif(trim_whitespace("url"), F.lit("")).alias("url"),
        F.col("date").try_cast("timestamp_ntz").alias("fetched_at"),
        "payload",
        "problem",
    )


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path, for use inside a task."""
    return fs.FileSystem.from_uri(
        quote(f"file:{path}" if path.startswith("/") else path, safe="/:@")
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse records from an uncompressed stream. After corrupt data, parsing resumes at the next record header."""
    in_sync = at_line_start = True
    while line := stream.readline(_READ_CHUNK_BYTES):
        if at_line_start and line.startswith(b"WARC/1."):
            record = _parse_record(stream)
            in_sync = "problem" not in record
            yield record
        elif line.strip() and in_sync:
            in_sync = False
            yield {"problem": "bytes outside any record"}
        at_line_start = line.endswith(b"\n")


def _parse_record(stream: BinaryIO) -> dict:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.partition(b":")
        headers[name.lower()] = value.strip().decode(errors="replace")
    record = {
        column: headers.get(name) for column, name in _WARC_HEADERS_BY_COLUMN.items()
    }
    if not (
        length_match := re.fullmatch(
            "0*([0-9]{1,19})", headers.get(b"content-length", "")
        )
    ):
        return {**record, "problem": "no usable Content-Length"}
    length = remaining_bytes = int(length_match[1])
    chunks = []
    while chunk := stream.read(min(remaining_bytes, _READ_CHUNK_BYTES)):
        remaining_bytes -= len(chunk)
        if length <= _MAX_VALUE_BYTES:
            chunks.append(chunk)
    if remaining_bytes or stream.readline(_READ_CHUNK_BYTES).strip():
        return {**record, "problem": "the payload does not have the stated length"}
    if length > _MAX_VALUE_BYTES:
        return {
            **record,
            "problem": f"the payload of {length} bytes is larger than a row of Spark can be",
        }
    return {**record, "payload": b"".join(chunks)}


def _read_file(path: str) -> Iterator[dict]:
    filesystem, file_path = locate(path)
    with filesystem.open_input_file(file_path) as source:
        is_gzip = source.read_at(2, 0) == b"\x1f\x8b"
    with filesystem.open_input_stream(file_path, compression=None) as source:
        try:
            stream = (
                gzip.GzipFile(fileobj=source, mode="rb")
                if is_gzip
                else io.BufferedReader(source)
            )
            yield from parse_records(stream)
        except (gzip.BadGzipFile, zlib.error, EOFError) as error:
            yield {"problem": f"the rest of the file is unreadable: {error}"}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.string()) for name in _TEXT_COLUMNS), ("payload", pa.binary())]
    )
    records, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for record in _read_file(file["path"]):
            records.append({**record, "archive_file": file["archive_file"]})
            buffered_bytes += len(record.get("payload", b"")) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
