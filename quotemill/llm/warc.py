"""Read and write WARC 1.1 files, and build and parse their records with column expressions."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    substring,
    substring_index,
    when,
)

from quotemill.llm.files import publish, resolve_new_folder_uri
from quotemill.workspace import materialize

LINE_END = "\r\n"

# Terminates both headers and records.
BLANK_LINE = "\r\n\r\n"

FILE_BYTES = 64 << 20

_BATCH_BYTES = 8 << 20


def build_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header ending in a blank line. Null fields are omitted; strings are literals."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLANK_LINE))


def extract_warc_field(record: Column, name: str) -> Column:
    """Return the value of a field in the record's WARC header, or null if it is absent."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(_up_to_blank_line(record, 1), lit(pattern), 1), 0)


def split_record(record: Column) -> tuple[Column, Column]:
    """Split a record into its header bytes (including any HTTP header) and its payload."""
    is_http = lower(extract_warc_field(record, "Content-Type")).startswith(
        "application/http"
    )
    headers = when(is_http, _up_to_blank_line(record, 2)).otherwise(
        _up_to_blank_line(record, 1)
    )
    end = length(record) - len(BLANK_LINE)
    header_end = least(octet_length(headers) + len(BLANK_LINE), end)
    return substring(record, 1, header_end), substring(
        record, header_end + 1, end - header_end
    )


def join_record(header: Column, payload: Column) -> Column:
    """Assemble a record from its header and payload. This is the inverse of ``split_record``."""
    return concat(header, payload, lit(BLANK_LINE.encode()))


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into one row per record: ``file``, ``position`` and raw ``record`` bytes.

    Files may be plain or gzipped. Each task loads one file at a time. Corrupt files raise an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                position = 0
                for records in _batch_by_bytes(
                    _parse_records(name, content.as_py()), _BATCH_BYTES
                ):
                    positions = range(position, position := position + len(records))
                    yield pa.record_batch(
                        {
                            "file": [name] * len(records),
                            "position": positions,
                            "record": records,
                        }
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        read_partition, "file string, position bigint, record binary"
    )


def write_warc_files(
    records: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``record`` values to ``.warc.gz`` files in a new folder, one gzip member per record.

    Record order is preserved within each partition. Returns each ``file`` with its
    number of ``records``.
    """
    folder_uri = resolve_new_folder_uri(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record.as_py(), compresslevel=6, mtime=0)
            for batch in batches
            for record in batch["record"].drop_null()
        )
        for file_index, file_members in enumerate(_batch_by_bytes(members, file_bytes)):
            name = f"{folder_uri}/{TaskContext.get().partitionId():08d}-{file_index:05d}.warc.gz"
            publish(name, b"".join(file_members))
            yield pa.record_batch({"file": [name], "records": [len(file_members)]})

    file_stats = records.select("record").mapInArrow(
        write_partition, "file string, records bigint"
    )
    return materialize(file_stats, "warc-files")


def _up_to_blank_line(record: Column, occurrence: int) -> Column:
    # The cast does not validate UTF-8 and the search compares bytes, so binary payloads are safe.
    return substring_index(record.cast("string"), BLANK_LINE, occurrence)


def _parse_records(name: str, content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    terminator = BLANK_LINE.encode()
    while header := stream.readline():
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{name} holds something that is not a WARC record.")
        body = stream.read(int(length_match[1]) + len(terminator))
        if body[int(length_match[1]) :] != terminator:
            raise ValueError(f"{name} holds a record that does not end where it says.")
        yield header + body


def _batch_by_bytes(items: Iterable[bytes], target_bytes: int) -> Iterator[list[bytes]]:
    """Group ``items`` into batches, yielding each once it reaches or exceeds ``target_bytes``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += len(item)
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
