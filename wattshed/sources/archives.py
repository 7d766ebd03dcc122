"""Extract ZIP archives of historical forecast issues, processing a few megabytes per task."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_extract,
    substr,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattshed.functions.clock import parse_issue_id
from wattshed.operators.partitions import spread_bytes

_MEMBER_SCHEMA = pa.schema(
    [
        ("member_no", pa.int32()),
        ("member_name", pa.string()),
        ("n_bytes", pa.int64()),
        ("body", pa.binary()),
    ]
)
_BATCH_BYTES = 16 << 20

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def scan_members(archives: DataFrame, name_filter: Column | None = None) -> DataFrame:
    """Explode ``zip_bytes`` into one row per member: ``member_no``, ``member_name``, ``n_bytes``, ``body``.

    Members are numbered from 1. An empty archive yields one row with ``member_no`` 0, and an unreadable one a
    row with a null ``member_no``. If ``name_filter`` is given, only members whose name contains it are
    decompressed. ``body`` is null for skipped, corrupt and non-UTF-8 members.
    """
    passthrough_schema = archives.drop("zip_bytes").schema
    # Repartition by size: an Arrow batch holds thousands of rows, so Python would otherwise receive all
    # the archives of a scan task at once.
    repartitioned = spread_bytes(archives, "zip_bytes").select(
        *passthrough_schema.names,
        "zip_bytes",
        (lit("") if name_filter is None else name_filter).alias("name_part"),
    )
    members = repartitioned.mapInArrow(
        _extract_archives,
        StructType([*passthrough_schema, *from_arrow_schema(_MEMBER_SCHEMA)]),
    )
    return members.withColumn("body", try_validate_utf8(col("body").cast("string")))


def parse_member_issue_time(name: Column, content_code: Column) -> Column:
    """Parse the issue time from a name starting with ``<content_code>_<yyyyMMddHH>00.json``; null otherwise."""
    suffix = substr(name, length(content_code) + 1)
    issue_id = regexp_extract(suffix, r"^_(\d{10}00)\.json", 1)
    return when(name.startswith(content_code), parse_issue_id(issue_id))


def is_post_processed(name: Column) -> Column:
    """Check whether a member is a post-processed version of an issue, and so was not available at issue time."""
    return name.contains("post")


def _extract_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns(["zip_bytes", "name_part"])
        row_indices, members, buffered_bytes = [], [], 0
        for row_index, (zip_bytes, name_filter) in enumerate(
            zip(batch["zip_bytes"], batch["name_part"])
        ):
            for member in _read_members(zip_bytes.as_py(), name_filter.as_py()):
                row_indices.append(row_index)
                members.append(member)
                buffered_bytes += len(member.get("body") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield _append_member_columns(passthrough.take(row_indices), members)
                    row_indices, members, buffered_bytes = [], [], 0
        if row_indices:
            yield _append_member_columns(passthrough.take(row_indices), members)


def _append_member_columns(
    passthrough: pa.RecordBatch, members: list[dict]
) -> pa.RecordBatch:
    columns = [
        *passthrough.columns,
        *pa.RecordBatch.from_pylist(members, _MEMBER_SCHEMA).columns,
    ]
    return pa.RecordBatch.from_arrays(
        columns, names=[*passthrough.schema.names, *_MEMBER_SCHEMA.names]
    )


def _read_members(zip_bytes: bytes | None, name_filter: str) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"member_no": None}
        return
    with archive:
        if not archive.infolist():
            yield {"member_no": 0}
        for member_no, info in enumerate(archive.infolist(), start=1):
            body = (
                _try_decompress(archive, info) if name_filter in info.filename else None
            )
            yield {
                "member_no": member_no,
                "member_name": info.filename,
                "n_bytes": info.file_size,
                "body": body,
            }


def _try_decompress(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bytes | None:
    try:
        return archive.read(info)
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
