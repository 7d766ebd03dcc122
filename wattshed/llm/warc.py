"""Read and write web pages as sharded WARC files. Output is deterministic regardless of input partitioning."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, length, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from wattshed.llm.batches import SLICE_BYTES, slice_batches
from wattshed.llm.ranges import bucketize, with_prefix_sum
from wattshed.llm.staging import staging
from wattshed.llm.warc_format import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from wattshed.operators.joins import skew_join
from wattshed.sinks.folders import HadoopFolder
from wattshed.workspace import StageFn

TARGET_FILE_BYTES = 32 << 20
MAX_FILES = 2_000_000
MANIFEST = "manifest"
_RECORD_OVERHEAD = 512
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "file_name": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    file_bytes: int = TARGET_FILE_BYTES,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as a WARC archive under ``path`` and return the manifest.

    Records are sorted by ``page_id``, and a new file starts each time the cumulative compressed size crosses a
    multiple of ``file_bytes``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the largest id becomes the response record and the others become revisit records. A null ``html`` is treated as
    empty and a null ``url`` defaults to ``urn:page:<id>``. Rows with the same id and payload collapse into one
    record with the maximum URL. Rows with a null id are dropped, since a revisit could not reference them.

    Tasks write to temporary files and rename them to content-addressed names, so retries are idempotent. The
    manifest is committed last with a single rename, and readers only open the files it lists. An interrupted
    write can be rerun; a completed archive is never overwritten. ``path`` must be on a file system that PyArrow
    can access from the executors.
    """
    spark = pages.sparkSession
    archive = HadoopFolder(spark, path)
    if archive.has(MANIFEST):
        raise FileExistsError(f"{path} already holds an archive")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    ).where("page_id IS NOT NULL")
    with staging(spark) as stage, archive.scratch() as temp_dir:
        with_refs = _add_revisit_references(pages, min_revisit_bytes, stage)
        records = stage(
            with_refs.mapInArrow(
                partial(_serialize_records, date),
                "page_id long, size long, record binary",
            )
        )
        boundaries = _compute_file_boundaries(records, file_bytes, stage)
        bucketed = records.withColumn("number", bucketize(col("page_id"), boundaries))
        archive_uri = archive.uri()
        temp_uri = temp_dir.uri()

        def write_shard(shard: pa.Table) -> pa.Table:
            return _write_file(shard, archive_uri, temp_uri, date)

        schema = "file_name string, n_records long, n_bytes long, sha256 string, first_page_id long, last_page_id long"
        bucketed.groupBy("number").applyInArrow(write_shard, schema).write.parquet(
            temp_dir.child(MANIFEST).path
        )
        temp_dir.child(MANIFEST).rename_to(archive.child(MANIFEST))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file of a completed archive: name, record count, size, SHA-256 and page id range."""
    return spark.read.parquet(f"{path}/{MANIFEST}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by ``write_warc``, streaming one file per task and verifying record digests.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. Revisit records have a null
    ``payload``, and ``refers_to`` is the id of the page that stores it.
    """
    files = read_manifest(spark, path).select("file_name")
    read_fn = partial(_read_files, HadoopFolder(spark, path).uri())
    return files.repartitionByRange(max(1, files.count()), "file_name").mapInArrow(
        read_fn, from_arrow_schema(_PAGE_SCHEMA)
    )


def _add_revisit_references(
    pages: DataFrame, min_revisit_bytes: int, stage: StageFn
) -> DataFrame:
    """Add ``refers_to``. Duplicates are detected on digests alone; payloads are shuffled by page to avoid skew."""
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    digests = stage(
        pages.where(length("payload") >= min_revisit_bytes).select("page_id", "digest")
    )
    canonical = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")
    )
    revisits = skew_join(
        digests,
        canonical.where("first < refers_to").drop("first"),
        ["digest"],
        salt="page_id",
    )
    deduped = pages.groupBy("page_id", "digest").agg(
        F.max("url").alias("url"), first("payload").alias("payload")
    )
    revisits = revisits.where("page_id < refers_to").dropDuplicates(
        ["page_id", "digest"]
    )
    return deduped.join(revisits, ["page_id", "digest"], "left").drop("digest")


def _compute_file_boundaries(
    records: DataFrame, file_bytes: int, stage: StageFn
) -> list[int]:
    """Return the starting ``page_id`` of each file after the first."""
    offsets = with_prefix_sum(
        records.select("page_id", "size"), col("size"), ["page_id", "size"], stage
    )
    file_starts = offsets.groupBy(expr(f"total_before DIV {file_bytes}")).agg(
        F.min("page_id").alias("page_id")
    )
    boundaries = (
        file_starts.select("page_id")
        .limit(MAX_FILES + 1)
        .toArrow()["page_id"]
        .to_pylist()
    )
    if len(boundaries) > MAX_FILES:
        raise ValueError(
            f"the archive would have more than {MAX_FILES} files; raise file_bytes"
        )
    return sorted(set(boundaries))[1:]


def _serialize_records(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "payload"):
        records = [build_page_record(**page, date=date) for page in batch.to_pylist()]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "size": list(map(len, records)),
                "record": records,
            }
        )


def _write_file(
    shard: pa.Table, archive_uri: str, temp_uri: str, date: str
) -> pa.Table:
    shard = shard.sort_by([("page_id", "ascending"), ("record", "ascending")])
    records = [record.as_buffer() for record in shard["record"]]
    content_hash = hashlib.sha256()
    file_hash = hashlib.sha256()
    for record in records:
        content_hash.update(record)
    file_name = (
        f"part-{shard['number'][0].as_py():07d}-{content_hash.hexdigest()[:16]}.warc.gz"
    )
    (fs, archive_dir), (_, temp_dir) = FileSystem.from_uri(
        archive_uri
    ), FileSystem.from_uri(temp_uri)
    temp_path = f"{temp_dir}/{file_name}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for record in chain([build_warcinfo_record(file_name, date)], records):
            stream.write(record)
            file_hash.update(record)
        n_bytes = stream.tell()
    fs.move(temp_path, f"{archive_dir}/{file_name}")
    manifest_entry = {
        "file_name": file_name,
        "n_records": len(records),
        "n_bytes": n_bytes,
        "sha256": file_hash.hexdigest(),
        "first_page_id": shard["page_id"][0].as_py(),
        "last_page_id": shard["page_id"][-1].as_py(),
    }
    return pa.Table.from_pylist([manifest_entry])


def _read_files(
    archive_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = FileSystem.from_uri(archive_uri)
    pages, buffered_bytes = [], 0
    for file_name in chain.from_iterable(
        batch["file_name"].to_pylist() for batch in batches
    ):
        with fs.open_input_stream(
            f"{archive_dir}/{file_name}", compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            for page in read_pages(stream):
                pages.append(page | {"file_name": file_name})
                buffered_bytes += page["payload_bytes"] + _RECORD_OVERHEAD
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                    pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
