"""Fetch the vendor's pinned issues and monthly archives through a caller-supplied transport."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    col,
    concat,
    lit,
    min_by,
    size,
    to_date,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.keys import RUN
from wattshed.operators.filters import filter_not_null
from wattshed.operators.revisions import anti_join_null_safe
from wattshed.plans.requests import vendor_request_plan
from wattshed.sinks.table import Table, partition_by_week
from wattshed.sources import vendor
from wattshed.sources.archives import is_post_processed, scan_members
from wattshed.sources.fetch import DEFAULT_CONNECTIONS
from wattshed.sources.tables import read_table
from wattshed.workspace import scratch_tables

REQUEST_KEYS = [*RUN, "feed"]
_REQUEST_SCHEMA = "run_id bigint, feed string, area_id bigint, issue_id string, first_day date, last_day date"

VENDOR_RESPONSES = Table(
    "vendor_answers",
    f"{_REQUEST_SCHEMA}, body string, zip_bytes binary, archive_id bigint, content_code string",
    partition_by_week("first_day"),
)
VENDOR_FETCH_STATUS = Table(
    "vendor_fetch_status",
    f"{_REQUEST_SCHEMA}, outcome string, archive_id bigint, n_hours bigint, run_complete boolean",
    partition_by_week("first_day"),
)


@dataclass(frozen=True)
class VendorResponse:
    """A pinned issue's JSON ``body``, or an archive's ``zip_bytes`` with its id and its members' filename prefix."""

    body: str | None = None
    zip_bytes: bytes | None = None
    archive_id: int | None = None
    content_code: str | None = None


# Takes a request row as a mapping. Returning ``None`` or raising ``OSError`` means no response was received.
VendorTransport = Callable[[Mapping[str, Any]], VendorResponse | None]


def fetch_vendor_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    transport: VendorTransport,
    connections: int = DEFAULT_CONNECTIONS,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Fetch each planned pinned issue and archive, store the raw responses and upsert a status row per request.

    Each request is attempted once, across ``connections`` tasks; later calls fetch only those with no landed
    response. ``prepare`` may add columns that the transport needs, such as each area's account.
    """
    responses_table = VENDOR_RESPONSES.open(spark, output_dir)
    status_table = VENDOR_FETCH_STATUS.open(spark, output_dir)
    planned = vendor_request_plan(read_table(spark, input_dir, "load_runs"))
    with scratch_tables(spark) as stage:
        incomplete = stage(
            anti_join_null_safe(
                planned, status_table.read().where("run_complete"), REQUEST_KEYS
            )
        )
        pending = anti_join_null_safe(
            incomplete, responses_table.read_around(incomplete), REQUEST_KEYS
        )
        # Materialize immediately so that reusing the responses does not send the requests again.
        responses_table.append(
            stage(
                _fetch_responses(
                    prepare(pending) if prepare else pending, transport, connections
                )
            )
        )
        landed = responses_table.read_around(incomplete).join(
            incomplete, REQUEST_KEYS, "left_semi"
        )
        status_table.replace(
            classify_vendor_responses(incomplete, landed), REQUEST_KEYS
        )


def classify_vendor_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Set each request's ``outcome`` to missing, unusable or ok, and count the hours returned in its date range.

    An archive is usable if it has a valid member named for the issue and not post-processed; the first match is used.
    """
    member_name = col("member_name")
    expected_name = concat("content_code", lit("_"), "issue_id", lit(".json"))
    members = scan_members(
        filter_not_null(responses, "zip_bytes").drop("body"), expected_name
    )
    members = members.where(
        member_name.startswith(expected_name) & ~is_post_processed(member_name)
    )
    payloads = members.unionByName(
        filter_not_null(responses, "body").drop("zip_bytes"), allowMissingColumns=True
    )
    timestamps = transform("entries", vendor.record_time)
    hours = array_distinct(
        F.filter(
            timestamps,
            lambda ts: to_date(ts).between(col("first_day"), col("last_day")),
        )
    )
    hour_counts = (
        filter_not_null(vendor.parse_payloads(payloads), "entries")
        .groupBy(*REQUEST_KEYS)
        .agg(min_by(size(hours), zeroifnull("member_no")).alias("n_hours"))
    )
    outcome = (
        when(col("n_hours").isNotNull(), "ok")
        .when(col("is_landed"), "unusable")
        .otherwise("missing")
    )
    return (
        requests.join(
            responses.select(*REQUEST_KEYS, "archive_id", lit(True).alias("is_landed")),
            REQUEST_KEYS,
            "left",
        )
        .join(hour_counts, REQUEST_KEYS, "left")
        .withColumns({"outcome": outcome, "n_hours": zeroifnull("n_hours")})
        .withColumn(
            "run_complete",
            bool_and(col("outcome") == "ok").over(Window.partitionBy(*RUN)),
        )
    )


def _fetch_responses(
    requests: DataFrame, transport: VendorTransport, connections: int
) -> DataFrame:
    schema = StructType.fromDDL(VENDOR_RESPONSES.columns)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (request for batch in batches for request in batch.to_pylist()):
            try:
                response = transport(request)
            except OSError:
                continue
            if response:
                yield pa.RecordBatch.from_pylist(
                    [request | vars(response)], arrow_schema
                )

    return requests.repartition(connections).mapInArrow(fetch_partition, schema)
