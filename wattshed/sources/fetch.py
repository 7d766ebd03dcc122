"""Execute planned requests inside Spark tasks using a caller-supplied transport."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.functions.clock import MARKET_UTC_OFFSET_HOURS
from wattshed.functions.labels import map_values
from wattshed.operators.revisions import top_n_per_key
from wattshed.sources.envelopes import deduplicate_responses
from wattshed.sources.market import HTTP_OK, filter_http_ok

HTTP_THROTTLED = 429
DEFAULT_CONNECTIONS = 8
REQUEST_KEYS = ["area_id", "run_id", "feed", "page_no"]
STATUS_COLUMNS = (
    "area_id bigint, run_id bigint, feed string, page_no int, "
    "outcome string, tries int, wait_seconds int, response_id bigint"
)

_REQUESTS_PER_BATCH = 256
_MARKET_ZONE = timezone(timedelta(hours=MARKET_UTC_OFFSET_HOURS))


@dataclass(frozen=True)
class FetchResponse:
    """The result of a single attempt. A ``status`` of ``None`` indicates a network failure.

    A live transport may omit ``response_id`` and ``fetched_at``; both are then generated for successful responses.
    """

    status: int | None
    body: str | None = None
    response_id: int | None = None
    fetched_at: datetime | None = None


# Takes a request's columns and the 1-based attempt number. Raising ``OSError`` also counts as a network failure.
Transport = Callable[[Mapping[str, Any], int], FetchResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and backoff settings for a request. If ``retry_on`` is set, only the listed statuses are retried."""

    max_tries: int = 5
    wait_seconds: int = 5
    growing_waits: bool = False
    retry_on: tuple[int | None, ...] | None = None
    gives_up_as: str = "failed"

    def pause_after(self, try_no: int) -> int:
        return self.wait_seconds * (try_no if self.growing_waits else 1)


DEFAULT_POLICY = RetryPolicy()
FEED_POLICIES = {
    "live_balancing": RetryPolicy(max_tries=3),
    # A missing page only leaves one hour without a curve, so skip it instead of failing the run.
    "curve_page": RetryPolicy(
        growing_waits=True, retry_on=(None, HTTP_THROTTLED), gives_up_as="skipped"
    ),
}


def fetch_requests(
    requests: DataFrame,
    transport: Transport,
    sleep_fn: Callable[[float], object] = time.sleep,
    policies: Mapping[str, RetryPolicy] = FEED_POLICIES,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Fetch each request and return one status row for it, with ``fetched_at`` and ``body`` set on success.

    Requests are distributed evenly over ``connections`` partitions and run sequentially within each, which limits
    the load on the server. Every action on the result repeats the requests, so write it out before using it.
    """
    schema = StructType.fromDDL(
        f"{STATUS_COLUMNS}, fetched_at timestamp_ntz, body string"
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                status_rows = [
                    _fetch_with_retries(
                        request,
                        transport,
                        policies.get(request["feed"], DEFAULT_POLICY),
                        sleep_fn,
                    )
                    for request in batch.slice(start, _REQUESTS_PER_BATCH).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(status_rows, arrow_schema)

    response_id = when(
        col("outcome") == "ok",
        coalesce("response_id", xxhash64(*REQUEST_KEYS, "fetched_at")),
    )
    return (
        requests.repartition(connections)
        .mapInArrow(fetch_partition, schema)
        .withColumn("response_id", response_id)
    )


def derive_fetch_status(
    responses: DataFrame, policies: Mapping[str, RetryPolicy] = FEED_POLICIES
) -> DataFrame:
    """Reconstruct the status rows that :func:`fetch_requests` returned for the successful requests in ``responses``."""

    def cumulative_backoff(policy: RetryPolicy) -> Column:
        return lit(
            [0, *accumulate(map(policy.pause_after, range(1, policy.max_tries)))]
        )

    feed_backoff = map_values(
        col("feed"),
        {feed: cumulative_backoff(policy) for feed, policy in policies.items()},
    )
    wait_seconds = get(
        coalesce(feed_backoff, cumulative_backoff(DEFAULT_POLICY)), col("attempt") - 1
    )
    return top_n_per_key(
        filter_http_ok(responses), REQUEST_KEYS, ["attempt", "response_id"]
    ).select(
        *REQUEST_KEYS,
        expr("'ok' AS outcome"),
        expr("attempt AS tries"),
        wait_seconds.alias("wait_seconds"),
        "response_id",
    )


def reconstruct_logged_requests(
    responses: DataFrame, policies: Mapping[str, RetryPolicy] = FEED_POLICIES
) -> DataFrame:
    """Group a response log by request, collecting responses into ``answers`` in attempt order.

    The number of responses per request is capped at the highest ``max_tries`` of any policy.
    """
    max_tries = max(policy.max_tries for policy in (DEFAULT_POLICY, *policies.values()))
    order_by = ["attempt", "response_id"]
    response_struct = struct(*order_by, "http_status", "fetched_at", "body")
    replayable = top_n_per_key(
        deduplicate_responses(responses), REQUEST_KEYS, order_by, n=max_tries
    )
    return replayable.groupBy(*REQUEST_KEYS).agg(
        sort_array(collect_list(response_struct)).alias("answers")
    )


def replay(request: Mapping[str, Any], try_no: int) -> FetchResponse:
    """Replay a response from :func:`reconstruct_logged_requests`, acting as a transport.

    An attempt with no logged response is treated as a network failure.
    """
    if try_no > len(request["answers"]):
        return FetchResponse(None)
    response = request["answers"][try_no - 1]
    return FetchResponse(
        response["http_status"],
        response["body"],
        response["response_id"],
        response["fetched_at"],
    )


def _fetch_with_retries(
    request: Mapping[str, Any],
    transport: Transport,
    policy: RetryPolicy,
    sleep_fn: Callable[[float], object],
) -> dict[str, Any]:
    status_row = {name: request[name] for name in REQUEST_KEYS} | {
        "outcome": policy.gives_up_as,
        "wait_seconds": 0,
    }
    for try_no in range(1, policy.max_tries + 1):
        status_row["tries"] = try_no
        try:
            response = transport(request, try_no)
        except OSError:
            response = FetchResponse(None)
        if response.status == HTTP_OK:
            fetched_at = response.fetched_at or datetime.now(_MARKET_ZONE).replace(
                tzinfo=None
            )
            return (
                status_row
                | vars(response)
                | {"outcome": "ok", "fetched_at": fetched_at}
            )
        if policy.retry_on is not None and response.status not in policy.retry_on:
            break
        backoff_seconds = policy.pause_after(try_no)
        status_row["wait_seconds"] += backoff_seconds
        sleep_fn(backoff_seconds)
    return status_row
