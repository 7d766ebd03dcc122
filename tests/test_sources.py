"""Test fetching payloads and reading them from tables and files. The corrupt response bodies are synthetic."""

import io
import json
import os
from http.client import IncompleteRead
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from tests.support import (
    assert_same_rows,
    make_ts,
    make_market_body,
    collect_sorted_rows,
)
from wattshed.jobs.landing import (
    FETCH_STATUS,
    LANDED_RESPONSES,
    QUARANTINED_ENTRIES,
    QUARANTINED_RESPONSES,
    fetch_and_land,
    validate_responses,
)
from wattshed.plans.market import get_latest_rows
from wattshed.plans.requests import market_request_plan
from wattshed.queries import market
from wattshed.sources import files
from wattshed.sources.envelopes import parse_envelopes
from wattshed.sources.fetch import FetchResponse
from wattshed.sources.tables import SCHEMAS
from wattshed.sources.transport import HttpTransport


def test_only_single_complete_json_object_is_well_formed(spark):
    valid_bodies = ["{}", ' {"items": [1]}\n', '{"items": 3, "checksum": 1}']
    invalid_bodies = [
        None,
        "",
        "[]",
        "1",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": NaN}',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": 01}',
    ]
    parsed_df = parse_envelopes(
        spark.createDataFrame(
            [(body,) for body in valid_bodies + invalid_bodies], "body string"
        ),
        "items",
        "variant",
    )
    assert dict(collect_sorted_rows(parsed_df, "body", "is_object")) == dict.fromkeys(
        valid_bodies, True
    ) | dict.fromkeys(invalid_bodies, False)


def test_fetch_and_land_retries_only_failed_requests(spark, output_dir):
    requests_df = market_request_plan(
        spark.createDataFrame(
            [(1, 1, "hourly_market", make_ts(9, 6))], SCHEMAS["load_runs"]
        )
    )
    response_ids = {
        "realtime_generation": 1,
        "realtime_consumption": 2,
        "marginal_price": 3,
        "market_messages": 4,
    }
    body = make_market_body((make_ts(8), {"systemMarginalPrice": 42}))
    fetched_at = make_ts(9, 9)

    def flaky_transport(request, attempt):
        if request["feed"] == "marginal_price" or attempt == 1:
            raise ConnectionResetError
        return FetchResponse(200, "{}", response_ids[request["feed"]], fetched_at)

    def healthy_transport(request, attempt):
        assert (
            request["feed"] == "marginal_price"
            and request["window_start"] == "2025-01-02T00:00:00+03:00"
        )
        return FetchResponse(200, body)

    def read_fetch_status():
        return collect_sorted_rows(
            FETCH_STATUS.read(spark, output_dir), "outcome", "tries", "wait_seconds"
        )

    fetch_and_land(requests_df, flaky_transport, output_dir, wait=lambda seconds: None)
    assert read_fetch_status() == [("failed", 5, 25), *[("ok", 2, 5)] * 3]
    fetch_and_land(requests_df, healthy_transport, output_dir)
    assert read_fetch_status() == [("ok", 1, 0), *[("ok", 2, 5)] * 3]
    assert collect_sorted_rows(market.marginal_price(spark, output_dir)) == [
        (1, make_ts(8), 42.0)
    ]


def test_backfill_uses_all_connections_and_lands_exactly_once_after_restart(
    spark, output_dir, stopping_after
):
    requests_df = market_request_plan(
        spark.createDataFrame([(1, 1, "curves", make_ts(9, 6))], SCHEMAS["load_runs"])
    )

    def echo_partition_id(request, attempt):
        return FetchResponse(
            200 if attempt == 3 else 429, str(TaskContext.get().partitionId())
        )

    with stopping_after(1):
        fetch_and_land(
            requests_df,
            echo_partition_id,
            output_dir,
            wait=lambda seconds: None,
            connections=6,
        )
    fetch_and_land(
        requests_df, echo_partition_id, output_dir, wait=lambda seconds: None
    )

    landed_df = LANDED_RESPONSES.read(spark, output_dir)
    assert collect_sorted_rows(landed_df.groupBy("body").count()) == [
        (str(partition_id), 4) for partition_id in range(6)
    ]
    assert (
        collect_sorted_rows(
            FETCH_STATUS.read(spark, output_dir), "outcome", "tries", "wait_seconds"
        )
        == [("ok", 3, 15)] * 24
    )


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (None, FetchResponse(200, "{}")),
        (HTTPError("", 429, "", {}, None), FetchResponse(429)),
        (IncompleteRead(b""), FetchResponse(None)),
        (TimeoutError(), FetchResponse(None)),
    ],
)
def test_http_transport_posts_date_range_and_reports_failures(
    monkeypatch, failure, answer
):
    def fake_urlopen(http_request, timeout):
        assert http_request.full_url == "https://market.invalid/7/prices"
        assert json.loads(http_request.data) == {
            "startDate": "from",
            "endDate": "to",
            "region": "north",
        }
        if failure:
            raise failure
        return addinfourl(io.BytesIO(b"{}"), {}, http_request.full_url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    urls = {"prices": "https://market.invalid/{area_id}/prices"}
    parameters = {"prices": {"region": "north"}}
    request = {
        "area_id": 7,
        "feed": "prices",
        "window_start": "from",
        "window_end": "to",
    }
    assert HttpTransport(urls, parameters=parameters)(request, 1) == answer


def test_quarantine_preserves_raw_bodies_and_deduplicates(spark, inputs, output_dir):
    responses = [
        (200, '{"items": [{"date": "2025-01-01T00:00:00"}, {"date": "soon"}, null]}'),
        (200, ' {"items": ['),
        (503, "{ }"),
        (None, None),
    ]
    rows = [
        (n, 1, 1, "balancing", 0, 1, make_ts(1), *response)
        for n, response in enumerate(responses)
    ]
    input_dir = inputs(market_responses=rows * 2)
    for _ in range(2):
        validate_responses(spark, input_dir, output_dir)
    quarantined_responses = collect_sorted_rows(
        QUARANTINED_RESPONSES.read(spark, output_dir), "http_status", "body"
    )
    assert_same_rows(quarantined_responses, responses[1:])
    quarantined_entries = collect_sorted_rows(
        QUARANTINED_ENTRIES.read(spark, output_dir), "response_id", "position", "entry"
    )
    assert quarantined_entries == [(0, 1, '{"date":"soon"}'), (0, 2, "null")]
