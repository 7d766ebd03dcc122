"""Fuzz tests: randomly corrupted synthetic payloads must parse the same way as with the standard library."""

import json
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    make_ts,
    collect_sorted_rows,
    make_vendor_body,
    make_zip,
)
from wattshed.queries.intake import archive_member_catalog
from wattshed.sources import market
from wattshed.sources.envelopes import parse_envelopes
from wattshed.sources.tables import read_table

VALID_BODY = (
    '{"page":{"n":[1,2e3,true]},"items":[{"date":"2025-01-01T05:00:00+03:00","hour":"05:00","net":-12.5},null,'
    '{"note":"a \\"b\\" \\u00fc","net":40,"date":"2025-01-02T23:00:00Z","extra":[{"x":null}],"hour":7}]}'
)
JSON_FRAGMENTS = [
    *'{}[],:"\\ \t\n\x00\x0c-+.0eE/',
    "null",
    "true",
    "NaN",
    "5,",
    '"x",',
    "[],",
    "{},",
    "\ufeff",
    "",
]


def make_corrupted_body(rng):
    body = VALID_BODY
    for _ in range(rng.randrange(1, 3)):
        offset = rng.randrange(len(body) + 1)
        body = (
            body[:offset]
            + rng.choice(JSON_FRAGMENTS)
            + body[offset + rng.choice([0, 0, 1, 4]) :]
        )
    return body


def parse_json_object(body):
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def items(document):
    entries = document.get("items")
    for position, entry in enumerate(entries if isinstance(entries, list) else []):
        date_str = entry.get("date") if isinstance(entry, dict) else None
        if isinstance(date_str, str) and re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?", date_str
        ):
            try:
                yield position, datetime.fromisoformat(date_str[:19]), entry
            except ValueError:
                continue


def test_corrupted_market_bodies_match_stdlib_parser(spark, inputs):
    rng = random.Random(5)
    bodies = [make_corrupted_body(rng) for _ in range(20_000)]
    input_dir = inputs(
        market_responses=[
            (n, 1, 1, "balancing", 0, 1, make_ts(1), 200, body)
            for n, body in enumerate(bodies)
        ]
    )
    responses_df = read_table(spark, input_dir, "market_responses")
    documents = {
        n: document
        for n, body in enumerate(bodies)
        if (document := parse_json_object(body)) is not None
    }
    expected = {
        (n, position, ts): item
        for n, document in documents.items()
        for position, ts, item in items(document)
    }

    valid_ids = {
        n
        for (n,) in collect_sorted_rows(
            market.parse_valid_responses(responses_df), "response_id"
        )
    }
    assert [bodies[n] for n in valid_ids ^ documents.keys()] == []

    def extract_typed_fields(item):
        hour, net = item.get("hour"), item.get("net")
        return hour if isinstance(hour, str) else None, (
            float(net) if type(net) in (int, float) else None
        )

    key_columns = ["response_id", "position", "ts"]
    scanned_rows = collect_sorted_rows(
        market.scan_items(responses_df, ["balancing"], ["hour", "net"]),
        *key_columns,
        "hour",
        "net",
    )
    assert_same_rows(
        scanned_rows,
        [(*key, *extract_typed_fields(item)) for key, item in expected.items()],
    )
    assert_same_rows(
        collect_sorted_rows(market.scan_variant_items(responses_df), *key_columns),
        expected,
    )
    json_rows = collect_sorted_rows(
        market.entries_as_json(responses_df).filter("ts IS NOT NULL"),
        *key_columns,
        "item",
    )
    assert {row[:3]: json.loads(row[3]).keys() for row in json_rows} == {
        key: item.keys() for key, item in expected.items()
    }


def test_corrupted_archives_do_not_fail_scan(spark, inputs):
    rng = random.Random(5)
    valid_zip = make_zip(
        [
            (f"9_2025010{day}1200.json", make_vendor_body((make_ts(day), {})))
            for day in (1, 2)
        ]
    )
    archives = []
    for archive_id in range(5000):
        corrupted_zip = bytearray(valid_zip)
        for _ in range(3):
            corrupted_zip[rng.randrange(len(corrupted_zip))] = rng.choice(
                [0, 1, 8, 12, 14, 128, 255]
            )
        archives.append(
            (archive_id, 1, "ens", "9", "2025-01", make_ts(1), bytes(corrupted_zip))
        )
    catalog = collect_sorted_rows(
        archive_member_catalog(spark, inputs(forecast_archives=archives)),
        "archive_id",
        "verdict",
    )
    assert {archive_id for archive_id, _ in catalog} == set(range(5000))
    assert {verdict for _, verdict in catalog} >= {
        "usable",
        "malformed",
        "foreign",
        "unreadable",
    }


def test_oversized_body_with_type_mismatch_fails_job(spark):
    items_expr = """repeat(concat('{"net":"', repeat('x', 1000), '"},'), 135000 + CAST(id AS INT))"""
    body_df = spark.range(1, numPartitions=1).selectExpr(
        f"""concat('{{"items":[', {items_expr}, '{{"net":1}}]}}') AS body"""
    )
    with pytest.raises(PySparkException, match="too large to salvage"):
        parse_envelopes(body_df, "items", "struct<net double>").select(
            "is_object"
        ).collect()
