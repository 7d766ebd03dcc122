"""Ingest market responses: fetch them, write them to the landing table and quarantine invalid data."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from wattshed.operators.revisions import anti_join_null_safe
from wattshed.plans.quality import judge_responses
from wattshed.sinks.table import PARTITION_BY_AREA, Table, partition_by_day
from wattshed.sources import fetch
from wattshed.sources.market import HTTP_OK
from wattshed.sources.tables import SCHEMAS, read_table
from wattshed.workspace import cached, run_concurrently, scratch_tables

# The name and schema match the source table, so a fetch's output directory can be used as input to the market loads.
LANDED_RESPONSES = Table(
    "market_responses.parquet",
    SCHEMAS["market_responses"],
    partition_by_day("fetched_at"),
)
FETCH_STATUS = Table("fetch_status", fetch.STATUS_COLUMNS, PARTITION_BY_AREA)

VERDICTS = Table(
    "response_verdicts",
    "response_id bigint, area_id bigint, feed string, verdict string, n_entries bigint, n_items bigint, "
    "n_hours bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, fetched_at timestamp_ntz",
    partition_by_day("fetched_at"),
)
QUARANTINED_RESPONSES = Table(
    "quarantined_responses",
    f"{SCHEMAS['market_responses']}, verdict string",
    partition_by_day("fetched_at"),
)
QUARANTINED_ENTRIES = Table(
    "quarantined_entries",
    "response_id bigint, position int, entry string, fetched_at timestamp_ntz",
    partition_by_day("fetched_at"),
)


def fetch_and_land(
    requests: DataFrame,
    transport: fetch.Transport,
    output_dir: str,
    wait: Callable[[float], object] = time.sleep,
    connections: int = fetch.DEFAULT_CONNECTIONS,
) -> None:
    """Fetch requests that have no landed response, using ``connections`` tasks, and upsert a status row for each.

    Bodies are written before statuses. If the job stops in between, the next run derives the statuses from the bodies.
    """
    spark = requests.sparkSession
    succeeded = col("outcome") == "ok"
    landing_table = LANDED_RESPONSES.open(spark, output_dir)
    status_table = FETCH_STATUS.open(spark, output_dir)
    landed_status = fetch.derive_fetch_status(landing_table.read())
    unrecorded_status = anti_join_null_safe(
        landed_status, status_table.read().filter(succeeded), fetch.REQUEST_KEYS
    )
    pending_requests = anti_join_null_safe(requests, landed_status, fetch.REQUEST_KEYS)
    with scratch_tables(spark) as stage:
        # Materialize immediately so that neither reuse below nor executor loss sends the requests again.
        fetched = stage(
            fetch.fetch_requests(
                pending_requests, transport, wait, connections=connections
            )
        )
        landing_table.append(
            fetched.filter(succeeded).withColumns(
                {"attempt": col("tries"), "http_status": lit(HTTP_OK)}
            )
        )
        status_table.replace(
            FETCH_STATUS.conform(fetched).unionByName(unrecorded_status),
            fetch.REQUEST_KEYS,
        )


def replay_fetches(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Replay logged requests through the retry policies, without network calls or retry delays."""
    requests = fetch.reconstruct_logged_requests(
        read_table(spark, input_dir, "market_responses")
    )
    fetch_and_land(requests, fetch.replay, output_dir, wait=lambda seconds: None)


def validate_responses(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Store each response's validation result; quarantine failed or malformed responses and undated entries."""
    with cached(
        judge_responses(read_table(spark, input_dir, "market_responses"))
    ) as validated:
        rejected_responses = validated.filter(~col("is_good")).withColumnRenamed(
            "rejected_body", "body"
        )
        undated_entries = validated.select(
            "response_id", "fetched_at", inline("undated")
        )
        run_concurrently(
            spark,
            [
                lambda: VERDICTS.open(spark, output_dir).insert_new(
                    validated, ["response_id"]
                ),
                lambda: QUARANTINED_RESPONSES.open(spark, output_dir).insert_new(
                    rejected_responses, ["response_id"]
                ),
                lambda: QUARANTINED_ENTRIES.open(spark, output_dir).insert_new(
                    undated_entries, ["response_id", "position"]
                ),
            ],
        )
