"""Test that each stream converges to its batch equivalent, regardless of how rows arrive or when it restarts."""

import os
import time
from pathlib import Path

import pytest

from tests.support import make_ts, list_data_files, collect_sorted_rows, write_rows
from wattshed.cli import STREAMS
from wattshed.sources.tables import table_path
from wattshed.streaming import market, outages
from wattshed.streaming.runner import run_available_now, read_stream


@pytest.fixture
def deliver(spark, tmp_path, output_dir):
    """Return a function that writes each batch of rows to a new file, then runs the named stream until caught up."""

    def write_and_run(stream_name, *batches):
        job, source_table = STREAMS[stream_name]
        source_dir = Path(table_path(tmp_path, source_table))
        source_dir.mkdir(exist_ok=True)
        for rows in batches:
            write_rows(
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
                source_table,
                rows,
            )
        run_available_now(
            job(
                read_stream(spark, str(tmp_path), source_table, files_per_batch=1),
                output_dir,
            )
        )

    return write_and_run


def test_open_ended_notice_deletes_daily_rows_of_superseded_notice(
    spark, output_dir, deliver
):
    def ingest_notice_and_read_outages(end):
        deliver(
            "daily-outage",
            [
                (
                    1,
                    make_ts(1),
                    "Owner",
                    "Plant",
                    "A",
                    make_ts(1).isoformat(),
                    end,
                    100.0,
                    20.0,
                    "",
                )
            ],
        )
        return collect_sorted_rows(
            outages.DAILY_OUTAGE.read(spark, output_dir), "failure_mw"
        )

    assert ingest_notice_and_read_outages(make_ts(2).isoformat()) == [(80.0,), (80.0,)]
    assert ingest_notice_and_read_outages(None) == []


def test_file_with_old_mtime_in_new_partition_is_processed(spark, tmp_path, output_dir):
    source_dir = Path(table_path(tmp_path, "market_hours"))
    source_dir.mkdir()
    query = market.emit_price_spreads(
        read_stream(spark, str(tmp_path), "market_hours"), output_dir
    ).start()
    try:
        for feed, days_old in (("ptf", 0), ("smf", 400)):
            staging_dir = source_dir / f"_{feed}"
            staging_dir.mkdir()
            write_rows(
                staging_dir / "0.parquet", "market_hours", [(1, feed, make_ts(1), 5.0)]
            )
            os.utime(staging_dir / "0.parquet", (0, time.time() - days_old * 86400))
            staging_dir.rename(source_dir / f"delivery={feed}")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(market.PRICE_SPREADS.read(spark, output_dir)) == [
        (1, make_ts(1), 5.0, 5.0, 0.0)
    ]


def test_read_stream_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), "market_hours")


def test_unmatched_price_is_buffered_in_table_until_spread_is_emitted(
    spark, output_dir, deliver
):
    def ingest_and_read_unmatched(*rows):
        deliver("price-spreads", rows)
        return collect_sorted_rows(market.UNMATCHED_PRICES.read(spark, output_dir))

    first = (1, "ptf", make_ts(1), 100.0)
    second = (1, "ptf", make_ts(2), 90.0)
    assert ingest_and_read_unmatched(first, second) == [first, second]
    assert (
        ingest_and_read_unmatched((1, "smf", make_ts(1), 120.0))
        == ingest_and_read_unmatched(first)
        == [second]
    )
    assert not any(Path(output_dir).glob("_checkpoints/*/state"))


def test_duplicate_or_superseded_notice_does_not_rewrite_files(output_dir, deliver):
    start = make_ts(1).isoformat()
    longer, shorter = (
        (
            1,
            make_ts(1),
            "Owner",
            "Plant",
            "A",
            start,
            make_ts(day).isoformat(),
            9.0,
            2.0,
            "",
        )
        for day in (3, 2)
    )
    deliver("daily-outage", [longer])
    files_before = list_data_files(output_dir)
    deliver("daily-outage", [longer, shorter])
    assert list_data_files(output_dir) == files_before
