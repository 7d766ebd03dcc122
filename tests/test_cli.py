import pytest

from tests.support import make_ts, collect_sorted_rows
from wattshed.cli import main
from wattshed.queries import outages
from wattshed.streaming.market import PRICE_SPREADS


def test_query_command(spark, sample_dir, output_dir):
    main(["query", "daily_outage", "--input", sample_dir, "--output", output_dir])
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        outages.daily_outage(spark, sample_dir)
    )


def test_stream_command(spark, inputs, output_dir):
    input_dir = inputs(
        market_hours=[(1, "ptf", make_ts(1), 100.0), (1, "smf", make_ts(1), 130.0)]
    )
    main(["stream", "price-spreads", "--input", input_dir, "--output", output_dir])
    assert collect_sorted_rows(PRICE_SPREADS.read(spark, output_dir)) == [
        (1, make_ts(1), 100.0, 130.0, 30.0)
    ]


@pytest.mark.parametrize(
    ("command", "name"),
    [("job", "sweep-curves"), ("stream", "fetch-health"), ("query", "price_spread")],
)
def test_help_lists_available_jobs_streams_and_queries(capsys, command, name):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert name in capsys.readouterr().out
