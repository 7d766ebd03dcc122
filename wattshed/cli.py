"""Command-line interface for running a batch job, stream or query from an input path to an output path."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from inspect import Parameter, signature

from pyspark.sql import SparkSession

from wattshed.jobs import (
    actuals,
    backfill,
    backtest,
    curves,
    forecasts,
    landing,
    market,
    notices,
    weather,
)
from wattshed.jobs.end_to_end import load_and_backtest
from wattshed.jobs.vendor_landing import fetch_vendor_runs
from wattshed.queries.catalog import all_queries
from wattshed.session import build_session
from wattshed.sinks.database import Database
from wattshed.streaming.forecasts import keep_first_price_bands, keep_latest_vintages
from wattshed.streaming.market import (
    emit_price_spreads,
    keep_direction_features,
    upsert_amounts,
    watch_fetch_health,
)
from wattshed.streaming.outages import append_new_notices, keep_daily_outage
from wattshed.streaming.runner import run_available_now, read_stream

JOBS = {
    "replay-fetches": landing.replay_fetches,
    "fetch-vendor": fetch_vendor_runs,
    "validate-responses": landing.validate_responses,
    "daily-market": market.load_daily_market,
    "hourly-market": market.load_hourly_market,
    "pass-through": market.load_pass_through,
    "backfill-market": backfill.backfill_market,
    "notices": notices.load_notices,
    "notice-responses": notices.load_notice_responses,
    "merge-actuals": actuals.merge_actuals,
    "refresh-price-features": actuals.refresh_price_features,
    "curves": curves.load_curves,
    "sweep-curves": curves.sweep_curves,
    "latest-forecasts": forecasts.load_latest_forecasts,
    "forecast-measures": forecasts.load_forecast_measures,
    "price-bands": forecasts.capture_price_bands,
    "pinned-forecasts": forecasts.load_pinned_forecasts,
    "ensembles": forecasts.load_ensembles,
    "weather": weather.load_weather,
    "backtest": backtest.run_backtest,
    "load-and-backtest": load_and_backtest,
    "export-baseline": backtest.export_baseline,
}

# Job-specific CLI options, as {job: {option: (type, help text)}}.
JOB_OPTIONS = {
    "backfill-market": {
        "instalments": (int, "number of parts to cut the backlog into"),
        "stop_after": (int, "number of parts to apply now"),
    },
    "fetch-vendor": {
        "transport": (
            pkgutil.resolve_name,
            "the function that answers a request, as module:attribute",
        ),
        "connections": (int, "number of tasks that make requests"),
    },
    **dict.fromkeys(
        ["daily-market", "hourly-market", "latest-forecasts", "notices"],
        {"until": (datetime.fromisoformat, "leave out later fetches")},
    ),
    **dict.fromkeys(
        ["backtest", "load-and-backtest"],
        {"model": (pkgutil.resolve_name, "the model to backtest, as module:attribute")},
    ),
}

# Maps each stream name to its streaming job and source table.
STREAMS = {
    "market-upsert": (upsert_amounts, "market_responses"),
    "fetch-health": (watch_fetch_health, "market_responses"),
    "price-spreads": (emit_price_spreads, "market_hours"),
    "direction-features": (keep_direction_features, "market_hours"),
    "new-notices": (append_new_notices, "outage_notices"),
    "daily-outage": (keep_daily_outage, "outage_notices"),
    "price-bands": (keep_first_price_bands, "vendor_responses"),
    "latest-vintages": (keep_latest_vintages, "forecast_vintages"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv`` by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {
        name: getattr(args, name)
        for name in JOB_OPTIONS.get(args.name, {})
        if name in args
    }
    JOBS[args.name](spark, args.input, args.output, **job_kwargs)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job, source_table = STREAMS[args.name]
    writer = job(
        read_stream(spark, args.input, source_table, args.files_per_batch), args.output
    )
    if args.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = all_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    market.publish_hourly_market(
        spark, args.input, Database(args.url, max_connections=args.connections)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, job_parser in _add_subcommands(
        subparsers.add_parser("job", help="run a batch job"), JOBS, _run_job
    ).items():
        job_parser.add_argument(
            "--output", required=True, help="folder of the tables to maintain"
        )
        for option, (arg_type, help_text) in JOB_OPTIONS.get(name, {}).items():
            flag = f"--{option.replace('_', '-')}"
            default = signature(JOBS[name]).parameters[option].default
            job_parser.add_argument(
                flag,
                type=arg_type,
                help=help_text,
                default=argparse.SUPPRESS,
                required=default is Parameter.empty,
            )

    stream_jobs = {name: job for name, (job, _) in STREAMS.items()}
    for stream_parser in _add_subcommands(
        subparsers.add_parser("stream", help="run a stream"), stream_jobs, _run_stream
    ).values():
        stream_parser.add_argument(
            "--output",
            required=True,
            help="folder of the table to maintain and its checkpoint",
        )
        stream_parser.add_argument("--files-per-batch", type=int, default=1000)
        stream_parser.add_argument(
            "--follow",
            action="store_true",
            help="keep running instead of stopping when caught up",
        )

    query_command = subparsers.add_parser("query", help="compute a dataset or report")
    for query_parser in _add_subcommands(
        query_command, all_queries(), _run_query
    ).values():
        query_parser.add_argument(
            "--output",
            help="new Parquet folder for the result; without it the first rows are shown",
        )

    publish_parser = _configure_command(
        subparsers.add_parser(
            "publish", help="publish the hourly tables to a database"
        ),
        _publish,
    )
    publish_parser.add_argument("--url", required=True, help="JDBC URL")
    publish_parser.add_argument(
        "--connections", type=int, default=8, help="most connections per table"
    )
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable],
    handler: Callable,
) -> dict[str, argparse.ArgumentParser]:
    """Add one subcommand per function, using the first line of its docstring as the help text."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    help_texts = {
        name: function.__doc__.partition("\n")[0].replace("``", "")
        for name, function in functions.items()
    }
    return {
        name: _configure_command(
            subparsers.add_parser(name, help=text, description=text), handler
        )
        for name, text in help_texts.items()
    }


def _configure_command(
    parser: argparse.ArgumentParser, handler: Callable
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.set_defaults(run=handler)
    return parser
