"""Pharmacy claims analytics on Apache Spark."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from rxtally.datasets import CLAIMS, INPUT_DATASETS, PHARMACIES
from rxtally.plans import reports
from rxtally.plans.intake import ingest_datasets
from rxtally.plans.upserts import ClaimStore
from rxtally.queries import catalog
from rxtally.session import start_session
from rxtally.sources.deliveries import FolderSource, standard_folders
from rxtally.sources.records import ReadOptions
from rxtally.storage.publishing import publish_table
from rxtally.storage.scratch import cleanup_scratch
from rxtally.streaming.events import (
    ClaimStatusStream,
    DistinctEventsStream,
    PriceAlertsStream,
)
from rxtally.streaming.files import FileIngestStream
from rxtally.streaming.job import StreamJob, monitor_queries
from rxtally.streaming.on_time import DailyChainTotalsStream, RevertMatchesStream
from rxtally.streaming.reports import MetricsStream, QuantitiesStream, TopChainsStream

_REPORT_COMMANDS = {
    "metrics": (
        reports.METRICS,
        "write fills, prices and reverts per pharmacy and drug",
    ),
    "recommend": (reports.TOP_CHAINS, "write the two cheapest chains per drug"),
    "common": (reports.QUANTITIES, "write each drug's quantities, most frequent first"),
}
_EVENT_STREAMS = {
    "metrics": MetricsStream,
    "quantities": QuantitiesStream,
    "distinct-events": DistinctEventsStream,
    "revert-matches": RevertMatchesStream,
    "claim-status": ClaimStatusStream,
}
_CHAIN_STREAMS = {
    "top-chains": TopChainsStream,
    "daily-chain-totals": DailyChainTotalsStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxtally").setLevel(logging.INFO)
    spark = start_session(f"rxtally {args.command}")
    # PySpark's SIGINT handler calls into the JVM, which fails while another JVM call is blocking.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        return args.run(spark, args) or 0
    except KeyboardInterrupt:
        return 128 + signal.SIGINT
    finally:
        cleanup_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rxtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable, reads_files: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=True, metavar="DIR", help="folder for results"
        )
        if reads_files:
            _add_input_arguments(subparser)
        return subparser

    add_command(
        "validate", "check that all three datasets have valid records", _run_validation
    )
    report_parsers = {
        name: add_command(name, summary, _report)
        for name, (_, summary) in _REPORT_COMMANDS.items()
    }
    report_parsers["all"] = add_command(
        "all", "write all three reports from one pass over the files", _run_all_reports
    )
    report_parsers["metrics"].add_argument(
        "--listed-only", action="store_true", help="skip unlisted pharmacies"
    )
    for report_parser in report_parsers.values():
        report_parser.add_argument(
            "--parts", type=int, help="JSON arrays per report (default: by size)"
        )

    add_command(
        "merge-claims", "upsert claim files into the stored claims table", _merge_claims
    )

    stream_parser = add_command(
        "stream",
        "ingest new event files and bring a stored table up to date",
        _run_stream,
    )
    stream_parser.add_argument(
        "job", choices=["ingest", *_EVENT_STREAMS, *_CHAIN_STREAMS, "price-alerts"]
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )
    stream_parser.add_argument(
        "--history",
        nargs="+",
        metavar="DIR",
        help="claim files that set the usual prices",
    )

    query_parser = add_command(
        "query",
        "run a named query and write its result as Parquet",
        _run_query,
        reads_files=False,
    )
    query_parser.add_argument(
        "name", choices=catalog(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--tables", required=True, metavar="DIR", help="folder of the Parquet tables"
    )
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="cut-off date, for queries that have one",
    )

    subparsers.add_parser("list", help="list the named queries")
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("input")
    list_kwargs = {"nargs": "+", "action": "extend", "default": []}
    group.add_argument(
        "--input",
        metavar="DIR",
        help="holds pharmacies/, claims/ and reverts/",
        **list_kwargs,
    )
    for dataset in INPUT_DATASETS:
        group.add_argument(
            f"--{dataset.name}",
            metavar="DIR",
            help=f"holds {dataset.name} files",
            **list_kwargs,
        )
    group.add_argument(
        "--time-format",
        metavar="PATTERN",
        help="accepted besides ISO 8601",
        **list_kwargs,
    )
    group.add_argument(
        "--null-token", metavar="TEXT", help="stands for a missing value", **list_kwargs
    )
    group.add_argument(
        "--strip-leading-zeros",
        action="store_true",
        help="spell npi and ndc as numbers",
    )


def _build_input_source(spark: SparkSession, args: argparse.Namespace) -> FolderSource:
    folders = {
        name: paths + getattr(args, name)
        for name, paths in standard_folders(*args.input).items()
    }
    if not any(folders.values()):
        raise SystemExit(
            "Name the input with --input, or with --pharmacies, --claims and --reverts."
        )
    options = ReadOptions(
        tuple(args.time_format), tuple(args.null_token), args.strip_leading_zeros
    )
    return FolderSource(spark, folders, options)


def _run_validation(spark: SparkSession, args: argparse.Namespace) -> int:
    return (
        0
        if reports.validate_inputs(_build_input_source(spark, args), args.output)
        .first()
        .passed
        else 1
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    report, _ = _REPORT_COMMANDS[args.command]
    if report is reports.METRICS and args.listed_only:
        report = reports.LISTED_METRICS
    reports.run_report(
        report, _build_input_source(spark, args), args.output, args.parts
    )


def _run_all_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    reports.run_all(_build_input_source(spark, args), args.output, args.parts)


def _merge_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    ClaimStore(spark, f"{args.output}/claim_store").merge_files(
        _build_input_source(spark, args)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _build_input_source(spark, args)
    ingest = FileIngestStream(spark, f"{args.output}/ingest", source.options)
    downstream_jobs = [] if args.job == "ingest" else [_build_stream_job(source, args)]
    if args.every:
        poll_seconds = _interval_to_seconds(spark, args.every)
        ingest.drain_folders(source)
        queries = [
            query
            for job in downstream_jobs
            for query in job.start(*ingest.inputs_for(job), processingTime=args.every)
        ]
        monitor_queries(queries, lambda: ingest.drain_folders(source), poll_seconds)
    else:
        ingest.drain_folders(source)
        for job in downstream_jobs:
            job.drain(*ingest.inputs_for(job))


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    return spark.sql(
        "SELECT unix_millis(timestamp_seconds(0) + CAST(? AS interval)) / 1000",
        [interval],
    ).first()[0]


def _build_stream_job(source: FolderSource, args: argparse.Namespace) -> StreamJob:
    spark = source.spark
    path = f"{args.output}/{args.job}"
    if args.job in _EVENT_STREAMS:
        return _EVENT_STREAMS[args.job](spark, path)
    if args.job in _CHAIN_STREAMS:
        pharmacies_df = ingest_datasets(source, [PHARMACIES], f"{path}/intake").valid(
            PHARMACIES
        )
        return _CHAIN_STREAMS[args.job](spark, path, pharmacies_df)
    if not args.history:
        raise SystemExit("price-alerts needs --history.")
    history_source = FolderSource(spark, {CLAIMS.name: args.history}, source.options)
    return PriceAlertsStream(
        spark,
        path,
        ingest_datasets(history_source, [CLAIMS], f"{path}/intake").valid(CLAIMS),
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = catalog()[args.name]
    parameters = inspect.signature(query).parameters
    if args.as_of and "as_of" not in parameters:
        raise SystemExit(f"{args.name} has no cut-off date.")
    cli_options = {"output_dir": args.output, "as_of": args.as_of}
    query_kwargs = {
        name: value
        for name, value in cli_options.items()
        if value and name in parameters
    }
    publish_table(
        query(spark, args.tables, **query_kwargs), args.output, f"{args.name}.parquet"
    )
