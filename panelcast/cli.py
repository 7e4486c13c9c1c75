"""Command-line interface: ``python -m panelcast list | run | stream``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from panelcast.jobs import JOBS
from panelcast.plans.estimate import Estimate
from panelcast.plans.quarterly import RESULTS, REVIEWS
from panelcast.session import build_session
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.outputs import Outputs, write_table
from panelcast.sources.schemas import SchemaError
from panelcast.streaming.alerts import PriceAlerts
from panelcast.streaming.monitors import ArrivalWindows, OutletStatus, UploadStatus
from panelcast.streaming.read_in import ObservedFactStream
from panelcast.streaming.uploads import await_all, read_uploads

# Jobs that write their own result table. Any other job's result is written as a report.
SELF_WRITING_JOBS = {table.name for table in [*RESULTS, *REVIEWS]} | {
    "quarterly_run",
    "delivery_upsert",
    "gap_filled_fact",
    "multi_market_projection",
    "sku_match_model",
    "projection_model_search",
}

# Streaming job name -> (factory that takes an estimate and an output directory, input feeds).
STREAMS = {
    "observed_fact": (ObservedFactStream, ["province_feed", "city_feed_lines"]),
    "price_alerts": (PriceAlerts, ["province_feed"]),
    "upload_status": (
        lambda estimate, path: UploadStatus(estimate.spark, path),
        ["city_feed_lines"],
    ),
    "arrival_windows": (
        lambda estimate, path: ArrivalWindows(estimate.spark, path),
        ["province_feed"],
    ),
    "outlet_status": (
        lambda estimate, path: OutletStatus(estimate.spark, path, estimate.settings),
        ["province_feed"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:27} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_json(args.settings.read_text(encoding="utf-8"))
            if args.settings
            else DEFAULT_SETTINGS
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"--settings: {error}")
    if args.command == "run" and (
        unknown_options := dict(args.option).keys() - _get_job_parameters(args.job)
    ):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    try:
        args.action(build_session(args.master), args, settings)
    except SchemaError as error:
        parser.exit(1, f"Bad input: {error}\n")


def _run_job(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    common_kwargs = {"output_dir": args.output, "settings": settings}
    job_kwargs = {
        name: value
        for name, value in common_kwargs.items()
        if name in _get_job_parameters(args.job)
    }
    result = JOBS[args.job](spark, args.input, **job_kwargs, **dict(args.option))
    if args.job not in SELF_WRITING_JOBS:
        result = write_table(result, Outputs(args.output).path("reports", args.job))
    result.show(truncate=False)


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    job_factory, feeds = STREAMS[args.job]
    job = job_factory(
        Estimate.of(spark, args.input, settings),
        Outputs(args.output).path("streams", args.job),
    )
    uploads = [
        read_uploads(spark, f"{args.uploads}/{feed}", feed, args.files_per_batch)
        for feed in feeds
    ]
    await_all(job.start(*uploads, interval=args.interval))
    job.read().show(truncate=False)


def _get_job_parameters(job_name: str) -> set[str]:
    return set(inspect.signature(JOBS[job_name]).parameters)


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    base_parser.add_argument(
        "--output", required=True, help="folder below which all results are written"
    )
    base_parser.add_argument(
        "--settings",
        type=Path,
        help="JSON file with the settings that differ from the defaults",
    )
    base_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="panelcast", description="Estimate a drug market from a panel of outlets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[base_parser], help="run a batch job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as resume=true",
    )
    run_parser.set_defaults(action=_run_job)

    stream_parser = subparsers.add_parser(
        "stream", parents=[base_parser], help="run a streaming job"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--uploads",
        required=True,
        help="folder with a subfolder of Parquet uploads per feed",
    )
    stream_parser.add_argument(
        "--interval",
        help='poll this often, such as "5 minutes"; without it, catch up and end',
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(action=_run_stream)
    return parser
