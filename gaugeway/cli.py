"""Run the sensor relay's jobs and queries. Each job's options map to its function parameters."""

from __future__ import annotations

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import is_dataclass
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from gaugeway.jobs import (
    archive,
    backfill,
    compression,
    forwarding,
    message_log,
    protobuf_files,
    retraction,
    rollups,
    route_history,
)
from gaugeway.plans.catalog import QUERIES
from gaugeway.session import get_session
from gaugeway.sketches.heavy_topics import start_heavy_topics
from gaugeway.sources.inputs import read_validated_input
from gaugeway.streaming.alerts import start_range_alerts, start_silence_alerts
from gaugeway.streaming.broadcast import start_broadcast
from gaugeway.streaming.gateway import LogPaths, start_gateway
from gaugeway.streaming.hourly import start_close_hours
from gaugeway.streaming.ingestion import start_ingestion
from gaugeway.streaming.matching import start_dedup, start_hop_latency
from gaugeway.streaming.metrics import start_gateway_metrics, start_status_counters
from gaugeway.streaming.publisher import start_publisher
from gaugeway.streaming.relay import start_relay
from gaugeway.streaming.runner import DRAIN_SECONDS, StreamJob
from gaugeway.streaming.sessions import start_subscriber_sessions

JOBS: dict[str, Callable[..., Any]] = {
    "publish": start_publisher,
    "ingest": start_ingestion,
    "gateway": start_gateway,
    "relay": start_relay,
    "broadcast": start_broadcast,
    "backfill": backfill.backfill_relay,
    "load-files": message_log.load_message_files,
    "route": message_log.route_topic_filters,
    "compact": message_log.compact_message_log,
    "protobuf-to-json": message_log.protobuf_to_json,
    "export-protobuf": protobuf_files.export_protobuf_files,
    "archive": archive.archive_readings,
    "replay-quarantine": archive.replay_quarantine,
    "retry-sends": forwarding.retry_failed_sends,
    "upsert-latest": rollups.upsert_latest_readings,
    "merge-rollup": rollups.merge_hourly_rollup,
    "store-readings": retraction.store_readings,
    "apply-verdicts": retraction.apply_verdicts,
    "route-history": route_history.merge_route_history,
    "compress": compression.compress_readings,
    "status-counters": start_status_counters,
    "gateway-metrics": start_gateway_metrics,
    "sessions": start_subscriber_sessions,
    "dedup": start_dedup,
    "hop-latency": start_hop_latency,
    "close-hours": start_close_hours,
    "silence-alerts": start_silence_alerts,
    "range-alerts": start_range_alerts,
    "heavy-topics": start_heavy_topics,
}

# Maps a job's DataFrame parameter name to the input table it is read as.
_INPUT_TABLES = {
    "messages": "broker_messages",
    "wire_requests": "wire_requests",
    "readings": "sensor_readings",
    "requests": "gateway_requests",
    "inspections": "sensor_inspections",
    "filters": "topic_filters",
    "outages": "link_outages",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = spark or get_session(f"gaugeway {options.command}")
    if options.command == "query":
        result_df = QUERIES[options.name](spark, options.data)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=False)
        return

    job_result = _call_with_options(JOBS[options.command], spark, options)
    if isinstance(job_result, StreamJob):
        await_job_termination(job_result, options.drain_seconds)
    elif job_result:
        print(*job_result, sep="\n")


def await_job_termination(job: StreamJob, deadline: float) -> None:
    """Wait for a streaming job, and stop it gracefully on SIGINT or SIGTERM."""
    stop_event = threading.Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in stop_signals
    }
    try:
        job_future = ThreadPoolExecutor(1).submit(job.wait)
        job_future.add_done_callback(lambda _: stop_event.set())
        stop_event.wait()
        if job_future.done():
            job_future.result()
        else:
            job.stop(deadline)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeway", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query on a data folder.",
        epilog="\n".join(
            f"{name:28}{_docstring_summary(function)}"
            for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with a <table>.parquet per input"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; by default, show some rows"
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        _add_options(job_parser, job)
        if get_type_hints(job)["return"] is StreamJob:
            job_parser.add_argument(
                "--drain-seconds", type=float, default=DRAIN_SECONDS
            )
    return parser


def _docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_options(parser: argparse.ArgumentParser, function: Callable[..., Any]) -> None:
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        param_type = (*get_args(hints[name]), hints[name])[0]
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif hints[name] == LogPaths:
            parser.add_argument(
                flag, type=_parse_logs_option, metavar="PATH | NAME=PATH,..."
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is not parameter.empty:
            default = parameter.default
            parser.add_argument(
                flag, type=param_type, default=default, help=f"default: {default}"
            )
        elif param_type is not SparkSession:
            parser.add_argument(flag, required=True, metavar="PATH")


def _parse_logs_option(option: str) -> LogPaths:
    if not option.partition("=")[0].isidentifier() or "=" not in option:
        return option
    return dict(entry.split("=", 1) for entry in option.split(","))


def _call_with_options(
    function: Callable[..., Any], spark: SparkSession, options: argparse.Namespace
) -> Any:
    def resolve_argument(name: str, param_type: Any) -> Any:
        if param_type is SparkSession:
            return spark
        if param_type is DataFrame:
            return read_validated_input(
                spark, getattr(options, name), _INPUT_TABLES[name]
            )
        return (
            _call_with_options(param_type, spark, options)
            if is_dataclass(param_type)
            else getattr(options, name)
        )

    hints = get_type_hints(function)
    parameters = inspect.signature(function).parameters
    return function(
        **{name: resolve_argument(name, hints[name]) for name in parameters}
    )
