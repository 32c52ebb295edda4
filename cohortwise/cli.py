"""Command-line interface. Each command wraps a function and exposes its parameters as options."""

import argparse
import inspect
import logging
import os
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cohortwise.errors import CohortwiseError, ConfigurationError
from cohortwise.jobs import (
    ads,
    explorer,
    landing,
    overviews,
    price_repair,
    reviews,
    segments,
    users,
)
from cohortwise.plans.catalog import get_all_queries
from cohortwise.session import get_session
from cohortwise.sources.database import Database
from cohortwise.sources.files import write_csv, write_json_lines, write_parquet
from cohortwise.streaming import ads as live_ads
from cohortwise.streaming import reviews as live_reviews
from cohortwise.streaming import segments as live_segments
from cohortwise.streaming.runner import TriggerConfig, StreamJob

JOBS = {
    "check-landing": landing.check_landing,
    "load-clicks": landing.load_clicks,
    "load-displays": landing.load_displays,
    "daily-ad-report": landing.write_daily_ad_report,
    "ad-report": ads.write_ad_report,
    "merge-delivery": ads.merge_delivery,
    "describe-ads": overviews.describe_ads,
    "display-features": users.build_display_features,
    "impression-features": users.build_impression_features,
    "compare-user-models": users.compare_user_models,
    "train-user-model": users.train_user_model,
    "refine-user-model": users.refine_user_model,
    "score-users": users.score_users,
    "segment-users": users.segment_users,
    "segment-summary": segments.export_segment_summary,
    "describe-segments": overviews.describe_segments,
    "best-audience": segments.export_best_audience,
    "start-segment-table": segments.start_segment_table,
    "upsert-segments": segments.upsert_segments,
    "export-segments": segments.export_segments,
    "load-database": segments.load_csv_to_database,
    "repair-reviews": price_repair.repair_reviews,
    "review-features": reviews.build_review_features,
    "segment-reviews": reviews.segment_reviews,
    "segment-review-lines": reviews.segment_review_lines,
    "compare-review-models": reviews.compare_review_models,
    "label-reviews": reviews.label_new_reviews,
    "load-uploads": explorer.load_uploads,
    "open-profiles": explorer.open_profile_report,
    "describe-clusters": explorer.describe_clusters,
    "search-reviews": explorer.search_reviews,
    "export-cluster": explorer.export_cluster,
    "list-expired": overviews.list_expired,
}

STREAMS = {
    "ad-stats": live_ads.start_ad_stats,
    "ctr-monitor": live_ads.start_ctr_monitor,
    "deduplicate": live_ads.start_deduplication,
    "attribute": live_ads.start_attribution,
    "score-users": live_segments.start_scoring,
    "refresh-model": live_segments.start_model_refresh,
    "segment-ctr": live_segments.start_segment_ctr,
    "repair-reviews": live_reviews.start_price_repair,
}

WRITERS = {"parquet": write_parquet, "csv": write_csv, "jsonl": write_json_lines}
MAX_DISPLAY_ROWS = 50
MAX_COLUMN_WIDTH = 80


def _add_throughput_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch", type=int, help="default: 16 MB for each core"
    )
    parser.add_argument(
        "--interval", help='such as "1 minute"; default: end when caught up'
    )
    parser.add_argument(
        "--partitions", type=int, help="default: spark.sql.shuffle.partitions"
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="JDBC URL")
    parser.add_argument("--user")
    parser.add_argument(
        "--password-env", help="the environment variable that holds the password"
    )
    parser.add_argument(
        "--property", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )


def _build_database(args: argparse.Namespace) -> Database:
    properties = dict(args.property)
    if args.user:
        properties["user"] = args.user
    if args.password_env:
        if args.password_env not in os.environ:
            raise ConfigurationError(
                f"the environment variable {args.password_env} is not set"
            )
        properties["password"] = os.environ[args.password_env]
    return Database(args.url, properties)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    param_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    converter = date.fromisoformat if param_type is date else param_type
    if param_type is TriggerConfig:
        _add_throughput_options(parser)
    elif param_type is Database:
        _add_database_options(parser)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is parameter.empty:
        nargs = "+" if typing.get_origin(parameter.annotation) is list else None
        parser.add_argument(flag, type=converter, nargs=nargs, required=True)
    else:
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _resolve_argument(args: argparse.Namespace, parameter: inspect.Parameter) -> object:
    if parameter.annotation is TriggerConfig:
        return TriggerConfig(args.files_per_batch, args.interval, args.partitions)
    if parameter.annotation is Database:
        return _build_database(args)
    return getattr(args, parameter.name)


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading Spark session."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_commands(
    parent_parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    subparsers = parent_parser.add_subparsers(required=True, metavar="NAME")
    parsers = []
    for name, function in functions.items():
        docstring = inspect.getdoc(function).replace("``", "")
        parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parser.set_defaults(function=function, save=None)
        for parameter in _get_job_parameters(function):
            _add_option(parser, parameter)
        parsers.append(parser)
    return parsers


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``job NAME``, ``stream NAME`` and ``query NAME``."""
    parser = argparse.ArgumentParser(
        "cohortwise", description="Audience analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    _add_commands(subparsers.add_parser("job", help="run a batch job on files"), JOBS)
    _add_commands(
        subparsers.add_parser("stream", help="follow folders as files arrive"), STREAMS
    )
    queries = subparsers.add_parser(
        "query", help="run a ready-made query on a warehouse folder"
    )
    for query_parser in _add_commands(queries, get_all_queries()):
        query_parser.add_argument(
            "--save", help="replace this folder with the whole result"
        )
        query_parser.add_argument("--format", choices=WRITERS, default="parquet")
    return parser


def _handle_result(result: object) -> None:
    """Wait for a streaming job, or show the result's DataFrames. Jobs log their own counts."""
    if isinstance(result, StreamJob):
        result.wait()
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)
    elif isinstance(result, tuple):
        for item in result:
            _handle_result(item)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    return _run(build_parser().parse_args(argv))


def run_job(
    program: str, jobs: Mapping[str, Callable], argv: Sequence[str] | None = None
) -> int:
    """Run one of ``jobs`` by name from a standalone program and return its exit code."""
    parser = argparse.ArgumentParser(program)
    _add_commands(parser, jobs)
    return _run(parser.parse_args(argv))


def _run(args: argparse.Namespace) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortwise").setLevel(logging.INFO)
    try:
        job_args = [
            _resolve_argument(args, param)
            for param in _get_job_parameters(args.function)
        ]
        result = args.function(get_session(), *job_args)
        if args.save:
            WRITERS[args.format](result, args.save)
        else:
            _handle_result(result)
    except CohortwiseError as error:
        print(f"cohortwise: {error}", file=sys.stderr)
        return 1
    return 0
