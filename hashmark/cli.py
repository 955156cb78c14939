"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from hashmark.jobs import (
    features,
    forecasts,
    incremental,
    ingest,
    preparation,
    profiling,
    quality,
    requests,
    runs,
    scoring,
    training,
)
from hashmark.plans.catalog import run_query
from hashmark.session import get_spark
from hashmark.streaming.games import follow_forecast_errors, follow_spreads
from hashmark.streaming.plays import follow_features, land_plays, screen_plays
from hashmark.streaming.requests import answer_bodies, count_requests
from hashmark.streaming.runs import follow_metrics

JOBS = (
    ingest.ingest_seasons,
    ingest.repair_store,
    ingest.summarise_store,
    ingest.account_seasons,
    ingest.check_schemas,
    quality.validate_plays,
    quality.quarantine_plays,
    quality.validate_features,
    features.build_features,
    features.build_clean_features,
    features.gate_seasons,
    features.publish_latest_features,
    incremental.merge_plays,
    incremental.refresh_features,
    incremental.refresh_spreads,
    preparation.winsorize_features,
    preparation.encode_features,
    preparation.prepare_matrix,
    preparation.align_inputs,
    training.train_model,
    training.train_and_predict,
    training.train_and_score,
    training.tune_model,
    training.retrain_best_run,
    training.plays_to_model,
    training.backtest,
    scoring.score_season,
    scoring.score_history,
    scoring.backfill_season,
    scoring.plays_to_spreads,
    requests.screen_requests,
    requests.decode_requests,
    requests.score_requests,
    requests.backtest_requests,
    forecasts.attach_forecasts,
    forecasts.save_forecast_spreads,
    profiling.profile_plays,
    profiling.profile_features,
    profiling.correlate_features,
    profiling.profile_interactions,
    runs.report_best_runs,
    runs.export_runs,
    land_plays,
    screen_plays,
    follow_features,
    answer_bodies,
    count_requests,
    follow_spreads,
    follow_forecast_errors,
    follow_metrics,
    run_query,
)


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_job_parameters(func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(func).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add one option per parameter, expanding config dataclasses into one option per field."""
    for parameter in _get_job_parameters(func):
        param_type = parameter.annotation
        if is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        if isinstance(param_type, UnionType):
            param_type = get_args(param_type)[0]
        if param_type is bool:
            type_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is Sequence:
            type_kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
        else:
            type_kwargs = {"type": instant if param_type is datetime else param_type}
        if parameter.default is parameter.empty:
            extra_kwargs = {"required": True}
        else:
            extra_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), **type_kwargs, **extra_kwargs
        )


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        parameter.name: (
            param_type(**_build_kwargs(param_type, args))
            if is_dataclass(param_type := parameter.annotation)
            else getattr(args, parameter.name)
        )
        for parameter in _get_job_parameters(func)
    }


def build_parser(jobs: Sequence[Callable], program: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog=program)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable] = JOBS,
    program: str = "hashmark",
) -> None:
    """Run the job selected on the command line and print a preview of its result."""
    args = build_parser(jobs, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hashmark").setLevel(logging.INFO)
    job_kwargs = _build_kwargs(args.job, args)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    result = args.job(get_spark(args.master, spark_conf), **job_kwargs)
    if isinstance(result, training.Outcome):
        summary = {"run_id": result.run.run_id, "model_version": result.model_version}
        print(json.dumps({**summary, **result.run.metrics}, indent=2))
    elif isinstance(result, DataFrame) and args.show:
        result.show(args.show)
