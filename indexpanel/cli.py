"""Command-line interface. Run ``python -m indexpanel``, or pass the same arguments to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from indexpanel.catalog import JOBS, get_job_summary
from indexpanel.operators.selections import LOOKBACK_PERIODS, Selection
from indexpanel.plans.build import publish_candidate
from indexpanel.plans.dashboard import query_annual, query_quarterly
from indexpanel.runtime import create_session
from indexpanel.sources.landing import land
from indexpanel.sources.store import JobOutput

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("indexpanel").setLevel(logging.INFO)
    options.command(options, parser)


def _build_parser() -> argparse.ArgumentParser:
    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument("--data", required=True, help="folder of the input tables")
    data_args.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--out",
        help="folder for the result and the job's tables; without it, a preview is printed",
    )
    output_args.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="file format of the result",
    )

    parser = argparse.ArgumentParser(
        prog="indexpanel", description="Spark jobs for panels of economic index series."
    )
    subparsers = parser.add_subparsers(required=True)

    jobs_parser = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs_parser.add_argument("job", nargs="?")
    jobs_parser.set_defaults(command=_handle_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[data_args, output_args], help="run a job"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--where",
        default="true",
        metavar="CONDITION",
        help="SQL condition on the result's columns",
    )
    run_parser.add_argument(
        "--no-result",
        action="store_true",
        help="for a job that stores its own tables: store only those",
    )
    run_parser.set_defaults(command=_handle_run)

    select_parser = subparsers.add_parser(
        "select",
        parents=[data_args, output_args],
        help="answer one dashboard selection",
    )
    select_parser.add_argument(
        "--yearly", action="store_true", help="use the annual panel"
    )
    select_parser.add_argument("--countries", nargs="+")
    select_parser.add_argument("--industries", nargs="+")
    select_parser.add_argument("--variable")
    select_parser.add_argument(
        "--first", help="first quarter, like '2019 Q1', or first year"
    )
    select_parser.add_argument("--last", help="last quarter or year")
    select_parser.add_argument("--base-year", type=int)
    select_parser.add_argument(
        "--view", dest="view_mode", choices=list(LOOKBACK_PERIODS)
    )
    select_parser.add_argument(
        "--yoy-quarter",
        type=int,
        help="the quarter of the year that the YoY view shows",
    )
    select_parser.set_defaults(command=_handle_select)

    land_parser = subparsers.add_parser(
        "land", parents=[data_args], help="append downloaded files to the input tables"
    )
    land_parser.add_argument("inbox")
    land_parser.set_defaults(command=_handle_land)

    publish_parser = subparsers.add_parser(
        "publish",
        parents=[data_args],
        help="put the panel that diff_rebuilt_panel built in use",
    )
    publish_parser.set_defaults(command=_handle_publish)
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``. The value is decoded as JSON if valid (e.g. a number or list), else kept as a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        parsed = json.loads(value)
    except json.JSONDecodeError:
        parsed = value
    if name != "selection":
        return name, parsed
    return name, (
        [Selection(**kwargs) for kwargs in parsed]
        if isinstance(parsed, list)
        else Selection(**parsed)
    )


def _get_job_parameters(
    name: str, parser: argparse.ArgumentParser
) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    if name not in JOBS:
        parser.error(f"there is no job {name!r}; 'jobs' lists them")
    parameters = inspect.signature(JOBS[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _handle_jobs(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    if options.job is None:
        print(*(f"{name:30}{get_job_summary(name)}" for name in JOBS), sep="\n")
        return
    settings = [
        f"--set {name}={json.dumps(default)}"
        for name, default in _get_job_parameters(options.job, parser).items()
    ]
    print(inspect.getdoc(JOBS[options.job]), "", *settings, sep="\n")


def _handle_run(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    settings = dict(options.set)
    if unknown := settings.keys() - _get_job_parameters(options.job, parser).keys():
        parser.error(f"{options.job} has no parameter {', '.join(sorted(unknown))}")
    job = JOBS[options.job]
    spark = create_session(options.master)
    if "out_dir" in inspect.signature(job).parameters:
        output = JobOutput(spark, options.out)
        result_df = job(spark, options.data, output.path, **settings)
        for source, count in output.quarantine_counts().items():
            logger.log(
                logging.WARNING if count else logging.INFO,
                "%d in quarantine from %s",
                count,
                source,
            )
    else:
        result_df = job(spark, options.data, **settings)
    if not options.no_result:
        _output_result(result_df.filter(options.where), options.job, options)


def _handle_select(
    options: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    selection_args = {
        field.name: getattr(options, field.name) for field in fields(Selection)
    }
    query = query_annual if options.yearly else query_quarterly
    try:
        selection = Selection(
            **{
                name: value
                for name, value in selection_args.items()
                if value is not None
            }
        )
        result_df = query(
            create_session(options.master), options.data, selection=selection
        ).drop("selection_id")
    except ValueError as error:
        parser.error(str(error))
    _output_result(result_df.orderBy(*result_df.columns), "selection", options)


def _handle_land(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    counts = land(create_session(options.master), options.inbox, options.data)
    if not counts:
        parser.error(f"{options.inbox} has no folder named after an input table")
    for table, count in counts.items():
        print(f"{table}: {count} new")


def _handle_publish(
    options: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    try:
        publish_candidate(create_session(options.master), options.data)
    except FileNotFoundError as error:
        parser.error(str(error))


def _output_result(
    result_df: DataFrame, name: str, options: argparse.Namespace
) -> None:
    if options.out:
        table = JobOutput(result_df.sparkSession, options.out).table(f"results/{name}")
        print(table.overwrite(result_df, options.format).folder)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=40)
