"""Command-line interface: build a lake from CSV exports, or run one job on a feed folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from matinee.analytics import queries as analytics
from matinee.functions.csv_text import BACKSLASH, DOUBLED
from matinee.matching import queries as matching
from matinee.models import queries as models
from matinee.operators import queries as steps
from matinee.operators.cleaning import HeaderError
from matinee.operators.records import RecordTooLarge
from matinee.plans import queries as plans
from matinee.plans.build import build_lake
from matinee.plans.folders import build_lake_from_folders
from matinee.quality import queries as quality
from matinee.storage.tables import write_table
from matinee.streaming import queries as streaming
from matinee.updates import queries as updates


def get_feed_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that take a session and a feed folder, keyed by name."""
    return {
        name: job
        for module in (
            plans,
            steps,
            quality,
            analytics,
            matching,
            updates,
            streaming,
            models,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. The master and all tuning come from the Spark configuration."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (HeaderError, RecordTooLarge, FileNotFoundError) as error:
        raise SystemExit(f"matinee: {error}") from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(f"matinee: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matinee", description=__doc__)
    commands = parser.add_subparsers(required=True)

    build = commands.add_parser(
        "build", help="land and clean CSV exports and publish the KPI tables"
    )
    build.add_argument(
        "--movies", required=True, help="the movies CSV: a file, folder or glob"
    )
    build.add_argument("--ratings", help="the optional ratings CSV")
    build.add_argument("--root", required=True, help="the lake's root URI")
    build.add_argument(
        "--csv",
        nargs=2,
        action="append",
        default=[],
        metavar=("OPTION", "VALUE"),
        help="reader option",
    )
    build.set_defaults(command=_build)

    load = commands.add_parser(
        "load", help="build the lake from folders of CSV files whose headers differ"
    )
    load.add_argument(
        "--movies", required=True, help="the movies files: a folder or glob"
    )
    load.add_argument("--ratings", help="the optional ratings files")
    load.add_argument("--root", required=True, help="the lake's root URI")
    load.add_argument(
        "--doubled",
        action="append",
        default=[],
        metavar="PATTERN",
        help="names of files that double their quotes and may have line breaks in cells",
    )
    load.set_defaults(command=_load)

    run = commands.add_parser("run", help="run one job on a feed folder")
    run.add_argument(
        "job",
        choices=get_feed_jobs(),
        metavar="JOB",
        help="a name that `matinee jobs` lists",
    )
    run.add_argument("--feed", required=True, help="the folder of feed tables")
    run.add_argument("--root", help="the lake's root URI, for jobs that store tables")
    run.add_argument("--output", help="also write the result as Parquet to this path")
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("matinee").getOrCreate()


def _build(arguments: argparse.Namespace) -> None:
    summary = build_lake(
        _get_spark_session(),
        arguments.movies,
        arguments.root,
        arguments.ratings,
        **dict(arguments.csv),
    )
    summary.show(truncate=False)


def _load(arguments: argparse.Namespace) -> None:
    def get_dialect(filename: str) -> str:
        return (
            DOUBLED
            if any(fnmatchcase(filename, pattern) for pattern in arguments.doubled)
            else BACKSLASH
        )

    summary = build_lake_from_folders(
        _get_spark_session(),
        arguments.movies,
        arguments.root,
        arguments.ratings,
        get_dialect,
    )
    summary.show(100, truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    job = get_feed_jobs()[arguments.job]
    writes_tables = "root" in inspect.signature(job).parameters
    if arguments.root and not writes_tables:
        raise SystemExit(
            f"matinee: {arguments.job} stores no table in a lake; use --output to keep its result."
        )
    result = job(
        _get_spark_session(),
        arguments.feed,
        **({"root": arguments.root} if writes_tables else {}),
    )
    if arguments.output:
        result = write_table(result, arguments.output)
    result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_feed_jobs().items():
        print(f"{name:30}{inspect.getdoc(job)}")
