"""Run one of the shop's data jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartloom.jobs import JOBS
from cartloom.session import build_session
from cartloom.sources.database import Database
from cartloom.sources.store import Store
from cartloom.streaming.feeds import Feeds

_HELP = {
    "source": "folder of the shop's tables, or database:FILE with JDBC settings in a JSON file",
    "target": "folder to publish to; without it the job is a dry run",
    "upload_folder": "folder of <upload_id>.csv files",
    "feed": "target to which shop_change_feed has published",
    "database": "JSON file with JDBC settings",
}

logger = logging.getLogger("cartloom")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_folder = options.pop("save")
    n_preview_rows = options.pop("show")
    if "feeds" in options:
        options["feeds"] = Feeds(
            *map(options.pop, ("feeds", "files_per_batch", "interval"))
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = spark or build_session(f"cartloom {job_name}")
    try:
        result = JOBS[job_name](spark, **options)
        if result_folder is not None:
            result = Store(spark, result_folder).publish(f"{job_name}_result", result)
        result.show(n_preview_rows, truncate=60)
    except Exception as error:
        logger.exception("%s failed", job_name)
        raise SystemExit(1) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(job_parser, job)
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help=f"publish the whole result there as {job_name}_result",
        )
        job_parser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each job parameter after the Spark session, inferring its type from the default value."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if name == "feeds":
            parser.add_argument(
                "--feeds",
                required=True,
                help="watched folder with one subfolder per request log",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                default=Feeds.files_per_batch,
                metavar="N",
            )
            parser.add_argument(
                "--interval",
                type=_parse_seconds,
                metavar="SECONDS",
                help="keep polling this often",
            )
            continue
        is_required = parameter.default is parameter.empty
        default = None if is_required else parameter.default
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=is_required,
            default=default,
            type={"source": _parse_source, "database": Database.from_file}.get(name)
            or _get_argument_type(default),
            help=_HELP.get(name) or _format_default_help(default),
        )


def _format_default_help(default: Any) -> str | None:
    if isinstance(default, timedelta):
        return f"in seconds; default: {default.total_seconds():g}"
    return None if default is None else f"default: {default}"


def _get_argument_type(default: Any) -> Callable[[str], Any]:
    parsers = {
        date: date.fromisoformat,
        timedelta: _parse_seconds,
        int: int,
        float: float,
        Fraction: Fraction,
    }
    return parsers.get(type(default), str)


def _parse_source(text: str) -> str | Database:
    scheme, _, path = text.partition(":")
    return Database.from_file(path) if scheme == "database" else text


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
