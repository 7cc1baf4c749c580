"""Command line: ``python -m tallyhouse <job> <input folder> [options]``.

Each job is a subcommand whose keyword parameters become options. ``--today`` defaults to the current date.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.plans.cafes import jobs as cafe_jobs
from tallyhouse.plans.cars import jobs as car_jobs
from tallyhouse.plans.delivery import report_jobs, store_jobs
from tallyhouse.plans.timesheets import jobs as timesheet_jobs
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import release_scratch
from tallyhouse.sources.warehouse import publish_table
from tallyhouse.streaming import cafes, cars, delivery, timesheets

_JOB_MODULES = (
    car_jobs,
    cars,
    cafe_jobs,
    cafes,
    timesheet_jobs,
    timesheets,
    store_jobs,
    report_jobs,
    delivery,
)
_JOB_PREFIXES = ("car_", "cafe_", "hr_", "food_")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if name.startswith(_JOB_PREFIXES)
}

_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    **dict.fromkeys(
        [date, date | None], {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    ),
    tuple[str, ...]: {"nargs": "+"},
}


def _job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session. The first is the input directory."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    subparser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_option(subparser, field.name, field.type, getattr(default, field.name))
    else:
        default = date.today() if name == "today" else default
        flag = f"--{name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            default=default,
            help="default: %(default)s",
            **_OPTION_TYPES.get(annotation, {}),
        )


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    annotation = parameter.annotation
    if dataclasses.is_dataclass(annotation):
        return annotation(
            **{
                field.name: options[field.name]
                for field in dataclasses.fields(annotation)
            }
        )
    return options[parameter.name]


def _writes_tables(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one of the Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        input_param, *optional_params = _job_parameters(job)
        subparser.add_argument(input_param.name, help="the folder to read")
        subparser.add_argument(
            "--output-dir",
            required=_writes_tables(job),
            help="the warehouse to store tables in",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="result rows to print"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="print the plan of the result"
        )
        subparser.add_argument(
            "--release-scratch",
            action="store_true",
            help="remove this run's intermediate tables",
        )
        for parameter in optional_params:
            if parameter.name != "output_dir":
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. For report-only jobs, also publish the result if an output directory is given."""
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    job = JOBS[options["job"]]
    result = job(
        build_session(options["master"]),
        *(_resolve_argument(parameter, options) for parameter in _job_parameters(job)),
    )
    if options["explain"]:
        result.explain("formatted")
    if options["output_dir"] and not _writes_tables(job):
        result = publish_table(result, options["output_dir"], options["job"])
    if options["show"]:
        result.show(options["show"], truncate=60)
    if options["release_scratch"]:
        release_scratch(result.sparkSession)
