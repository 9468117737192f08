"""Command-line interface: one subcommand per job, with the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from lotwatch.plans import (
    categories,
    clients,
    comparison,
    delivery,
    details,
    history,
    lookups,
    market,
    models,
    offers,
    oils,
    pages,
    stores,
    streams,
    tasks,
)
from lotwatch.session import build_session
from lotwatch.sources.journal import publish
from lotwatch.sources.snapshots import OfferFilter

JOB_MODULES = (
    comparison,
    delivery,
    categories,
    oils,
    details,
    lookups,
    tasks,
    pages,
    offers,
    stores,
)
ANALYSIS_MODULES = (clients, history, market, models, streams)
FILTER_OPTIONS = inspect.signature(OfferFilter).parameters


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in (*JOB_MODULES, *ANALYSIS_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a parameter, or one per field for an ``OfferFilter``. The run date defaults to today."""
    if parameter.annotation is OfferFilter:
        for field in FILTER_OPTIONS.values():
            _add_option(parser, field)
        return
    option_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if option_type is date else option_type,
        default=date.today() if parameter.name == "run_date" else parameter.default,
        required=parameter.name == "output",
        help=None if parameter.default is None else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="lotwatch", description="Competitor price monitoring for vehicle dealers."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in discover_jobs().items():
        description = inspect.getdoc(function)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("input", help="the folder or file to read")
        command.add_argument(
            "--result",
            help="write the result here as Parquet instead of showing its first rows",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is inspect.Parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    input_path = options.pop("input")
    result_path = options.pop("result")
    if FILTER_OPTIONS.keys() <= options.keys():
        options["wanted"] = OfferFilter(
            **{name: options.pop(name) for name in FILTER_OPTIONS}
        )
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    result = job(spark, input_path, **options)
    if result_path:
        publish(result, result_path)
    else:
        result.show()
