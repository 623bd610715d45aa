"""CLI that exposes each job in :mod:`forecourt.plans` as a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from forecourt.plans import (
    backtest,
    charts,
    classification,
    cleaning,
    database,
    features,
    files,
    history,
    market,
    pages,
    quoting,
    regression,
    store,
    streams,
    training,
)
from forecourt.runtime import build_session
from forecourt.sources.versions import publish_table

_MODULES = (
    pages,
    files,
    database,
    store,
    history,
    cleaning,
    market,
    charts,
    features,
    training,
    backtest,
    regression,
    classification,
    quoting,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame | None]]:
    """Return the public functions in the plan modules whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Used-car market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save-result",
            metavar="DIR",
            help="publish the result here instead of showing its start",
        )
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(
                subparser,
                parameter,
                (get_args(hints[parameter.name]) or [hints[parameter.name]])[0],
            )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, kind: type
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=kind)
    elif kind is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(
            option,
            type=kind,
            default=parameter.default,
            help=f"default: {parameter.default}",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    result = job(build_session(), **args)
    if result is not None and result_dir:
        publish_table(result_dir, "result", result)
    elif result is not None:
        result.show()
