"""Command-line interface that exposes each query and job as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame

from cytotally.plans import (
    analysis,
    audits,
    baseline,
    cohorts,
    comparisons,
    csv_faults,
    dashboard,
    distributions,
    exports,
    frequencies,
    history,
    intake,
    loading,
    merging,
    modelling,
    profiles,
    repair,
    validation,
)
from cytotally.schema import (
    INTEGER_COLUMNS,
    SAMPLE_ATTRIBUTES,
    SUBJECT_ATTRIBUTES,
    InvalidInput,
)
from cytotally.session import build_session
from cytotally.sources.csv_sheets import write_export
from cytotally.streaming import deliveries, files, readings
from cytotally.streaming.runner import Pace

log = logging.getLogger("cytotally")


class Program(NamedTuple):
    """A CLI program and the modules that define its subcommands."""

    name: str
    description: str
    modules: Sequence[ModuleType]


TRIALS_CLI = Program(
    "cytotally",
    "Load, validate and analyze trial cell counts.",
    (
        *(loading, merging, repair, history, analysis, dashboard, exports),
        *(intake, csv_faults, validation, audits, profiles),
        *(frequencies, baseline, cohorts, distributions, comparisons, modelling),
        *(files, deliveries, readings),
    ),
)


def discover_commands(
    program: Program = TRIALS_CLI,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries and jobs by name: all public functions whose first parameter is ``spark``."""
    return {
        name: function
        for module in program.modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def main(argv: Sequence[str] | None = None, program: Program = TRIALS_CLI) -> int:
    """Run one command, show or save its result, and return the exit status."""
    options = vars(build_parser(program).parse_args(argv))
    name = options.pop("command")
    rows_to_show = options.pop("show")
    result_path = options.pop("save")
    if "cohort" in options:
        options["cohort"] = dict(options["cohort"])
    if "watch_every" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("watch_every")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = discover_commands(program)[name](
            build_session(f"cytotally {name}"), **options
        )
    except InvalidInput as error:
        log.error("%s", error)
        return 1
    if result_path is None:
        result_df.show(rows_to_show, truncate=40)
    elif result_path.endswith(".csv"):
        write_export(result_df, result_path)
    else:
        result_df.write.parquet(result_path)
    return 0


def build_parser(program: Program = TRIALS_CLI) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program.name, description=program.description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands(program).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new *.csv or Parquet folder",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.name == "cohort":
        default_text = " ".join(f"{name}={value}" for name, value in default.items())
        parser.add_argument(
            flag,
            nargs="*",
            type=_criterion,
            default=default,
            metavar="COLUMN=VALUE",
            help=f"default: {default_text}",
        )
    elif isinstance(default, Pace):
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        parser.add_argument(
            "--watch-every", metavar="INTERVAL", help="keep running, such as '1 minute'"
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=f"default: {default}",
        )
    elif default is None:
        # Scratch space is deleted when the application exits, so jobs run from the CLI need an output directory.
        parser.add_argument(flag, required=parameter.name == "output_dir")
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _criterion(text: str) -> tuple[str, str | int]:
    name, separator, value = text.partition("=")
    attributes = (*SUBJECT_ATTRIBUTES, *SAMPLE_ATTRIBUTES)
    if not separator or name not in attributes:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=VALUE with one of these columns: {', '.join(attributes)}"
        )
    return name, int(value) if name in INTEGER_COLUMNS else value
