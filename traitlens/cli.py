"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame

from traitlens.models.spec import ModelSpec
from traitlens.plans import (
    charts,
    corpus,
    features,
    from_files,
    incremental,
    ingest,
    learning,
    predictions,
    raw_import,
    regression,
    retraining,
    selection,
    sentiment,
)
from traitlens.runtime.session import build_session
from traitlens.sources.outputs import replace_table
from traitlens.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    from_files,
    raw_import,
    ingest,
    corpus,
    sentiment,
    features,
    charts,
    selection,
    regression,
    predictions,
    retraining,
    learning,
    incremental,
    streams,
)

# ModelSpec fields that can be set from the command line.
_MODEL_SPEC_OPTIONS = ("cutoff", "threshold", "folds")


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="traitlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save-in", metavar="FOLDER", help=f"store it as FOLDER/{name}"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job, optionally save its result, and print the first rows."""
    cli_args = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = discover_jobs(modules)[cli_args["job"]]
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        if isinstance(parameter.default, ModelSpec):
            overrides = {option: cli_args[option] for option in _MODEL_SPEC_OPTIONS}
            job_kwargs[parameter.name] = replace(parameter.default, **overrides)
        else:
            job_kwargs[parameter.name] = cli_args[parameter.name]
    result_df = job(build_session(), **job_kwargs)
    if cli_args["save_in"]:
        result_df = replace_table(result_df, f"{cli_args['save_in']}/{cli_args['job']}")
    result_df.show(cli_args["show"], truncate=60)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_parameter(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option with its type inferred from the default, or a positional if there is none."""
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, ModelSpec):
        for option in _MODEL_SPEC_OPTIONS:
            _add_parameter(parser, option, getattr(default, option))
    elif not isinstance(default, tuple):
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
    elif isinstance(default[0], tuple):
        parser.add_argument(
            flag, nargs="+", type=_pair, default=default, metavar="FEATURE:TRAIT"
        )
    else:
        parser.add_argument(flag, nargs="+", type=type(default[0]), default=default)


def _pair(text: str) -> tuple[str, str]:
    feature, trait = text.split(":")
    return feature, trait
