"""Command-line interface: ``python -m casesift JOB INPUT [options]``.

Each public job is a subcommand. Its required parameters after the Spark session, starting with the input, become
positional arguments. Parameters with scalar or tuple defaults become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from casesift.plans import (
    baselines,
    growing_logs,
    imports,
    logs,
    long_fits,
    markers,
    networks,
    preparation,
    scores,
    screening,
    serving,
    splitting,
    stored,
    study,
    wide,
    wide_models,
)
from casesift.session import build_session
from casesift.sources.tables import write_table
from casesift.streaming import exams, monitors

_TRAINING_MODULES = (networks, long_fits, baselines, wide, wide_models, study, serving)
_EVALUATION_MODULES = (logs, growing_logs, scores, stored)
_MODULES = (
    imports,
    preparation,
    splitting,
    screening,
    markers,
    *_TRAINING_MODULES,
    *_EVALUATION_MODULES,
    exams,
    monitors,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for module in _MODULES for job in module.JOBS
}


def _is_record(value: object) -> bool:
    return hasattr(value, "_fields")


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return the job's CLI options and their defaults. A named tuple, such as a config, yields one option per field."""
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if _is_record(parameter.default):
            options |= parameter.default._asdict()
        elif isinstance(parameter.default, (int, float, str, tuple)):
            options[name] = parameter.default
    return options


def _get_argparse_kwargs(default: object) -> dict:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "*", "type": type(default[0]) if default else str}
    return {"type": type(default)}


def _add_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, metavar=parameter.name.upper())
        command.add_argument(
            "--output", help="the folder for the job's tables and for its result"
        )
        command.add_argument(
            "--master",
            help="the Spark master, such as local[*]; default: the configured one",
        )
        command.add_argument(
            "--show",
            type=int,
            default=30,
            metavar="ROWS",
            help="how many rows to print",
        )
        for option, default in _get_job_options(job).items():
            flag = "--" + option.replace("_", "-")
            command.add_argument(
                flag,
                default=default,
                help=f"default: {default}",
                **_get_argparse_kwargs(default),
            )


def run_job(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    argv: Sequence[str] | None = None,
) -> None:
    """Register ``jobs`` as subcommands of ``parser`` and run the one selected by ``argv``."""
    _add_commands(parser, jobs)
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("casesift").setLevel(logging.INFO)

    job = jobs[args["job"]]
    job_params = inspect.signature(job).parameters
    job_kwargs = {name: value for name, value in args.items() if name in job_params}
    for name, parameter in job_params.items():
        if _is_record(parameter.default):
            job_kwargs[name] = parameter.default._make(
                args[field] for field in parameter.default._fields
            )
    try:
        result_df = job(build_session(args["master"]), **job_kwargs)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if args["output"] and "output" not in job_params:
        result_df = write_table(result_df, f"{args['output']}/{args['job']}")
    result_df.show(args["show"], truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="casesift", description="Screen features and classify cases on Spark."
    )
    run_job(parser, JOBS, argv)
