"""Command-line interface for running any job by name, with its parameters exposed as options.

python -m tallyfold --help
python -m tallyfold user_datelist_daily_load /raw --warehouse-dir /warehouse --day 2023-01-31
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallyfold import plans, streaming
from tallyfold.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function requiring only `spark, source_dir`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required = [p.name for p in parameters if p.default is p.empty]
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and required == ["spark", "source_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tallyfold", description="Run one modelling job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source_dir", help="the folder of the raw tables")
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is previewed"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write or preview its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    result_df = job(build_session(f"tallyfold {job.__name__}"), **options)
    if output_dir is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(output_dir)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter annotated as `T`, `T | None` or `Sequence[T]`."""
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    is_list = get_origin(parameter.annotation) is Sequence
    display_default = (
        " ".join(map(str, parameter.default)) if is_list else parameter.default
    )
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=date.fromisoformat if value_type is date else value_type,
        nargs="*" if is_list else None,
        default=parameter.default,
        help=None if display_default is None else f"default: {display_default}",
    )
