"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastemill import plans, streaming
from tastemill.reporting import logger
from tastemill.session import build_session
from tastemill.workspace import staging_scope

_NUMBER_TYPES = {int: int, int | None: int, float: float}

type Jobs = dict[str, Callable[..., DataFrame]]


def get_jobs() -> Jobs:
    """Return the jobs defined in the ``plans`` and ``streaming`` packages."""
    return discover_jobs(
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if module_info.name != "inputs"
    )


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Find the public functions in ``modules`` that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(name, function)
    }


def _is_job(name: str, function: Callable[..., Any]) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not name.startswith("_")
    )


def _argparse_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    base_kwargs = {
        "default": parameter.default,
        "help": f"default: {parameter.default}",
    }
    if parameter.annotation in (Sequence[str], Sequence[str] | None):
        return base_kwargs | {"nargs": "+"}
    if parameter.annotation == Sequence[int]:
        return base_kwargs | {"nargs": "+", "type": int}
    return base_kwargs | {"type": _NUMBER_TYPES.get(parameter.annotation, str)}


def parse_arguments(
    argv: Sequence[str] | None = None, offered: Jobs | None = None
) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Run one of the jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
        subparser.add_argument(
            "--result", help="write the job's result as Parquet into this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows of it"
        )
    return parser.parse_args(argv)


def run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    result: str | None,
    show: int,
    **job_kwargs: Any,
) -> None:
    """Run a job and write or print its result."""
    result_df = job(spark, **job_kwargs)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(show, truncate=60)


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    args = parse_arguments(argv, offered)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    with build_session() as spark, staging_scope(spark):
        run(spark, **vars(args))
