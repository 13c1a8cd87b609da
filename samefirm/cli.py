"""Run one job from the command line."""

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from samefirm import plans, streaming
from samefirm.session import get_session
from samefirm.sources.outputs import SnapshotTable

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public ``(spark, data_dir, ...) -> DataFrame`` functions by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        is_public = function.__module__ == module.__name__ and name[0] != "_"
        if is_public and has_job_params and signature.return_annotation is DataFrame:
            jobs[name] = function
    return jobs


def find_jobs() -> Jobs:
    """Discover all linkage jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="samefirm", description=__doc__)
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.split("\n")[0], epilog=description
        )
        command.add_argument("data_dir", help="the folder of source tables")
        command.add_argument("--output-dir", help="the folder for the job's tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if isinstance(default, tuple):
                command.add_argument(
                    flag, nargs="+", help=f"default: {' '.join(default)}"
                )
            elif isinstance(default, int | float) or parameter.annotation == int | None:
                command.add_argument(
                    flag, type=ast.literal_eval, help=f"default: {default}"
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run a job and show its first rows.

    If the job does not write its own tables, its result is written to ``<output-dir>/<job>``.
    """
    jobs = jobs or find_jobs()
    options = {
        k: v
        for k, v in vars(_build_parser(jobs).parse_args(argv)).items()
        if v is not None
    }
    job = jobs[options.pop("job")]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result_dir = None if writes_tables else options.pop("output_dir", None)

    spark = get_session()
    result_df = job(spark, **options)
    if result_dir:
        result_df = SnapshotTable(spark, f"{result_dir}/{job.__name__}").replace(
            result_df
        )
    result_df.show()
