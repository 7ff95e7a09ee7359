"""Run a job from the command line: ``python -m idweave JOB DATA_DIR --out-dir OUT``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idweave import plans, streaming
from idweave.session import build_session
from idweave.sources import datasets

Job = Callable[..., DataFrame]

# Parsers for optional job parameters, keyed by type annotation.
_OPTION_TYPES = {
    int: int,
    float: float,
    str | None: str,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}


def find_jobs() -> dict[str, Job]:
    """Return the jobs that the batch and streaming modules register in ``JOBS``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith("_sql")
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def _parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="idweave", description="Record linkage and deduplication on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--out-dir",
            help="where to save the job's data sets and its result; else it is shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "out_dir" and parameter.annotation in _OPTION_TYPES:
                option = f"--{parameter.name.replace('_', '-')}"
                parse = _OPTION_TYPES[parameter.annotation]
                command.add_argument(
                    option,
                    type=parse,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        command.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run the job named in ``argv``, then save its output as the ``result`` dataset or show its first rows."""
    options = vars(_parser(jobs or find_jobs()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("idweave").setLevel(logging.INFO)
    job, out_dir = options["job"], options["out_dir"]
    job_kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result = job(spark or build_session(), **job_kwargs)
    if out_dir:
        datasets.save(result, f"{out_dir}/result")
    else:
        result.show()
