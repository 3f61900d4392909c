"""Command-line interface: ``python -m modelyard JOB DATA_DIR [--out FOLDER] [--result PATH]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame

from modelyard import plans, streaming
from modelyard.session import build_session
from modelyard.sources.pictures import ALL_FORMATS
from modelyard.sources.tables import write_result

Jobs = dict[str, Callable[..., DataFrame]]

RECIPE_OPTIONS = {
    "replicas": "how many tasks train side by side (default: more for more pictures)",
    "local_steps": "the most batches that a task takes before the weights are averaged",
    "epochs": "the most passes over the training pictures",
    "batch_size": "the pictures in one step",
    "seed": "decides the first weights, the order of the pictures and their augmentation",
}


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if _parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> Jobs:
    """Collect the jobs from every module in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "modelyard", description="Run one job over a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        if "out_dir" in _parameter_names(job):
            command.add_argument(
                "--out", dest="out_dir", required=True, help="the folder to write to"
            )
        if "model_dir" in _parameter_names(job):
            command.add_argument(
                "--model", dest="model_dir", help="use this saved model and train none"
            )
        if "formats" in _parameter_names(job):
            help_text = "the picture formats to read (default: all but tiff)"
            command.add_argument(
                "--pictures",
                dest="formats",
                nargs="+",
                choices=ALL_FORMATS,
                help=help_text,
            )
        if "recipe" in _parameter_names(job):
            for option, help_text in RECIPE_OPTIONS.items():
                command.add_argument(
                    f"--{option.replace('_', '-')}", type=int, help=help_text
                )
        command.add_argument(
            "--result", help="store the returned table here and do not show it"
        )
        command.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit has not set one"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    args = build_parser(jobs or discover_jobs()).parse_args(argv)
    job_kwargs = _job_arguments(args)
    result_df = args.job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.result:
        write_result(result_df, args.result, args.format)
    else:
        result_df.show(truncate=40)


def _job_arguments(args: argparse.Namespace) -> dict[str, object]:
    provided = {name: value for name, value in vars(args).items() if value is not None}
    job_kwargs = {
        name: provided[name]
        for name in ("out_dir", "model_dir", "formats")
        if name in provided
    }
    if overrides := {
        name: provided[name] for name in RECIPE_OPTIONS if name in provided
    }:
        job_kwargs["recipe"] = replace(
            inspect.signature(args.job).parameters["recipe"].default, **overrides
        )
    return job_kwargs


def _parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
