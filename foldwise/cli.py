"""Command-line interface: `python -m foldwise JOB --input FOLDER --output FOLDER [job options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise.plans import (
    basis,
    class_vectors,
    forecasts,
    kernels,
    mean_regression,
    outcomes,
    panels,
    patient_features,
    photos,
    proteins,
    readings,
    ridge,
    sampling,
    triplet_classifiers,
    triplet_embeddings,
    triplet_files,
)
from foldwise.runtime import SESSION_SETTINGS
from foldwise.sources.files import write_table
from foldwise.streaming import monitors, scoring

JOB_MODULES = (
    mean_regression,
    ridge,
    basis,
    sampling,
    readings,
    patient_features,
    panels,
    outcomes,
    kernels,
    forecasts,
    proteins,
    photos,
    class_vectors,
    triplet_files,
    triplet_classifiers,
    triplet_embeddings,
    monitors,
    scoring,
)

# argparse settings for a job's keyword-only parameters, by type annotation. Other parameters are Python-only.
OPTION_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "float | None": {"type": float},
    "str": {"type": str},
    "str | None": {"type": str},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[float]": {"type": float, "nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[str] | None": {"nargs": "*"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in JOB_MODULES whose signature starts with (spark, source, output), keyed by name."""
    functions = (
        value
        for module in JOB_MODULES
        for value in vars(module).values()
        if inspect.isfunction(value)
    )
    leading_params = ["spark", "source", "output"]
    return {
        job.__name__: job
        for job in functions
        if list(inspect.signature(job).parameters)[:3] == leading_params
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per supported keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Run one job and write its result as Parquet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--input", help="a folder that holds the input tables under their names"
        )
        source.add_argument(
            "--table",
            action="append",
            metavar="NAME=PATH",
            help="a file or folder of one input table",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for all outputs; a rerun replaces them",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and (
                option_kwargs := OPTION_KWARGS_BY_TYPE.get(param.annotation)
            ):
                option = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=param.default,
                    help="default: %(default)s",
                    **option_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and write its result to `<output>/result`."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    job, input_dir, table_specs, output_dir = (
        options.pop(name) for name in ("job", "input", "table", "output")
    )
    table_paths: dict[str, list[str]] = {}
    for spec in table_specs or ():
        name, _, path = spec.partition("=")
        table_paths.setdefault(name, []).append(path)
    builder = SparkSession.builder.appName(f"foldwise {job.__name__}").config(
        map=SESSION_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    write_table(
        job(spark, input_dir or table_paths, output_dir, **options),
        f"{output_dir.rstrip('/')}/result",
    )
