"""Build a CLI with one subcommand per job, deriving its arguments from the job function's signature."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from keyloom.workspace import scratch_run

Job = Callable[..., DataFrame]


def build_parser(
    program: str,
    description: str,
    jobs: Sequence[Job],
    argument_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Map required parameters to positional arguments and the rest to options, with help from ``argument_help``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, argument_help.get(parameter.name, ""))
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many result rows",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet table",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif element_types := get_args(parameter.annotation):
        kwargs = {"type": element_types[0], "nargs": "+"}
    else:
        kwargs = {"type": parameter.annotation}
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, help=help_text, **kwargs)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option,
            default=parameter.default,
            help=f"{help_text} (default: %(default)r)",
            **kwargs,
        )


def run_command(
    args: argparse.Namespace, default_settings: Mapping[str, str] | None = None
) -> None:
    """Run a job on the session configured by ``spark-submit`` or the Spark defaults.

    ``default_settings`` apply only where the user has set no value. Intermediate results are deleted when the job ends.
    """
    job_kwargs = dict(vars(args))
    job, show_rows, save_path = (
        job_kwargs.pop(name) for name in ("job", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keyloom").setLevel(logging.INFO)
    # Local mode runs one task per core in a single JVM, so the default 1 GB heap is too small. Any user-provided
    # memory setting takes precedence over this one.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", f"{os.cpu_count()}g")
    spark = SparkSession.builder.appName(f"keyloom {job.__name__}").getOrCreate()
    for name, value in (default_settings or {}).items():
        spark.conf.set(name, spark.conf.get(name, value))
    with scratch_run():
        result_df = job(spark, **job_kwargs)
        if save_path:
            result_df.write.parquet(save_path)
            result_df = spark.read.parquet(save_path)
        if show_rows:
            result_df.show(show_rows, truncate=100)
