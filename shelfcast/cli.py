"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from shelfcast.plans.catalog import JOBS
from shelfcast.session import build_session

PREVIEW_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the jobs' docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Inventory analytics and demand forecasting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of previewing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                option = "--" + parameter.name.replace("_", "-")
                type_kwargs = _get_argparse_kwargs(parameter.annotation)
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Cluster configuration comes from `spark-submit` or the Spark defaults."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("result")
    result_df = JOBS[job_name](build_session(f"shelfcast {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(PREVIEW_ROWS)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for parsing a value of the annotated type."""
    if get_origin(annotation) is UnionType:
        return _get_argparse_kwargs(
            next(member for member in get_args(annotation) if member is not NoneType)
        )
    if get_origin(annotation) is Sequence:
        return _get_argparse_kwargs(get_args(annotation)[0]) | {"nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": date.fromisoformat if annotation is date else annotation}
