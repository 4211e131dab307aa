"""CLI entry point: ``python -m chaintally <job> <dates> --data <folder> [--output <folder>]``.

Arguments are derived from each job's signature. Dates are required positional arguments, so a
scheduler can't accidentally run a job for a default date. Other parameters become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import time

from pyspark.sql import DataFrame

from chaintally.analytics import (
    addresses,
    native,
    network,
    nft,
    overlap,
    prices,
    sketches,
    tokens,
)
from chaintally.functions.times import as_date
from chaintally.graph import groups, patterns, rank, tracing
from chaintally.learning import (
    anomalies,
    recommendations,
    returning,
    segments,
    token_standards,
)
from chaintally.plans import (
    audits,
    exports,
    fetching,
    health,
    ingest,
    maintenance,
    portfolio,
    reorgs,
    schedule,
    snapshots,
    staging,
)
from chaintally.session import build_session
from chaintally.sources.files import replace_table, write_csv, write_json_lines
from chaintally.sources.folders import Folder
from chaintally.sources.scratch import Scratch
from chaintally.streaming import activity, feeds, holdings

_MODULES = (
    *(snapshots, schedule, fetching, staging, portfolio, exports, ingest),
    *(maintenance, reorgs, audits, health),
    *(native, network, addresses, tokens, nft, prices, overlap, sketches),
    *(holdings, feeds, activity),
    *(groups, rank, tracing, patterns),
    *(token_standards, segments, returning, recommendations, anomalies),
)

_WRITERS = {"parquet": replace_table, "csv": write_csv, "json": write_json_lines}
_PREVIEW_ROWS = 20

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, type=as_date, help="YYYY-MM-DD, in UTC")
    elif parameter.name == "output_dir":
        help_text = "where the job keeps its tables"
        parser.add_argument(
            "--output",
            dest=parameter.name,
            required=True,
            metavar="FOLDER",
            help=help_text,
        )
    elif default is parameter.empty or default is None:
        parser.add_argument(option, required=default is parameter.empty)
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        arg_type = time.fromisoformat if isinstance(default, time) else type(default)
        parser.add_argument(
            option, type=arg_type, default=default, help=f"default: {default}"
        )


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        _add_parameter(subparser, parameter)
    output_group = subparser.add_argument_group(
        "what to do with the result"
    ).add_mutually_exclusive_group()
    output_group.add_argument(
        "--save", metavar="FOLDER", help="write it to FOLDER/<job>"
    )
    output_group.add_argument(
        "--table", metavar="NAME", help="create or replace a catalog table"
    )
    output_group.add_argument(
        "--show", metavar="ROWS", type=int, help="print its first rows"
    )
    subparser.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="for --save"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="chaintally")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _parse_args(argv: Sequence[str] | None) -> dict:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    if "start_date" in arguments and arguments["start_date"] >= arguments["end_date"]:
        parser.error("the start date must lie before the end date")
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Jobs without an output directory print a preview of the result by default."""
    arguments = _parse_args(argv)
    job_name = arguments.pop("job")
    data_dir = arguments.pop("data")
    save_dir, file_format, table_name, show_rows = map(
        arguments.pop, ("save", "format", "table", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chaintally").setLevel(logging.INFO)

    spark = build_session(f"chaintally {job_name}")
    with Scratch(spark):
        result = discover_jobs()[job_name](spark, data_dir, **arguments)
        if save_dir:
            _WRITERS[file_format](result, Folder(spark, save_dir) / job_name)
        elif table_name:
            result.write.mode("overwrite").saveAsTable(table_name)
        elif show_rows or "output_dir" not in arguments:
            result.show(show_rows or _PREVIEW_ROWS, truncate=80)
