"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime
from fractions import Fraction

from countyworks.jobs import Job, discover_jobs
from countyworks.plans.upkeep import register_report_tables
from countyworks.session import build_session
from countyworks.sinks.warehouse import Warehouse
from countyworks.sources.publishers import WebPublishers

WAREHOUSE_PREFIX = "warehouse:"

# Maps a job parameter's type annotation to the converter for its CLI option.
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "Fraction": Fraction,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Defaults": json.loads,
}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or discover_jobs()
    parser = _parser(jobs)
    options = vars(parser.parse_args(argv))
    if "warehouse" not in options and options.keys() & {"database", "interval"}:
        parser.error("--database and --interval need a --warehouse")
    job = jobs[options.pop("job")]
    output = options.pop("output")
    n_rows_to_show = options.pop("show")
    spark = build_session(options.pop("local_cores"))
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], options.get("database")
        )
    options.pop("database", None)
    if options["location"].startswith(WAREHOUSE_PREFIX):
        options["location"] = register_report_tables(
            Warehouse(spark, options["location"].removeprefix(WAREHOUSE_PREFIX))
        )

    result = job(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(n_rows_to_show, truncate=40)


def _parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="countyworks", description="County health and census jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "location",
            help="a table folder, catalog:<database>, landing:<dir> or warehouse:<dir>",
        )
        subparser.add_argument(
            "--output", default=None, help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
        subparser.add_argument(
            "--local-cores", type=int, default=None, help="run on this machine"
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name == "Warehouse":
            parser.add_argument(
                "--warehouse",
                help="folder that keeps the job's tables; without it none are kept",
            )
            parser.add_argument(
                "--database",
                help="catalog database in which SQL finds the warehouse's tables",
            )
        elif type_name == "Publishers":
            parser.add_argument(
                "--live",
                dest=name,
                action="store_const",
                const=WebPublishers(),
                help="download from the network",
            )
        elif (
            type_name in _OPTION_TYPES
            and parameter.kind is not parameter.VAR_POSITIONAL
        ):
            help_text = (
                None if parameter.default is None else f"default: {parameter.default}"
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_OPTION_TYPES[type_name],
                help=help_text,
            )
