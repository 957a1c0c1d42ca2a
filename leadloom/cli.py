"""Command-line interface: one subcommand per job or query, with an argument for each of its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadloom.catalog import named_queries
from leadloom.jobs.full_refresh import full_refresh
from leadloom.jobs.publishing import (
    sort_for_display,
    publish_dashboards,
    show_dashboard,
)
from leadloom.jobs.refresh import attach_dashboards
from leadloom.periods import today
from leadloom.session import build_session
from leadloom.sources.csv_folder import SPREADSHEET_CSV_OPTIONS
from leadloom.storage.warehouse import Warehouse

_ARGUMENT_PARSERS = {str: str, date: date.fromisoformat, int: int, float: float}
_ARGUMENT_PARSERS |= {
    arg_type | None: converter for arg_type, converter in _ARGUMENT_PARSERS.items()
}
_HELP = {
    "data_dir": "the folder with the input tables",
    "output_dir": "the warehouse folder for stored tables",
}


def _sql(spark: SparkSession, output_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL against the cleaned tables and dashboards in a warehouse."""
    attach_dashboards(Warehouse(spark, output_dir))
    return spark.sql(statement)


def _superseded_folders(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """List the folders that a stored table no longer uses, for your retention policy to remove."""
    folders = Warehouse(spark, output_dir).table(table).superseded_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if converter := _ARGUMENT_PARSERS.get(parameter.annotation):
            if parameter.default is parameter.empty:
                subparser.add_argument(name, type=converter, help=_HELP.get(name))
            else:
                help_text = _HELP.get(name, "default: %(default)s")
                # Default to today so scheduled runs stay current; the Python API defaults to a fixed date.
                default = today() if name == "as_of" else parameter.default
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=converter,
                    default=default,
                    help=help_text,
                )
    subparser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparser.add_argument(
        "--export", metavar="FOLDER", help="write the whole result to a new folder"
    )
    subparser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the format of the export",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="the rows to print without --export",
    )


def run_command(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Register each job as a subcommand, run the selected one, and show or export its result."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    options = vars(parser.parse_args(argv))
    name, master, export_dir, file_format, num_rows = map(
        options.pop, ("command", "master", "export", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("leadloom").setLevel(logging.INFO)
    result = jobs[name](build_session(master), **options)
    if export_dir:
        result.write.save(
            export_dir,
            file_format,
            **(SPREADSHEET_CSV_OPTIONS if file_format == "csv" else {}),
        )
    else:
        sort_for_display(name, result).show(
            num_rows, truncate=40 if len(result.columns) > 1 else False
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="leadloom", description="Campaign attribution jobs and reports on Spark."
    )
    warehouse_jobs = (
        full_refresh,
        publish_dashboards,
        show_dashboard,
        _sql,
        _superseded_folders,
    )
    run_command(
        parser,
        {job.__name__.lstrip("_"): job for job in warehouse_jobs} | named_queries(),
        argv,
    )
