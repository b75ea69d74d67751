"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coldstore.jobs import JOBS
from coldstore.plans.deployment import publish_dashboards
from coldstore.session import build_session
from coldstore.sources.tables import CORE_TABLES
from coldstore.sources.views import create_temp_view
from coldstore.sources.warehouse import Warehouse
from coldstore.streaming.runner import TriggerConfig

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat, int: int}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or SQL statement, and show or save its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coldstore").setLevel(logging.INFO)

    spark = build_session(options.master)
    if options.command == "sql":
        result = query_warehouse(
            Warehouse(spark, options.warehouse_dir), options.statement
        )
    else:
        result = _run_job(JOBS[options.command], spark, options)
    if options.order_by:
        result = result.orderBy(options.order_by, ascending=not options.descending)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def query_warehouse(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL on a warehouse's core tables and dashboard views, using unqualified names."""
    tables = {
        definition.name: warehouse.table(definition).read()
        for definition in CORE_TABLES
    }
    for name, df in (tables | publish_dashboards(warehouse)).items():
        create_temp_view(name, df)
    return warehouse.spark.sql(statement)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )
    common.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
    )
    common.add_argument(
        "--descending", action="store_true", help="put the greatest first"
    )
    common.add_argument(
        "--save", metavar="DIR", help="write the result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="coldstore", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    sql_parser = subparsers.add_parser(
        "sql", parents=[common], help=query_warehouse.__doc__
    )
    sql_parser.add_argument("warehouse_dir")
    sql_parser.add_argument("statement")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0]
        job_parser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        _add_options(job_parser, job)
    return parser


def _get_optional_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param for param in parameters if param.default is not inspect.Parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="folder of input tables, or of a warehouse")
    for param in _get_optional_parameters(job):
        if param.annotation is TriggerConfig:
            parser.add_argument(
                "--every", help='keep running, at intervals like "5 minutes"'
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that are new"
            )
        else:
            parser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=_PARSERS.get(param.annotation, str),
                default=param.default,
                help=f"default: {param.default or 'a scratch folder, gone after the run'}",
            )


def _run_job(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    def resolve_argument(param: inspect.Parameter) -> object:
        if param.annotation is TriggerConfig:
            return TriggerConfig(options.every, options.files_per_batch)
        return getattr(options, param.name)

    kwargs = {
        param.name: resolve_argument(param) for param in _get_optional_parameters(job)
    }
    return job(spark, options.data_dir, **kwargs)
