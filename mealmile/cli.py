"""CLI to list and run queries, build or incrementally load a warehouse, and query it with SQL."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mealmile.catalog import QUERIES
from mealmile.plans import extend, handovers
from mealmile.plans.rebuild import SOURCE_FORMATS, Rebuild
from mealmile.session import build_session
from mealmile.sources.tables import write_table
from mealmile.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mealmile", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; omit under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="name every query and say what it is for")

    run_parser = subparsers.add_parser(
        "run", help="run one query on a folder of tables"
    )
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir", help="where to store the job's tables, or else the result"
    )
    run_parser.set_defaults(action=_run_query)

    rebuild_parser = subparsers.add_parser(
        "rebuild", help="go from a raw export to warehouse and reports"
    )
    rebuild_parser.add_argument(
        "source", help="a raw Parquet table or a folder of exported CSV files"
    )
    rebuild_parser.add_argument("output_dir")
    rebuild_parser.add_argument("--format", choices=SOURCE_FORMATS, default="csv")
    rebuild_parser.set_defaults(action=_run_rebuild)

    extend_parser = subparsers.add_parser(
        "extend", help="take newly arrived export files into a warehouse"
    )
    extend_parser.add_argument("export_dir")
    extend_parser.add_argument("warehouse_dir")
    extend_parser.set_defaults(action=_run_extend)

    model_parser = subparsers.add_parser(
        "model", help="stage six star tables from a cleaned CSV export"
    )
    model_parser.add_argument(
        "cleaned_csv", help="a headed CSV file or a folder of them"
    )
    model_parser.add_argument("staging_dir")
    model_parser.set_defaults(action=_run_model)

    load_parser = subparsers.add_parser(
        "load", help="load a warehouse from a folder of six CSV tables"
    )
    load_parser.add_argument("staging_dir")
    load_parser.add_argument("warehouse_dir")
    load_parser.set_defaults(action=_run_load)

    sql_parser = subparsers.add_parser(
        "sql", help="run Spark SQL on the warehouse tables by name"
    )
    sql_parser.add_argument("warehouse_dir")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_sql)
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.query]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, options.data_dir, output_dir=options.output_dir)
    result = query(spark, options.data_dir)
    return (
        write_table(result, options.output_dir, options.query)
        if options.output_dir
        else result
    )


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Rebuild(spark, options.source, options.output_dir, options.format).run()


def _run_extend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse_dir)
    previous_daily_counts = extend.orders_by_day(warehouse.table("fact_orders"))
    extend.extend_from_files(warehouse, options.export_dir)
    return extend.weekly_growth(warehouse, previous_daily_counts).filter(
        "added_orders > 0"
    )


def _run_model(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return handovers.model_cleaned_csv(spark, options.cleaned_csv, options.staging_dir)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return handovers.load_staging_folder(
        spark, options.staging_dir, options.warehouse_dir
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, options.warehouse_dir).sql(options.statement)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mealmile").setLevel(logging.INFO)
    options.action(build_session(options.master), options).show(
        options.rows, truncate=40
    )
