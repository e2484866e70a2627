"""Command-line interface: `python -m starloom refresh | run | sql | superseded | jobs`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.shaping import union_with_label
from starloom.plans.layers import LAYERS
from starloom.plans.load_report import LoadFailed
from starloom.plans.refresh import refresh_warehouse
from starloom.registry import discover_jobs, takes_warehouse
from starloom.schemas import TEXT, columns
from starloom.session import LOAD_TIME_SETTING, build_session, load_time
from starloom.sources.extracts import MAX_REJECTS_PER_CHUNK, read_delivery
from starloom.sources.files import Location
from starloom.sources.sizing import scale_shuffle_partitions
from starloom.sources.tables import create_small_df
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a load failed."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    spark.conf.set(
        LOAD_TIME_SETTING, (options.load_time or load_time(spark)).isoformat()
    )
    try:
        result = options.action(spark, options)
    except LoadFailed as exc:
        log.error("%s", exc)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    scale_shuffle_partitions(spark, Location(spark, options.delivery).size())
    max_rejects = None if options.max_rejects < 0 else options.max_rejects
    refresh_warehouse(
        warehouse,
        read_delivery(spark, options.delivery),
        max_rejects,
        options.delivery_id,
    )
    return union_with_label(
        {layer: warehouse.table_scan(f"quality.{layer}_report") for layer in LAYERS},
        "layer",
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    scale_shuffle_partitions(spark, Location(spark, options.data).size())
    if options.warehouse and takes_warehouse(job):
        return job(
            spark, options.data, Warehouse(spark, options.warehouse, options.prefix)
        )
    return job(spark, options.data)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Warehouse(spark, options.warehouse, options.prefix).attach()
    return spark.sql(options.query)


def _list_superseded_folders(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    folders = Warehouse(spark, options.warehouse).superseded_folders()
    return create_small_df(
        spark, [{"folder": folder} for folder in folders], columns(folder=TEXT)
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    shared.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    shared.add_argument(
        "--prefix", default="", help="put before the names of the catalog's namespaces"
    )
    shared.add_argument("--load-time", type=datetime.fromisoformat, help="default: now")
    shared.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    shared.add_argument("--rows", type=int, default=50, help="how many rows to show")

    parser = argparse.ArgumentParser(
        "starloom", description="A sales warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    refresh = commands.add_parser(
        "refresh", parents=[shared], help="load a delivery and publish the star"
    )
    refresh.add_argument("delivery", help="folder with source_crm/ and source_erp/")
    refresh.add_argument("warehouse", help="root folder of the warehouse")
    refresh.add_argument(
        "--delivery-id", help="give the same id again to resume a load that stopped"
    )
    refresh.add_argument(
        "--max-rejects",
        type=int,
        default=MAX_REJECTS_PER_CHUNK,
        help="per chunk; -1 for no limit",
    )
    refresh.set_defaults(action=_refresh)

    run = commands.add_parser("run", parents=[shared], help="run one job")
    run.add_argument("job", choices=list(discover_jobs()), metavar="job")
    run.add_argument(
        "data", help="folder of source tables, or root folder of a warehouse"
    )
    run.add_argument(
        "--warehouse",
        help="the warehouse that the job works on; without it the run is a trial",
    )
    run.set_defaults(action=_run_job)

    sql = commands.add_parser("sql", parents=[shared], help="query a warehouse")
    sql.add_argument("warehouse", help="root folder of the warehouse")
    sql.add_argument("query")
    sql.set_defaults(action=_run_sql)

    superseded = commands.add_parser(
        "superseded", parents=[shared], help="list the folders that no table uses"
    )
    superseded.add_argument(
        "warehouse", help="root folder of the warehouse; nothing may be loading into it"
    )
    superseded.set_defaults(action=_list_superseded_folders)
    return parser
