"""Full loads of the bronze, silver and gold layers. Each overwrites its tables and is safe to retry after a failure."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.shaping import add_audit_column, conform_schema
from starloom.plans.layers import Layers
from starloom.plans.load_report import LoadReport, TableLoad, run_load
from starloom.plans.star_sources import StarSources
from starloom.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    EXTRACT_FILES,
    FACT_SALES,
    GOLD_SCHEMAS,
    LOAD_TIMESTAMP_COLUMN,
    SALES,
    SILVER_SCHEMAS,
    TEXT,
    columns,
)
from starloom.sources.extracts import (
    MAX_REJECTS_PER_CHUNK,
    REJECT_COLUMNS,
    MissingExtract,
    TooManyRejects,
    enforce_reject_limit,
    get_table_lines,
    parse_lines,
)
from starloom.sources.partitions import ORDER_MONTH, partition_by_order_month
from starloom.sources.tables import create_small_df
from starloom.sources.warehouse import Warehouse

CATALOG_SCHEMA = columns(
    relation_name=TEXT,
    column_name=TEXT,
    row_count=BIGINT,
    null_count=BIGINT,
    description=TEXT,
)

SALES_PARTITION_THRESHOLD_SETTING = "spark.starloom.monthlySalesFromBytes"
# Below this size, monthly partitions hold only a few megabytes each and small-file overhead outweighs the benefit.
DEFAULT_SALES_PARTITION_THRESHOLD_BYTES = 256 * 2**20


def load_bronze(
    warehouse: Warehouse,
    delivery: DataFrame,
    max_rejects: int | None = MAX_REJECTS_PER_CHUNK,
    delivery_id: str | None = None,
) -> LoadReport:
    """Overwrite the six bronze tables with a delivery's valid lines, writing rejects to `quarantine.<table>_lines`.

    A table fails if its file has no lines or a chunk has more than `max_rejects` malformed lines. Passing a
    `delivery_id` makes the load resumable: tables already loaded under that id are skipped.
    """
    steps = {
        table: partial(_stage_extract, warehouse, delivery, table, max_rejects)
        for table in BRONZE_SCHEMAS
    }
    loaded_tables = [
        table
        for table in BRONZE_SCHEMAS
        if delivery_id and warehouse.label(f"bronze.{table}") == delivery_id
    ]
    return run_load(warehouse, "bronze", steps, label=delivery_id, done=loaded_tables)


def _stage_extract(
    warehouse: Warehouse, delivery: DataFrame, table: str, max_rejects: int | None
) -> TableLoad:
    lines_df = get_table_lines(delivery, table)
    accepted, rejected = warehouse.stage_split(
        parse_lines(lines_df, BRONZE_SCHEMAS[table]),
        held=F.isnotnull("reason"),
        passed_to=(f"bronze.{table}", BRONZE_SCHEMAS[table].names),
        held_to=(f"quarantine.{table}_lines", REJECT_COLUMNS),
    )
    table_load = TableLoad(
        accepted, set_aside=[rejected], figures={"rows_rejected": rejected.rows}
    )
    if accepted.rows + rejected.rows == 0 and lines_df.isEmpty():
        table_load.error = MissingExtract(f"{EXTRACT_FILES[table]} has no lines")
    elif max_rejects is not None and rejected.rows > max_rejects:
        try:
            enforce_reject_limit(warehouse.scan(rejected), max_rejects)
        except TooManyRejects as error:
            table_load.error = error
    return table_load


def import_bronze(warehouse: Warehouse, layers: Layers) -> LoadReport:
    """Overwrite the six bronze tables with already typed rows, for example when migrating a warehouse."""

    def stage_table(table: str) -> TableLoad:
        return TableLoad(
            warehouse.stage(
                f"bronze.{table}",
                conform_schema(layers.bronze(table), BRONZE_SCHEMAS[table]),
            )
        )

    return run_load(
        warehouse,
        "bronze",
        {table: partial(stage_table, table) for table in BRONZE_SCHEMAS},
    )


def prepare_silver_table(
    layers: Layers, table: str, text_width: int | None = None
) -> DataFrame:
    """Conform a silver table to its storage schema, with the load timestamp as the last column."""
    return conform_schema(
        add_audit_column(layers.silver(table), layers.load_time),
        SILVER_SCHEMAS[table],
        text_width,
    )


def _should_partition_by_month(layers: Layers) -> bool:
    return layers.sales_bytes() >= int(
        layers.spark.conf.get(
            SALES_PARTITION_THRESHOLD_SETTING,
            str(DEFAULT_SALES_PARTITION_THRESHOLD_BYTES),
        )
    )


def load_silver(warehouse: Warehouse, layers: Layers | None = None) -> LoadReport:
    """Overwrite the six silver tables from `layers`, by default deriving them from the warehouse's bronze tables."""
    layers = layers or Layers.stored_in(warehouse, through="bronze")

    def stage_table(table: str) -> TableLoad:
        df = prepare_silver_table(layers, table)
        partition_by = None
        if table == SALES and _should_partition_by_month(layers):
            df = partition_by_order_month(df, "sls_order_dt", layers.sales_bytes())
            partition_by = ORDER_MONTH
        staged = warehouse.stage(
            f"silver.{table}",
            df,
            partition_by,
            null_cells=sum(
                F.count_if(F.isnull(name)) for name in SILVER_SCHEMAS[table].names
            ),
            **{LOAD_TIMESTAMP_COLUMN: F.max(LOAD_TIMESTAMP_COLUMN)},
        )
        return TableLoad(
            staged,
            figures={"rows_read": layers.bronze(table).count(), **staged.observed},
        )

    return run_load(
        warehouse,
        "silver",
        {table: partial(stage_table, table) for table in SILVER_SCHEMAS},
    )


def publish_gold(
    warehouse: Warehouse, layers: Layers | None = None, by_month: bool = False
) -> DataFrame:
    """Publish the star schema from `layers` (by default the warehouse's silver tables) and return its data catalog.

    Gold is materialized because views would regenerate the surrogate keys on every read. All three tables are
    staged first and then published atomically. They are available to SQL in the `gold` namespace, with a comment
    on every column, and by their unqualified names in this session. The fact table is partitioned by order month
    if it is large or `by_month` is set.
    """
    layers = layers or Layers.stored_in(warehouse, through="silver")

    def stage_table(table: str) -> TableLoad:
        df = conform_schema(layers.gold(table), GOLD_SCHEMAS[table])
        partition_by = None
        if table == FACT_SALES and (by_month or _should_partition_by_month(layers)):
            df = partition_by_order_month(df, "order_date", layers.sales_bytes())
            partition_by = ORDER_MONTH
        null_counts = {
            name: F.count_if(F.isnull(name)) for name in GOLD_SCHEMAS[table].names
        }
        return TableLoad(
            warehouse.stage(f"gold.{table}", df, partition_by, **null_counts)
        )

    steps = {table: partial(stage_table, table) for table in GOLD_SCHEMAS}
    report = run_load(
        warehouse, "gold", steps, StarSources.current(warehouse).label, together=True
    ).raise_on_failure()
    register_gold_views(warehouse)

    catalog_rows = []
    for table, table_load in report.tables.items():
        published_df = warehouse.spark.table(warehouse.sql_name(f"gold.{table}"))
        catalog_rows += [
            {
                "relation_name": table,
                "column_name": column.name,
                "row_count": table_load.staged.rows,
                "null_count": table_load.staged.observed[column.name],
                "description": column.metadata["comment"],
            }
            for column in published_df.schema
        ]
    return create_small_df(warehouse.spark, catalog_rows, CATALOG_SCHEMA)


def register_gold_views(warehouse: Warehouse) -> None:
    """Register the gold tables as temporary views under their unqualified names, resolved on every query."""
    for table in GOLD_SCHEMAS:
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table} AS TABLE {warehouse.sql_name(f'gold.{table}')}"
        )
