"""Text width validation for typed raw tables, which bypass the CSV reader's width check."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.schemas import BIGINT, TEXT, TEXT_WIDTH, columns
from starloom.sources.tables import create_small_df
from starloom.sources.warehouse import Warehouse

REPORT_SCHEMA = columns(
    table_name=TEXT,
    column_name=TEXT,
    too_long=BIGINT,
    at_limit=BIGINT,
    rows_passed=BIGINT,
    rows_held=BIGINT,
)


def enforce_text_width(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], width: int = TEXT_WIDTH
) -> DataFrame:
    """Write rows within the width limit to `gated.<table>` and the rest, untruncated, to `quarantine.<table>_too_wide`.

    Quarantined rows list the failing columns in `long_columns`. The returned report counts, per text column, values
    over the limit and values of exactly `width` characters, which pass but may have been truncated upstream. Each
    table is read once.
    """
    tasks = {
        table: partial(_enforce_table_width, warehouse, table, df, width)
        for table, df in tables.items()
    }
    reports = run_concurrently(warehouse.spark, tasks)
    return create_small_df(
        warehouse.spark,
        [row for report in reports.values() for row in report],
        REPORT_SCHEMA,
    )


def _enforce_table_width(
    warehouse: Warehouse, table: str, rows: DataFrame, width: int
) -> list[dict]:
    lengths = {
        column.name: F.length(column.name)
        for column in rows.schema
        if column.dataType == TEXT
    }
    long_columns = F.concat_ws(
        ",", *(F.when(length > width, name) for name, length in lengths.items())
    )
    valid, quarantined = warehouse.stage_split(
        rows.withColumn("long_columns", long_columns),
        held=F.col("long_columns") != "",
        passed_to=(f"gated.{table}", rows.columns),
        held_to=(f"quarantine.{table}_too_wide", [*rows.columns, "long_columns"]),
        **{
            name: F.array(F.count_if(length > width), F.count_if(length == width))
            for name, length in lengths.items()
        },
    )
    warehouse.commit(quarantined, valid)
    return [
        dict(
            zip(
                REPORT_SCHEMA.names,
                (table, name, *valid.observed[name], valid.rows, quarantined.rows),
            )
        )
        for name in lengths
    ]
