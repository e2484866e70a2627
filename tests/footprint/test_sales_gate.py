from collections import Counter
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrameWriter

from starloom.quality import audits
from starloom.schemas import LOAD_TIMESTAMP_COLUMN, SALES, SILVER_SCHEMAS
from starloom.session import default_setting
from starloom.sources.warehouse import Warehouse
from tests.support import get_executed_plan, create_df, rows

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_sales_are_validated_without_sort(plain):
    dates = [date(2024, 1, 1)] * 3
    sales_df = create_df(
        plain,
        SILVER_SCHEMAS[SALES],
        [("SO1", "p1", 1, *dates, 2, 1, 2), ("SO2", "P2", None, *dates, 2, 1, 2)],
    )
    products_df = create_df(plain, "prd_key string, prd_end_dt date", [("P1", None)])
    validated_df = audits.with_quarantine_reasons(
        sales_df.drop(LOAD_TIMESTAMP_COLUMN),
        products_df,
        create_df(plain, "cst_id bigint", [(1,)]),
    )
    assert "Sort" not in get_executed_plan(validated_df)
    assert rows(validated_df.select("reasons")) == Counter(
        [("",), ("unknown_product,unknown_customer",)]
    )


def test_valid_and_quarantined_rows_use_concurrent_writers_by_default(
    plain, monkeypatch
):
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def spy_write(*args, **kwargs):
        writer_limits.append(int(plain.conf.get(MAX_FILE_WRITERS_SETTING)))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    ids_df = plain.range(10)
    staged_tables = Warehouse.trial(plain).stage_split(
        ids_df, ids_df.id < 3, ("silver.ids", ["id"]), ("quarantine.ids", ["id"])
    )
    assert [table.rows for table in staged_tables] == [7, 3]
    assert (
        min(writer_limits) > 2
        and plain.conf.get(MAX_FILE_WRITERS_SETTING, None) is None
    )


def test_default_setting_persists_until_last_overlapping_context_exits(plain):
    with ExitStack() as stack:
        with default_setting(plain, MAX_FILE_WRITERS_SETTING, "5"):
            stack.enter_context(default_setting(plain, MAX_FILE_WRITERS_SETTING, "5"))
        assert plain.conf.get(MAX_FILE_WRITERS_SETTING) == "5"
    assert plain.conf.get(MAX_FILE_WRITERS_SETTING, None) is None
