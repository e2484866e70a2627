from starloom import schemas
from starloom.plans import jobs, loads
from starloom.sources import warehouse as storage
from starloom.sources.partitions import NULL_PARTITION, ORDER_MONTH
from tests.support import get_executed_plan, write_tables


def test_large_fact_table_is_partitioned_by_month_without_rebalance(
    spark, warehouse, settings, watch, tmp_path
):
    settings(
        {
            loads.SALES_PARTITION_THRESHOLD_SETTING: "0",
            "spark.starloom.gatherSalesUpToBytes": "0",
        }
    )
    sales_rows = [
        ("SO1", "P1", 1, 20240105),
        ("SO2", "P1", 1, 20240205),
        ("SO3", "P1", 1, 0),
    ]
    written_dfs = watch(storage, "write_observed")
    jobs.publish_gold(
        spark, write_tables(tmp_path / "raw", {schemas.SALES: sales_rows}), warehouse
    )
    [fact_df] = [df for df in written_dfs if ORDER_MONTH in df.columns]
    assert "REBALANCE" not in get_executed_plan(fact_df)
    assert warehouse.contents("gold.fact_sales").partitions.keys() == {
        "202401",
        "202402",
        NULL_PARTITION,
    }
    assert warehouse.table_scan("gold.fact_sales").count() == 3
