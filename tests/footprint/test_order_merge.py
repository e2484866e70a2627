from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from starloom.plans import merges
from starloom.schemas import SALES, SALES_INCREMENTS
from starloom.sources import warehouse as storage
from tests.support import get_executed_plan, create_df, rows


def test_merge_rewrites_unchanged_orders_without_shuffle(
    spark, warehouse, settings, watch
):
    settings(
        {
            "spark.starloom.gatherSalesUpToBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "8k",
        }
    )
    arrival_time = datetime(2025, 1, 2)
    existing_rows = [
        (order_number, "OLD", 1, 20240105)
        for order_number in [None, *(f"so{n} " for n in range(4000))]
    ]
    incoming_rows = [
        (f"SO{n}", "NEW", 1, 20240205, *[None] * 5, arrival_time)
        for n in range(3500, 7000)
    ]
    merges.init_sales(warehouse, create_df(spark, SALES, existing_rows * 2))
    written_dfs = watch(storage, "write_observed")
    merges.merge_sales_orders(
        warehouse, create_df(spark, SALES_INCREMENTS, incoming_rows)
    )
    expected = Counter(row[:2] for row in existing_rows[:3501] * 2 + incoming_rows)
    assert (
        rows(merges.read_live_sales(warehouse).select("sls_ord_num", "sls_prd_key"))
        == expected
    )
    assert "Exchange" not in get_executed_plan(written_dfs[-1]).partition("FileScan")[0]


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(plain):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    keys_df = plain.range(0, 20_000, 20).toDF("listed")
    split_dfs = merges.screen(
        plain.range(20_000), F.col("id"), keys_df, F.col("listed")
    )
    candidate_rows, unmatched_rows = map(rows, split_dfs)
    assert candidate_rows + unmatched_rows == rows(plain.range(20_000))
    assert rows(keys_df) <= candidate_rows and candidate_rows.total() < 2000
