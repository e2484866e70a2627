"""Compare approximate results with exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom import schemas
from starloom.analytics import estimates, jobs
from starloom.analytics.customers import in_sample
from starloom.plans.layers import Layers
from starloom.quality.jobs import approx_column_profile
from tests.support import run_reference_query, ordered_rows, rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def normalize_text(text):
    return text.rstrip(" ").upper()


def test_active_customers(spark, data_dir):
    customers_by_day = defaultdict(list)
    for line in run_reference_query(data_dir, "silver_sales").to_pylist():
        if line["sls_cust_id"] is not None and line["sls_order_dt"]:
            customers_by_day[line["sls_order_dt"].toordinal()].append(
                line["sls_cust_id"]
            )
    result = ordered_rows(jobs.approx_active_customers(spark, data_dir))
    lines_per_day = sorted((day, len(ids)) for day, ids in customers_by_day.items())
    assert (
        sorted((day.toordinal(), line_count) for day, line_count, *_ in result)
        == lines_per_day
    )
    for day, _, *approx_counts in result:
        for window_days, estimate in zip((1, 30, 365), approx_counts):
            active_ids = set().union(
                *(
                    customers_by_day.get(day.toordinal() - offset, ())
                    for offset in range(window_days)
                )
            )
            assert is_within_tolerance(estimate, len(active_ids)), (day, window_days)


def test_active_customers_ignore_duplicates_and_row_order(spark, medium_dir):
    sales_df = Layers.open(spark, medium_dir).silver(schemas.SALES)
    expected_df, actual_df = (
        estimates.approx_active_customers(df)
        for df in (sales_df, sales_df.union(sales_df).repartition(5))
    )
    assert rows(expected_df.drop("line_count")) == rows(actual_df.drop("line_count"))


def test_order_value_quantiles(spark, data_dir):
    lines_by_order = defaultdict(list)
    for line in run_reference_query(data_dir, "silver_sales").to_pylist():
        if line["sls_ord_num"] is not None:
            lines_by_order[normalize_text(line["sls_ord_num"])].append(line)
    values_by_month = defaultdict(list)
    for lines in lines_by_order.values():
        if order_dates := [
            line["sls_order_dt"] for line in lines if line["sls_order_dt"]
        ]:
            values_by_month[min(order_dates).replace(day=1)].append(
                sum(line["sls_sales"] or 0 for line in lines)
            )

    result = ordered_rows(jobs.approx_order_value_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (month, len(values)) for month, values in values_by_month.items()
    )
    for month, count, *quantiles in result:
        values, rank_tolerance = sorted(values_by_month[month]), 0.005 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - rank_tolerance
                <= probability * count
                <= bisect_right(values, value) + rank_tolerance
            )


def test_hot_keys(spark, data_dir):
    sales = run_sql(data_dir, "SELECT * FROM crm_sales_details")
    result = ordered_rows(jobs.approx_hot_keys(spark, data_dir))
    for column in ("sls_cust_id", "sls_prd_key"):
        exact = Counter(
            normalize_text(str(key)) for key in sales[column].drop_null().to_pylist()
        )
        estimated = {key: count for name, key, count in result if name == column}
        assert {
            key for key, count in exact.items() if count > 0.005 * exact.total()
        } <= estimated.keys()
        for key, count in estimated.items():
            assert (
                exact[key] >= 0.004 * exact.total()
                and abs(count - exact[key]) <= 0.001 * exact.total()
            )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_size(spark):
    bucket = F.col("id") % 10_000
    customer_id = F.when(bucket < 51, -1).when(bucket < 90, -2).otherwise(F.col("id"))
    sales_df = spark.range(500_000).select(
        customer_id.alias("sls_cust_id"),
        F.lit(None).cast("string").alias("sls_prd_key"),
    )
    [(_, key, estimate)] = ordered_rows(estimates.approx_hot_keys(sales_df))
    assert key == "-1" and abs(estimate - 2550) <= 500


def test_column_profile(spark, data_dir):
    result = {
        row[:2]: row[2:] for row in ordered_rows(approx_column_profile(spark, data_dir))
    }
    assert len(result) == 32
    for table in schemas.BRONZE_SCHEMAS:
        raw = run_sql(data_dir, f"SELECT * FROM {table}")
        for column in raw.schema.names:
            values = raw[column].drop_null().to_pylist()
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            *exact_stats, approx_distinct = result[table, column]
            assert exact_stats == [raw.num_rows, raw[column].null_count, max_length]
            assert is_within_tolerance(approx_distinct, len(set(values)))


def test_sample_includes_all_sales_for_about_five_percent_of_customers(
    spark, medium_dir
):
    lines = rows(run_sql(medium_dir, "SELECT * FROM crm_sales_details"))
    sample = rows(jobs.sample_customer_sales(spark, medium_dir))
    all_ids = {line[2] for line in lines} - {None}
    sampled_ids = {line[2] for line in sample}
    assert sample == Counter(
        line for line in lines.elements() if line[2] in sampled_ids
    )
    assert (
        None not in sampled_ids
        and abs(len(sampled_ids) - 0.05 * len(all_ids)) <= 1 + len(all_ids) ** 0.5
    )


def test_sampling_depends_only_on_id_and_seed(spark):
    def sample_ids(ids_df, seed):
        return set(rows(ids_df.filter(in_sample("id", 0.05, seed))))

    baseline = sample_ids(spark.range(1000), 42)
    assert baseline == {
        row for row in sample_ids(spark.range(5000).repartition(3), 42) if row[0] < 1000
    }
    assert baseline != sample_ids(spark.range(1000), 43)
