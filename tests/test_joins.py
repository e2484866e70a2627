from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.identity.matching import match_duplicate_customers
from starloom.operators import joins
from starloom.operators.spreading import PAIRS_PER_TILE_SETTING
from starloom.plans.gold import with_demographics
from starloom.sources.scratch import materialize
from starloom.streaming.customers import match_late_customers
from tests.support import get_executed_plan, create_df, largest_task_share, rows


def test_lookup_join_normalizes_keys_keeps_unmatched_rows_and_fans_out_on_duplicates(
    spark,
):
    df = create_df(spark, "key string", [("a ",), (" a",), ("b",), (None,)])
    lookup_df = create_df(
        spark, "id string, value int", [("A", 1), ("b", 2), ("B  ", 3), (None, 4)]
    )
    assert rows(joins.lookup_join(df, lookup_df, "key", "id").drop("id")) == Counter(
        [("a ", 1), (" a", None), ("b", 2), ("b", 3), (None, None)]
    )


def test_skewed_lookup_key_is_salted_without_changing_results(
    spark, settings, as_on_a_cluster
):
    df = create_df(
        spark,
        "key string",
        [("hot",), ("HOT",), ("warm",), ("k7",), ("none",), (None,)],
    )
    join_key = (
        F.when(F.col("id") % 3 == 0, "hot")
        .when(F.col("id") < 20, "warm")
        .otherwise(F.concat(F.lit("k"), "id"))
    )
    lookup_df = materialize(spark.range(3000).select(join_key.alias("name"), "id"))
    expected = rows(joins.lookup_join(df, lookup_df, "key", "name"))

    settings({PAIRS_PER_TILE_SETTING: "200"})
    salted_df = joins.lookup_join(df, lookup_df, "key", "name")
    assert rows(salted_df) == expected
    assert (
        max(rows(salted_df.select(F.spark_partition_id())).values())
        < expected.total() / 3
    )


@pytest.fixture
def small_tiles(settings):
    settings({PAIRS_PER_TILE_SETTING: "3000"})


def test_erp_join_on_blank_customer_number_is_distributed_across_tasks(
    spark, small_tiles
):
    customers = create_df(
        spark,
        "cst_id int, cst_key string",
        [*((n, " ") for n in range(200)), (200, "CU1"), (201, None)],
    )
    demographics = create_df(
        spark,
        "cid string, bdate date, gen string",
        [("", None, "n/a")] * 200 + [("cu1", None, "Male")],
    )
    pairs = with_demographics(customers.coalesce(1), demographics.coalesce(1)).select(
        "cst_id", "gen"
    )
    assert rows(pairs) == {(n, "n/a"): 200 for n in range(200)} | {
        (200, "Male"): 1,
        (201, None): 1,
    }
    assert largest_task_share(pairs) < 0.3


def test_matching_on_same_name_and_birthdate_is_distributed_across_tasks(
    spark, small_tiles, monkeypatch
):
    customers = spark.range(200).selectExpr(
        "id AS customer_id",
        "'Ada' AS first_name",
        "'Oak' AS last_name",
        "DATE '1900-01-01' AS birthdate",
    )
    join_results, spread_join = [], joins.spread_join
    monkeypatch.setattr(
        "starloom.identity.matching.spread_join",
        lambda *args: join_results.append(spread_join(*args)) or join_results[-1],
    )
    pairs = match_duplicate_customers(customers).select(
        "customer_id_a", "customer_id_b"
    )
    assert rows(pairs) == Counter(combinations(range(200), 2))
    assert largest_task_share(join_results[-1]) < 0.3


def test_late_customer_join_on_skewed_id_is_distributed_across_tasks(
    spark, small_tiles
):
    def create_log_df(count, hour_expr, *columns):
        delivered_at = f"TIMESTAMP_NTZ '2025-01-02' + make_dt_interval(0, {hour_expr}) AS delivered_at"
        return spark.range(count).selectExpr(
            "7L AS id", delivered_at, f"2870L + {hour_expr} div 168 AS week", *columns
        )

    sales = create_log_df(
        201,
        "if(id = 200, 169, 168)",
        "string(id) AS sls_ord_num",
        "'P1' AS sls_prd_key",
    )
    matches = match_late_customers(
        sales, create_log_df(200, "0", "'CU7' AS cst_key")
    ).select("sls_ord_num", "cst_key")
    assert rows(matches) == {(str(n), "CU7"): 200 for n in range(200)} | {
        ("200", None): 1
    }
    assert largest_task_share(matches) < 0.3


def test_streaming_lookup_join_handles_skewed_key_with_tiling(
    spark, small_tiles, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id bigint").parquet(str(tmp_path / "in"))
    joined_df = joins.lookup_join(
        stream,
        spark.range(101).selectExpr("id div 100 AS key", "id AS value"),
        "id",
        "key",
    )
    writer = joined_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "state")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "out")).awaitTermination()
    actual = rows(spark.read.parquet(str(tmp_path / "out")).drop("key"))
    assert actual == Counter(
        [*((0, value) for value in range(100)), (1, 100), (2, None)]
    )


def test_aqe_splits_skewed_input_key(spark, settings, as_on_a_cluster):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    sales = spark.range(30_000, numPartitions=8).withColumn(
        "buyer", F.col("id") % 2 * F.col("id")
    )
    flagged_df = joins.flag_known_keys(
        sales, "buyer", joins.build_key_set(spark.range(500), "id"), "known"
    )
    assert "skew=true" in get_executed_plan(flagged_df)


def test_surrogate_keys_replace_natural_keys(spark):
    fact = create_df(spark, "product string, amount int", [("p", 5), ("q", 6)])
    products = create_df(
        spark, "product_key bigint, product string, colour string", [(1, "P", "red")]
    )
    joined_df = joins.lookup_surrogate_keys(
        fact, [joins.KeyLookup(products, "product", "product", "product_key")]
    )
    assert joined_df.columns == ["amount", "product_key"]
    assert rows(joined_df) == Counter([(5, 1), (6, None)])
