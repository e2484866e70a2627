import random
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions.text import fold
from starloom.operators.versions import (
    as_of_join,
    build_scd2_history,
    get_latest_per_key,
    add_validity_end_date,
)
from tests.support import get_executed_plan, create_df, rows

JAN = date(2020, 1, 1)
FEB = date(2020, 2, 1)
MAR = date(2020, 3, 1)


def test_latest_per_key_keeps_latest_record_and_breaks_ties_by_smallest_value(spark):
    records = [
        (1, "a", JAN),
        (1, "c", FEB),
        (1, "b", FEB),
        (1, "a", None),
        (2, "x", None),
        (2, None, None),
    ]
    latest_df = get_latest_per_key(
        create_df(spark, "id int, name string, day date", records), ["id"], ["day"]
    )
    assert rows(latest_df) == Counter([(1, "b", FEB), (2, None, None)])


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    assert "row_number(), 1, Partial" in get_executed_plan(
        get_latest_per_key(df, ["key"], ["id"])
    )


def test_version_superseded_on_start_date_ends_on_previous_day(spark):
    versions = create_df(
        spark,
        "id int, key string, start date",
        [(2, "k", FEB), (1, "K ", FEB), (3, "k", MAR)],
    )
    end_dates_df = add_validity_end_date(versions, ["key"], "start", "end").select(
        "id", "end"
    )
    assert rows(end_dates_df) == Counter(
        [(1, date(2020, 1, 31)), (2, date(2020, 2, 29)), (3, None)]
    )


def test_salted_end_dates_match_unsalted_window(spark, as_on_a_cluster):
    rng = random.Random(3)
    start_times = [
        None,
        *(datetime(2020, 1, 1) + timedelta(hours=7 * step) for step in range(12)),
    ]
    keys = ["hot", "HOT ", "hot", None, "a", "b"]
    records = [
        (rng.choice(keys), rng.choice(start_times), rng.randrange(4))
        for _ in range(3000)
    ]
    versions = create_df(spark, "key string, start timestamp_ntz, cost int", records)
    next_start = F.lead("start").over(
        Window.partitionBy(fold("key")).orderBy("start", "key", "cost")
    )
    expected_df = versions.withColumn("end", F.date_sub(next_start.cast("date"), 1))
    assert rows(add_validity_end_date(versions, ["key"], "start", "end")) == rows(
        expected_df
    )


def test_end_date_computation_spreads_skewed_key_across_partitions(
    spark, as_on_a_cluster
):
    start = F.date_from_unix_date((F.col("id") % 50).cast("int"))
    versions = spark.range(20_000, numPartitions=4).select(
        "id", F.lit("hot").alias("key"), start.alias("start")
    )
    end_dates_df = add_validity_end_date(versions, ["key"], "start", "end").select(
        F.spark_partition_id(), "end"
    )
    assert (
        max(
            Counter(
                partition_id for partition_id, _ in rows(end_dates_df).elements()
            ).values()
        )
        < 20_000 / 4
    )


def test_scd2_history_collapses_only_consecutive_duplicate_states(spark):
    states = [
        (1, JAN, None),
        (1, date(2020, 1, 9), None),
        (1, FEB, "x"),
        (1, MAR, None),
    ]
    history = build_scd2_history(
        create_df(spark, "id int, day date, state string", states),
        ["id"],
        "day",
        ["state"],
    )
    assert rows(history) == Counter(
        [
            (1, 1, None, JAN, date(2020, 1, 31)),
            (1, 2, "x", FEB, date(2020, 2, 29)),
            (1, 3, None, MAR, None),
        ]
    )


def test_as_of_join_includes_same_day_version_and_never_matches_nulls(spark):
    events = create_df(
        spark,
        "key string, day date",
        [("a", JAN), ("a", FEB), ("a", MAR), ("b", MAR), (None, MAR)],
    )
    costs = [("a", FEB, 1), ("a", MAR, None), (None, JAN, 9), ("b", None, 9)]
    versions = create_df(spark, "key string, day date, cost int", costs)
    assert rows(as_of_join(events, versions, ["key"], "day")) == Counter(
        [
            ("a", JAN, None),
            ("a", FEB, 1),
            ("a", MAR, None),
            ("b", MAR, None),
            (None, MAR, None),
        ]
    )
