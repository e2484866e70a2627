import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starloom.operators.ordering import (
    add_quantile_scores,
    rank_in_group,
    add_running_totals,
    surrogate_key,
)
from tests.support import create_df, rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def scores():
    """Return skewed (group, value) rows, a third of which are identical."""
    rng = random.Random(5)
    records = [
        (rng.choice(["a", "b", None]), rng.randrange(-20, 60)) for _ in range(400)
    ] + [("a", 0)] * 200
    rng.shuffle(records)
    return records


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_ordered_and_contiguous_regardless_of_partitioning(
    spark, scores, partitions
):
    df = create_df(spark, "team string, points int", scores).repartition(partitions)
    sorted_records = sorted(scores, key=lambda record: (-record[1], record[0] or ""))
    expected = [(key, *record) for key, record in enumerate(sorted_records, start=10)]
    assert rows(surrogate_key(df, [F.desc("points")], "key", start=10)) == Counter(
        expected
    )


def test_identical_rows_are_numbered_across_multiple_tasks(spark):
    numbered_df = surrogate_key(
        spark.range(800, numPartitions=8).select(F.lit("same").alias("text")),
        ["text"],
        "key",
    )
    assert len(numbered_df.inputFiles()) > 4
    assert rows(numbered_df.select("key")) == Counter((key,) for key in range(1, 801))


def test_downstream_filter_preserves_surrogate_keys(spark):
    assert (
        surrogate_key(spark.range(100), ["id"], "key").filter("id = 41").first()["key"]
        == 42
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = [None if n % 7 == 0 else n * (-1) ** n for n in range(300)]
    df = create_df(spark, "n int, amount int", list(enumerate(amounts)))
    result, totals = add_running_totals(
        df, ["n"], so_far=F.col("amount"), place=F.lit(1)
    )
    running_totals = list(accumulate(amount or 0 for amount in amounts))
    assert rows(result.select("place", "so_far")) == Counter(
        enumerate(running_totals, start=1)
    )
    assert totals == {"so_far": running_totals[-1], "place": 300}


def test_ties_share_a_rank_and_null_keys_form_a_group(spark, scores):
    ranked_df = rank_in_group(
        create_df(spark, "team string, points int", scores), ["team"], "points", "rank"
    )
    expected = [
        (team, points, 1 + sum(t == team and p > points for t, p in scores))
        for team, points in scores
    ]
    assert rows(ranked_df) == Counter(expected)


def test_scores_increase_exactly_at_quantile_boundaries(spark, scores):
    points = [value for _, value in scores]
    df = create_df(spark, "points int", [(value,) for value in points])
    scored_df = add_quantile_scores(
        df,
        {"high": F.col("points"), "low": -F.col("points"), "flat": F.lit(3)},
        levels=5,
    )
    expected = [
        (
            value,
            1 + 5 * sum(p < value for p in points) // 600,
            1 + 5 * sum(p > value for p in points) // 600,
            1,
        )
        for value in points
    ]
    assert rows(scored_df) == Counter(expected)
