"""Evaluate models on held-out data against simple baselines."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom import schemas
from starloom.learning import (
    demand,
    jobs,
    product_lines,
    recommendations,
    repurchase,
    segments,
    tastes,
)
from starloom.plans.layers import Layers
from tests.support import run_reference_query, create_df, ordered_rows, rows

JULY = date(2024, 7, 1)
NOVEMBER = date(2024, 11, 1)


@pytest.fixture(scope="module")
def layers(spark, medium_dir):
    return Layers.open(spark, medium_dir)


def read_purchases(data_dir):
    lines = ordered_rows(
        run_reference_query(data_dir, "silver_sales").select(
            ["sls_cust_id", "sls_order_dt", "sls_prd_key"]
        )
    )
    return [
        (customer, day, key and key.rstrip(" ").upper())
        for customer, day, key in lines
        if customer is not None and day
    ]


def sales_before(layers, cutoff):
    return (
        layers.silver(schemas.SALES)
        .filter(F.col("sls_order_dt") < cutoff.isoformat())
        .repartition(3)
    )


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, medium_dir):
    result = jobs.customer_segments(spark, medium_dir).toArrow()
    assert rows(result.select(range(4))) == rows(
        run_reference_query(medium_dir, "customer_rfm_scores").select(range(4))
    )
    table = np.array(ordered_rows(result))
    log_features = np.log1p(table[:, 1:4].clip(0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = table[:, 4] - 1

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        current = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        previous = None
        while not np.array_equal(current, previous):
            current, previous = (
                squared_distances(points, current).argmin(axis=1),
                current,
            )
        return squared_distances(points, current).min(axis=1).sum()

    distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 1.05 * min(
        map(compute_kmeans_inertia, range(10))
    )
    repartitioned_result = segments.customer_segments(
        spark.createDataFrame(result.drop(["segment"])).repartition(5)
    )
    assert rows(repartitioned_result) == rows(result)


@pytest.mark.parametrize("distinct, used", [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_all_segments_are_used_given_enough_distinct_customers(spark, distinct, used):
    customers = [(n, min(n, distinct - 1), 1, -n) for n in range(300)]
    df = create_df(
        spark,
        "customer_id bigint, recency_days int, frequency bigint, monetary bigint",
        customers,
    )
    assignments = set(
        rows(segments.customer_segments(df).select("recency_days", "segment"))
    )
    assert len(assignments) == distinct and {
        segment for _, segment in assignments
    } == set(range(1, used + 1))


def area_under_curve(scores, labels):
    score_diffs = scores[labels][:, None] - scores[~labels]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_repurchase_scores_beat_recency_and_constant_baselines_without_leakage(
    spark, medium_dir, layers
):
    last_order_dates, repeat_customers = {}, set()
    for customer, day, _ in read_purchases(medium_dir):
        if day < JULY:
            last_order_dates[customer] = max(day, last_order_dates.get(customer, day))
        elif day.year == 2024:
            repeat_customers.add(customer)
    result = jobs.repurchase_scores(spark, medium_dir).toArrow()
    customers, probability, labels = (np.array(column) for column in result.columns)
    assert sorted(zip(customers, labels)) == sorted(
        (customer, customer in repeat_customers) for customer in last_order_dates
    )
    recency = np.array(
        [last_order_dates[customer].toordinal() for customer in customers]
    )
    assert area_under_curve(probability, labels) > area_under_curve(recency, labels)
    assert ((probability - labels) ** 2).mean() < labels.var()
    pre_cutoff_result = repurchase.repurchase_scores(sales_before(layers, JULY), JULY)
    assert rows(pre_cutoff_result.drop("bought")) == rows(result.drop(["bought"]))


def test_repurchase_scores_are_probabilities_on_edge_case_data(spark, awkward_dir):
    scores = ordered_rows(jobs.repurchase_scores(spark, awkward_dir))
    assert scores and all(0 <= probability <= 1 for _, probability, _ in scores)


def test_forecast_beats_previous_month_average_without_leakage(spark, large_dir):
    layers = Layers.open(spark, large_dir)
    line_counts = rows(
        run_reference_query(large_dir, "sales_with_products").select(
            ["category", "sls_order_dt"]
        )
    )
    result = jobs.forecast_category_demand(spark, large_dir).toArrow()
    assert sum(result["actual_lines"].to_pylist()) >= 10_000
    assert set(rows(result.select(["category"])).values()) == {61}
    error = baseline_error = 0
    for category, day, forecast, actual in ordered_rows(result):
        assert actual == line_counts[category, day] and forecast >= 0
        error += abs(forecast - actual)
        baseline_error += abs(
            sum(line_counts[category, date(2024, 10, n)] for n in range(1, 32)) / 31
            - actual
        )
    assert error <= 0.8 * baseline_error
    products = layers.lookup_table(schemas.DIM_PRODUCTS, ["category"])
    pre_cutoff_result = demand.forecast_category_demand(
        sales_before(layers, NOVEMBER), products, NOVEMBER
    )
    assert rows(pre_cutoff_result.drop("actual_lines")) == rows(
        result.drop(["actual_lines"])
    )


def test_forecast_learns_seasonality_from_any_prior_year(spark):
    days = [date(2015, 8, 1) + timedelta(n) for n in range(160)] + [
        NOVEMBER - timedelta(n) for n in range(1, 85)
    ]
    lines = [("P1", day) for day in days for _ in range(4 if day.month == 12 else 1)]
    products = create_df(
        spark, "product_number string, category string", [("P1", "Gear")]
    )
    sales = create_df(spark, "sls_prd_key string, sls_order_dt date", lines)
    result = demand.forecast_category_demand(sales, products, NOVEMBER)
    forecast = dict(ordered_rows(result.select("order_date", "forecast_lines")))
    assert (
        forecast[date(2024, 11, 12)],
        forecast[date(2024, 12, 10)],
    ) == pytest.approx((1, 4), rel=0.1)


def test_forecast_is_finite_on_edge_case_data(spark, awkward_dir):
    forecasts = [
        row[2]
        for row in ordered_rows(jobs.forecast_category_demand(spark, awkward_dir))
    ]
    assert forecasts and np.isfinite(forecasts).all() and min(forecasts) >= 0


def get_validated_recommendations(spark, data_dir):
    """Return recommendations and past purchases by customer.

    Assert that each customer gets as many recommendations as possible (up to five), none already purchased.
    """
    purchased = defaultdict(set)
    recs = defaultdict(dict)
    for customer, day, product in read_purchases(data_dir):
        if day < JULY and product is not None:
            purchased[customer].add(product)
    for customer, rank, product in ordered_rows(
        jobs.recommend_products(spark, data_dir)
    ):
        recs[customer][rank] = product
    catalog = set().union(*purchased.values())
    assert recs.keys() <= purchased.keys()
    for customer, products in purchased.items():
        candidates = catalog - products
        assert sorted(recs[customer]) == list(range(1, min(5, len(candidates)) + 1))
        assert len(candidates.intersection(recs[customer].values())) == len(
            recs[customer]
        )
    return recs, purchased


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium_dir, layers
):
    recs, purchased = get_validated_recommendations(spark, medium_dir)
    held_out = {
        (customer, product)
        for customer, day, product in read_purchases(medium_dir)
        if day >= JULY
    }
    popularity = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        (customer, p)
        for customer in purchased
        for p in [p for p in best_sellers if p not in purchased[customer]][:5]
    }
    recommended = Counter(
        (customer, *rec) for customer in recs for rec in recs[customer].items()
    )
    assert sum(
        (customer, product) in held_out for customer, _, product in recommended
    ) > 1.2 * len(baseline & held_out)
    assert (
        rows(recommendations.recommend_products(sales_before(layers, JULY), JULY))
        == recommended
    )


def test_recommendations_beat_popularity_baseline_on_long_tail_catalog(spark):
    rng = random.Random(3)
    purchased = {}
    held_out = set()
    for customer in range(3000):
        preferred = [f"P{customer % 4}-{n}" for n in rng.sample(range(16), 10)]
        purchased[customer] = {
            *preferred[:7],
            *(f"RARE{rng.randrange(10**6)}" for _ in range(12)),
        }
        held_out |= {(customer, product) for product in preferred[7:]}
    popularity = Counter(
        product for products in purchased.values() for product in products
    )
    assert len(popularity) > 30_000
    lines = [
        ("SO1", product, customer, date(2024, 1, 1), 1)
        for customer in purchased
        for product in purchased[customer]
    ]
    schema = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_sales bigint"
    recommended = rows(
        recommendations.recommend_products(create_df(spark, schema, lines), JULY).drop(
            "place"
        )
    )
    best_sellers = [product for product, _ in popularity.most_common(20)]
    baseline = {
        (customer, p)
        for customer in purchased
        for p in [p for p in best_sellers if p not in purchased[customer]][:5]
    }
    assert len(held_out.intersection(recommended)) > 2 * len(held_out & baseline)


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark, awkward_dir):
    recs, _ = get_validated_recommendations(spark, awkward_dir)
    assert min(map(len, recs.values())) < 5


def test_recommendations_are_independent_of_page_size(spark, awkward_dir):
    sales = Layers.open(spark, awkward_dir).silver(schemas.SALES)
    single_page, multi_page = (
        recommendations.recommend_products(sales, JULY, page_size=size)
        for size in (1000, 2)
    )
    assert rows(single_page) == rows(multi_page)


def test_customers_of_disjoint_product_ranges_never_share_a_cluster(spark):
    rng = random.Random(2)
    purchases = [
        (customer, f"P{customer % 3}-{n}")
        for customer in range(600)
        for n in rng.sample(range(20), 6)
    ]
    assignments = ordered_rows(
        tastes.cluster_by_preference(
            create_df(spark, "customer_id bigint, product_number string", purchases), 8
        )
    )
    assert sorted(row[:2] for row in assignments) == [
        (customer, 6) for customer in range(600)
    ]
    assert len(
        {(cluster, customer % 3) for customer, _, cluster in assignments}
    ) == len({cluster for _, _, cluster in assignments})


def test_product_line_classifier_learns_from_training_rows_only(layers):
    products = layers.gold(schemas.DIM_PRODUCTS)
    result = ordered_rows(product_lines.infer_product_line(products))
    assert len(result) == products.count()
    [(majority_class, _)] = Counter(
        label for _, _, label, split, _ in result if split == "train"
    ).most_common(1)
    held_out = [
        (label, predicted)
        for key, _, label, split, predicted in result
        if split == "test" and key % 5 == 0
    ]
    accuracy_gain = np.mean(
        [
            (label == predicted) - (label == majority_class)
            for label, predicted in held_out
        ]
    )
    assert accuracy_gain >= 0.3

    masked_label = F.when(F.col("product_key") % 5 == 0, "Unheard of").otherwise(
        F.col("product_line")
    )
    masked_result = ordered_rows(
        product_lines.infer_product_line(
            products.withColumn("product_line", masked_label)
        )
    )
    assert {(row[0], row[-1]) for row in masked_result} == {
        (row[0], row[-1]) for row in result
    }


def test_predicted_product_lines_are_training_labels_on_edge_case_data(
    spark, awkward_dir
):
    result = ordered_rows(jobs.infer_product_line(spark, awkward_dir))
    assert {row[-1] for row in result} <= {
        label for _, _, label, split, _ in result if split == "train"
    }
