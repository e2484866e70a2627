"""Check analytics and data quality jobs against hand-computed results covering ties, nulls and boundary values."""

from collections import Counter
from datetime import date, datetime

import pytest

from starloom import schemas
from starloom.analytics import jobs as analytics
from starloom.plans import steps
from starloom.quality import jobs as quality
from tests.support import rows, write_tables
from tests.tidy import CLEAN_SNAPSHOT


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that collects a job's rows on the clean snapshot, with sales and products overridden."""

    def run_job(job, sales=(), products=CLEAN_SNAPSHOT[schemas.PRODUCTS]):
        tables = {**CLEAN_SNAPSHOT, schemas.SALES: sales, schemas.PRODUCTS: products}
        return rows(job(spark, write_tables(tmp_path, tables)))

    return run_job


def make_sales_line(
    order_date,
    price=10,
    quantity=1,
    product="P1",
    buyer=1,
    order="SO1",
    shipped=0,
    due=0,
):
    return order, product, buyer, order_date, shipped, due, None, quantity, price


def version(version_id, key, start, cost=1, product_line="R", end=None):
    return (
        version_id,
        key,
        "Bell",
        cost,
        product_line,
        start and datetime(*start),
        end and datetime(*end),
    )


def month(year, month_number):
    return date(year, month_number, 1)


def test_margin_uses_product_version_effective_on_order_date(result):
    products = [
        version(1, "AA-BB-P1", (2024, 1, 10), cost=2),
        version(2, "AA-BB-P1", (2024, 1, 20, 15), cost=3, product_line="M"),
        version(None, "AA-BB-P2", (2024, 2, 1), cost=9),
        version(5, "CC-DD-P2", (2024, 2, 1), cost=4),
        version(5, "EE-FF-P2", (2024, 2, 1), cost=5, product_line="T"),
        version(6, "AA-BB-P3", None),
    ]
    sales = [
        make_sales_line(20240109),
        make_sales_line(20240110),
        make_sales_line(20240119, quantity=2, product="p1 "),
        make_sales_line(20240120),
        make_sales_line(20240131, quantity=None),
        make_sales_line(20240201, product="P2"),
        make_sales_line(20240201, product="P3"),
        make_sales_line(0),
    ]
    assert result(analytics.historical_margin, sales, products) == Counter(
        [
            (month(2024, 1), None, 1, 10, None, None),
            (month(2024, 1), "Road", 2, 30, 6, 24),
            (month(2024, 1), "Mountain", 2, 10, 3, 7),
            (month(2024, 2), "Touring", 1, 10, 5, 5),
            (month(2024, 2), None, 1, 10, None, None),
        ]
    )


def test_trend_computes_growth_against_calendar_months_with_positive_revenue(result):
    sales = [
        make_sales_line(20230101, price=40),
        make_sales_line(20231130, price=None, order=None, buyer=None),
        make_sales_line(20231231, price=20),
        *[
            make_sales_line(20240101),
            make_sales_line(20240101),
            make_sales_line(20240131, order="so1 ", buyer=2),
            make_sales_line(20240131, 20, order=" SO1"),
        ],
        make_sales_line(20240301, price=5),
    ]
    assert result(analytics.monthly_sales_trend, sales) == Counter(
        [
            (month(2023, 1), 1, 1, 40, 40, 40, None, None),
            (month(2023, 11), 0, 0, 0, 40, 40, None, None),
            (month(2023, 12), 1, 1, 20, 60, 60, None, None),
            (month(2024, 1), 2, 2, 50, 110, 50, 1.5, 0.25),
            (month(2024, 3), 1, 1, 5, 115, 55, None, None),
        ]
    )


def test_cohort_retention_uses_calendar_months_and_includes_unknown_customers(result):
    sales = [
        make_sales_line(20231231),
        make_sales_line(20240101),
        make_sales_line(20240101),
        make_sales_line(20231201, buyer=99),
        make_sales_line(20240301, None, buyer=99),
    ]
    sales += [
        make_sales_line(20240131, buyer=2),
        make_sales_line(0, buyer=2),
        make_sales_line(20230101, buyer=None),
    ]
    assert result(analytics.cohort_retention, sales) == Counter(
        [
            (month(2023, 12), 0, 2, 2, 20, 1.0),
            (month(2023, 12), 1, 2, 1, 20, 0.5),
            (month(2023, 12), 3, 2, 1, 0, 0.5),
            (month(2024, 1), 0, 1, 1, 10, 1.0),
        ]
    )


def test_lead_time_quantiles_are_not_interpolated(result):
    sales = [
        make_sales_line(20240101, shipped=20240101 + days, due=20240109)
        for days in range(10)
    ]
    sales += [
        make_sales_line(20231231, shipped=shipped, buyer=99)
        for shipped in (20240101, 20240104, 20231230, 0)
    ]
    assert result(analytics.shipping_lead_times, sales) == Counter(
        [("Germany", 2024, 10, 4.5, 4, 8, 9, 1), (None, 2023, 2, 2.5, 1, 4, 4, 0)]
    )


def test_abc_class_thresholds_are_inclusive(result):
    prices = [
        ("p1 ", 40),
        ("P1", 39),
        ("P2", 1),
        ("P2", 14),
        ("P3", 1),
        ("P1", 1),
        ("P10", 1),
        ("P4", 3),
        (None, 500),
    ]
    sales = [
        *(make_sales_line(0, price, product=product) for product, price in prices),
        make_sales_line(0, quantity=-1, product="P5"),
    ]
    assert result(analytics.product_abc_classes, sales) == Counter(
        [
            ("P1", 80, 1, 0.8, "A"),
            ("P2", 15, 2, 0.95, "B"),
            ("P4", 3, 3, 0.98, "C"),
            ("P10", 1, 4, 0.99, "C"),
            ("P3", 1, 5, 1.0, "C"),
        ]
    )


def test_backlog_counts_open_lines_at_end_of_day(result):
    order_lines = [
        (20240101, 20240101, 10),
        (20240101, 20240105, 7),
        (20240103, 20240105, None),
        (20240105, 20240106, 2),
    ]
    order_lines += [(20240102, 0, 10), (20240104, 20240102, 10)]
    sales = [
        make_sales_line(order_date, price, shipped=ship_date)
        for order_date, ship_date, price in order_lines
    ]
    assert result(analytics.open_order_backlog, sales) == Counter(
        [
            (date(2024, 1, 1), 2, 1, 1, 7),
            (date(2024, 1, 3), 1, 0, 2, 7),
            (date(2024, 1, 5), 1, 2, 1, 2),
            (date(2024, 1, 6), 0, 1, 0, 0),
        ]
    )


def test_version_range_check_reports_first_matching_issue(result):
    end_dates = [
        (2024, 1, 31, 23),
        (2024, 1, 31),
        None,
        (2024, 5, 1),
        (2024, 5, 1),
        (2024, 6, 1),
    ]
    products = [
        version(n, "AA-BB-P1", (2024, n, 1), end=end)
        for n, end in enumerate(end_dates, start=1)
    ]
    products += [version(7, "AA-BB-P2", None), version(8, "aa-bb-p2 ", (2024, 1, 1))]
    assert result(quality.check_version_ranges, products=products) == Counter(
        [
            (
                2,
                "AA-BB-P1",
                month(2024, 2),
                date(2024, 1, 31),
                date(2024, 2, 29),
                "inverted",
            ),
            (3, "AA-BB-P1", month(2024, 3), None, date(2024, 3, 31), "left_open"),
            (
                4,
                "AA-BB-P1",
                month(2024, 4),
                month(2024, 5),
                date(2024, 4, 30),
                "overlap",
            ),
            (5, "AA-BB-P1", month(2024, 5), month(2024, 5), date(2024, 5, 31), "gap"),
            (6, "AA-BB-P1", month(2024, 6), month(2024, 6), None, "closed_current"),
            (7, "AA-BB-P2", None, None, date(2023, 12, 31), "left_open"),
        ]
    )


def test_quarantined_lines_list_all_reasons_in_order(result):
    valid_line = make_sales_line(
        20240102, product="p1 ", shipped=20240102, due=20240102
    )
    invalid_line = make_sales_line(20230231, quantity=0, product=None, buyer=None)
    sales = [
        valid_line,
        invalid_line,
        invalid_line,
        make_sales_line(20240102, product=" P1", due=20240101),
    ]
    assert result(quality.quarantine_sales, sales) == {
        (
            "SO1",
            None,
            None,
            None,
            None,
            None,
            0,
            0,
            10,
            "no_order_date,measures,unknown_product,unknown_customer",
        ): 2,
        (
            "SO1",
            " P1",
            1,
            date(2024, 1, 2),
            None,
            month(2024, 1),
            10,
            1,
            10,
            "date_order,unknown_product",
        ): 1,
    }


def test_revenue_bridge_rounds_half_away_from_zero_and_reconciles(result):
    prior_year_sales = [
        make_sales_line(20230105, 3),
        make_sales_line(20230106, 2),
        make_sales_line(20230107, 10, 2, "P2"),
        make_sales_line(20230108, 7, 1, "LOST"),
    ]
    current_year_sales = [
        make_sales_line(20240105, 4, 3, "p1 "),
        make_sales_line(20240107, 10, 1, "P2"),
        make_sales_line(20240108, 6, 1, "NEW"),
    ]
    current_year_sales += [make_sales_line(20240109, 1, 1, None)]
    # At prior-year prices, revenue is 7.5 (rounded to 8) for P1 and 10 for P2.
    # The same four units total 25 at the prior-year average price.
    assert result(
        analytics.revenue_bridge,
        [
            *prior_year_sales,
            *current_year_sales,
            make_sales_line(20240201),
            make_sales_line(0),
        ],
    ) == {(month(2024, 1), 32, 29, 4, 0, -7, 6, -7, 1): 1}


def test_outlier_thresholds_are_exclusive_and_relative_to_lower_median(result):
    measures = [
        (10, 1),
        (10, 1),
        (100, 100),
        (101, 2),
        (1, -101),
        (None, None),
        (20, None),
    ]
    assert result(
        quality.check_sales_outliers,
        [make_sales_line(0, *pair) for pair in measures]
        + [make_sales_line(0, 999, 999, "P2")],
    ) == {
        ("SO1", "P1", None, 202, 2, 101, 1, 10, False, True): 1,
        ("SO1", "P1", None, -101, -101, 1, 1, 10, True, False): 1,
    }


def test_overlong_text_is_quarantined_untruncated_and_rejected_by_conform_schema(
    spark, warehouse, tmp_path
):
    valid_row = (1, "é" * 50, None, 1, "R", None, None)
    overlong_row = (2, "K" * 51, "N" * 50 + " ", 1, "R" * 50, None, None)
    data_dir = write_tables(
        tmp_path / "data", {schemas.PRODUCTS: [valid_row, overlong_row, overlong_row]}
    )
    report = (
        quality.enforce_text_width(spark, data_dir, warehouse)
        .filter("rows_passed > 0")
        .drop("table_name")
    )
    assert rows(report) == Counter(
        [("prd_key", 2, 1, 1, 2), ("prd_nm", 2, 0, 1, 2), ("prd_line", 0, 2, 1, 2)]
    )
    assert rows(warehouse.table_scan("gated.crm_prd_info")) == {valid_row: 1}
    assert rows(warehouse.table_scan("quarantine.crm_prd_info_too_wide")) == {
        (*overlong_row, "prd_key,prd_nm"): 2
    }
    with pytest.raises(Exception, match="prd_nm is longer than 50"):
        steps.conform_schema(spark, data_dir).collect()
