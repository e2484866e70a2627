from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import ArithmeticException, SparkRuntimeException
from pyspark.sql import functions as F

from starloom.functions import codes, dates, measures, text
from starloom.plans import rules
from tests.support import apply_rule, create_df, ordered_rows

TEXT_RULES = {
    rules.decode_marital_status: {
        " s": "Single",
        "M": "Married",
        "Single": "n/a",
        "": "n/a",
        None: "n/a",
    },
    rules.decode_crm_gender: {
        " f ": "Female",
        "M": "Male",
        "Female": "n/a",
        "F\r": "n/a",
        None: "n/a",
    },
    rules.decode_erp_gender: {
        " male\r": "Male",
        "F\n": "Female",
        "": "n/a",
        "X": "n/a",
        "\tF": "n/a",
        None: "n/a",
    },
    rules.decode_product_line: {
        "R ": "Road",
        "s": "Other Sales",
        "M": "Mountain",
        "t": "Touring",
        "X": "n/a",
    },
    rules.standardize_flag: {
        " yes": "Yes",
        "No\r": "No",
        "Maybe": None,
        "": None,
        None: None,
    },
    rules.standardize_country: {
        "DE\r": "Germany",
        "usa": "United States",
        "united kingdom ": "United Kingdom",
        "\r": "n/a",
        " ": "n/a",
        None: "n/a",
        " Spain\r": " Spain\r",
        "UK": "UK",
    },
    rules.demographics_customer_number: {
        "NASCU1": "CU1",
        "nasCU1": "CU1",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        None: None,
    },
    rules.location_customer_number: {"CU-00-1": "CU001", "cu–1 ": "cu–1 ", None: None},
    text.fold: {" ab ": " AB", "ab\t": "AB\t", "  ": "", None: None},
    text.strip_line_breaks: {" a\r\nb \r": "ab", "\ta ": "\ta ", None: None},
    text.visible_length: {" a ": 2, "a \r": 3, "\U0001d4b9": 1, " ": 0, None: None},
}


@pytest.mark.parametrize("rule", TEXT_RULES, ids=lambda rule: rule.__name__)
def test_text_rule(spark, rule):
    assert apply_rule(spark, rule, "string", TEXT_RULES[rule]) == TEXT_RULES[rule]


def test_product_key_splits_into_category_and_short_key(spark):
    cases = {
        "AB-CD-X-100": ["AB_CD", "X-100"],
        "ab-cd-x ": ["ab_cd", "x "],
        "AB": ["AB", ""],
        None: [None, None],
    }
    assert (
        apply_rule(
            spark, lambda key: F.array(*rules.split_product_key(key)), "string", cases
        )
        == cases
    )


def test_fill_null_replaces_only_nulls(spark):
    cases = {None: 0, -1: -1, 4: 4}
    assert (
        apply_rule(spark, lambda cost: codes.fill_null(cost, 0), "int", cases) == cases
    )


def test_coalesce_sources_prefers_primary_unless_null_or_unknown(spark):
    cases = [
        ("Female", "Male", "Female"),
        ("n/a", "Male", "Male"),
        (None, "Male", "Male"),
        ("n/a", None, "n/a"),
    ]
    df = create_df(spark, "crm string, erp string", cases)
    assert (
        ordered_rows(df.withColumn("gender", codes.coalesce_sources("crm", "erp")))
        == cases
    )


def test_parse_int_date_matches_python_date(spark):
    def parse_reference_date(value):
        try:
            return (
                date(value // 10_000, value // 100 % 100, value % 100)
                if value >= 10**7
                else None
            )
        except ValueError:
            return None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10_000)
    values = [
        year * 10_000 + month * 100 + day
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    values += [0, 32154, -2023011, -20230101, 2**31 - 1, -(2**31)]
    assert apply_rule(spark, dates.parse_int_date, "int", values) == {
        value: parse_reference_date(value) for value in values
    }


@pytest.mark.parametrize("number", [20230231, -2023011])
def test_strict_parsing_raises_on_invalid_eight_character_dates(spark, number):
    with pytest.raises(SparkRuntimeException, match=str(number)):
        apply_rule(
            spark,
            lambda value: dates.parse_int_date(value, strict=True),
            "int",
            [number],
        )


def test_strict_parsing_returns_null_for_unknown_dates(spark):
    cases = {0: None, 32154: None, None: None, 20101229: date(2010, 12, 29)}
    assert (
        apply_rule(
            spark, lambda value: dates.parse_int_date(value, strict=True), "int", cases
        )
        == cases
    )


def test_only_dates_after_load_date_are_set_to_null(spark):
    load_date = date(2025, 1, 1)
    cases = {
        load_date + timedelta(days=1): None,
        load_date: load_date,
        date(1916, 2, 10): date(1916, 2, 10),
        None: None,
    }
    assert (
        apply_rule(
            spark,
            lambda day: dates.null_future_date(day, datetime(2025, 1, 1, 9)),
            "date",
            cases,
        )
        == cases
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = dates.date_literal(date(2000, 2, 29))
    cases = {
        date(2010, 2, 28): 9,
        date(2010, 3, 1): 10,
        date(2020, 2, 29): 20,
        date(2000, 2, 28): None,
        None: None,
    }
    assert (
        apply_rule(
            spark, lambda day: dates.completed_years(birth_date, day), "date", cases
        )
        == cases
    )


def test_months_before_crosses_years_in_both_directions():
    assert dates.months_before(date(2025, 1, 17), 6) == date(2024, 7, 1)
    assert dates.months_before(date(2024, 11, 1), -2) == date(2025, 1, 1)


def test_amount_and_price_repairs_use_original_values(spark):
    cases = [
        (20, 2, 10, 20, 10, True),
        (None, 2, 10, 20, 10, True),
        (0, 2, 10, 20, 10, True),
        (-20, 2, 10, 20, 10, True),
        (25, 2, 10, 20, 10, True),
        (20, 2, -10, 20, 10, True),
        (21, 2, None, 21, 10, False),
        (30, 2, -10, 20, 15, False),
        (20, 2, 0, 0, 10, False),
        (None, 2, -10, 20, None, False),
        (-7, 2, None, None, -3, False),
        (20, 0, None, 20, None, False),
        (20, 0, 10, 0, 10, False),
        (20, None, 10, 20, 10, False),
        (None, 2, None, None, None, False),
        (1, 2**31 - 1, 2**31 - 1, (2**31 - 1) ** 2, 2**31 - 1, True),
        (-(2**31), -1, -(2**31), -(2**31), 2**31, False),
    ]
    df = create_df(spark, "amount int, quantity int, price int", cases)
    amount = measures.repair_amount(*df)
    price = measures.repair_price(*df)
    assert (
        ordered_rows(
            df.select(
                "*",
                amount,
                price,
                measures.measures_are_valid(amount, df.quantity, price),
            )
        )
        == cases
    )


def test_measures_are_valid_returns_false_on_bigint_overflow(spark):
    df = create_df(
        spark, "amount bigint, quantity bigint, price bigint", [(5, 2**62, 2**62)]
    )
    assert ordered_rows(df.select(measures.measures_are_valid(*df))) == [(False,)]


def test_total_raises_on_bigint_overflow(spark):
    with pytest.raises(ArithmeticException):
        create_df(spark, "amount bigint", [(2**62,)] * 3).agg(
            measures.total("amount")
        ).collect()
