from collections import Counter

import pytest

from starloom.operators import checks
from starloom.plans.layers import LAYERS, Layers
from starloom.quality.reports import run_quality_report
from tests.support import (
    run_reference_query,
    get_executed_plan,
    create_df,
    rows,
    write_tables,
)
from tests.tidy import CLEAN_SNAPSHOT


def keys(spark, values):
    return create_df(spark, "key string", [(value,) for value in values])


def test_primary_key_check_flags_single_null_and_normalized_duplicates(spark):
    findings = checks.check_primary_key(keys(spark, ["a", "A ", "b", None]), ["key"])
    assert rows(findings) == Counter([("A", 2), (None, 1)])


@pytest.mark.parametrize(
    "side, found", [("leading", [" a"]), ("both", [" a", "a ", " "])]
)
def test_untrimmed_check_flags_trailing_spaces_only_when_requested(spark, side, found):
    findings = checks.check_untrimmed(
        keys(spark, [" a", "a ", " ", "\ta", "a", None]), ["key"], side
    )
    assert rows(findings) == Counter(("key", value) for value in found)


def test_int_date_check_has_inclusive_bounds_and_reports_zero_as_null(spark):
    df = create_df(
        spark,
        "id int, day int",
        list(enumerate([0, 20500102, 20500101, 20230231, None, 19000101])),
    )
    findings = checks.check_int_date(df, ["day"], 19000101, 20500101, keep=["id"])
    assert rows(findings) == Counter([(0, "day", None), (1, "day", 20500102)])


def test_hidden_characters_check_flags_line_breaks_and_leading_spaces(spark):
    findings = checks.check_hidden_characters(
        keys(spark, ["No\r", " No", "No ", "No\t", None]), "key"
    )
    assert rows(findings) == Counter([("No\r", 3, 2), (" No", 3, 2)])


@pytest.mark.parametrize(
    "parent, null_aware, unmatched",
    [
        (["a "], True, ["B"]),
        (["A", None], True, []),
        ([], True, ["A", "B", None]),
        (["A", None], False, ["B", None]),
    ],
)
def test_unmatched_keys_check_handles_nulls(spark, parent, null_aware, unmatched):
    findings = checks.check_unmatched_keys(
        keys(spark, ["A", "B", None]), "key", keys(spark, parent), "key", null_aware
    )
    assert rows(findings) == Counter((key,) for key in unmatched)


def test_unmatched_keys_check_avoids_broadcast_join(spark, as_on_a_cluster):
    findings = checks.check_unmatched_keys(
        keys(spark, ["A", "B"]), "key", keys(spark, ["A"]), "key"
    )
    assert "Broadcast" not in get_executed_plan(findings)


@pytest.mark.parametrize("required, lines", [(None, [2, 3, 4]), (["product"], [2, 4])])
def test_foreign_key_check_flags_null_and_orphaned_keys(spark, required, lines):
    fact_df = create_df(
        spark,
        "line int, p int, c int",
        [(1, 1, 1), (2, None, 1), (3, 1, None), (4, 9, 1)],
    )
    dimensions = {
        "product": (create_df(spark, "p int", [(1,)]), "p"),
        "customer": (create_df(spark, "c int", [(1,)]), "c"),
    }
    findings = checks.check_foreign_keys(fact_df, dimensions, required)
    assert sorted(row["line"] for row in findings.collect()) == lines


@pytest.mark.parametrize("layer", LAYERS)
def test_all_checks_pass_on_clean_tables(spark, warehouse, tmp_path, layer):
    report = run_quality_report(
        warehouse,
        Layers.open(spark, write_tables(tmp_path / "tidy", CLEAN_SNAPSHOT)),
        layer,
    )
    assert set(rows(report.selectExpr("passed", "rows_checked > 0"))) == {(True, True)}


def test_report_persists_findings_and_profiles(spark, warehouse, awkward_dir):
    report = run_quality_report(warehouse, Layers.open(spark, awkward_dir), "silver")
    assert rows(warehouse.table_scan("quality.silver_report")) == rows(report)
    date_order_findings = spark.table(
        "test_quality.silver_crm_sales_details_check_date_order"
    )
    assert rows(date_order_findings) == rows(
        run_reference_query(awkward_dir, "check_date_order")
    )
    for profile in ("profile_domain", "profile_lengths", "preview_mapping"):
        expected = Counter(
            row
            for row in rows(run_reference_query(awkward_dir, profile))
            if row[0].startswith("silver.")
        )
        assert rows(warehouse.table_scan(f"quality.silver_{profile}")) == expected
