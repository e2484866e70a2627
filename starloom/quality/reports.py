"""Per-layer quality reports: run all checks and profiles, write their results, and report pass/fail per check."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starloom.concurrency import run_concurrently
from starloom.plans.layers import Layers
from starloom.quality import suite
from starloom.schemas import (
    BIGINT,
    BOOLEAN,
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    PRODUCTS,
    TEXT,
    columns,
)
from starloom.sources.scratch import materialize_where
from starloom.sources.tables import create_small_df
from starloom.sources.warehouse import Warehouse

REPORT_SCHEMA = columns(
    check_name=TEXT,
    table_name=TEXT,
    rows_checked=BIGINT,
    findings=BIGINT,
    passed=BOOLEAN,
)

# Tables that are read by several inspections in a layer and require a shuffle to compute.
_SHARED_TABLES = {
    "bronze": (CUSTOMERS,),
    "silver": (CUSTOMERS, PRODUCTS),
    "gold": (DIM_CUSTOMERS, DIM_PRODUCTS),
}


def run_quality_report(warehouse: Warehouse, layers: Layers, layer: str) -> DataFrame:
    """Check one layer and return one row per check. Findings never fail the job or modify the data.

    All output is written to the `quality` namespace: findings to `<layer>_<table>_<check>`, profiles to
    `<layer>_<profile>`, and the report to `<layer>_report`.
    """
    layers.share(*_SHARED_TABLES[layer])
    checks = _group_inspections(suite.CHECKS, layer, by="table")
    profiles = _group_inspections(suite.PROFILES, layer, by="name")
    results = run_concurrently(
        layers.spark,
        {
            **{
                table: partial(_check_table, warehouse, layers, group)
                for table, group in checks.items()
            },
            **{
                name: partial(_store_profile, warehouse, layers, group)
                for name, group in profiles.items()
            },
        },
    )
    report = create_small_df(
        layers.spark, [row for table in checks for row in results[table]], REPORT_SCHEMA
    )
    warehouse.full_refresh(f"quality.{layer}_report", report.coalesce(1))
    return report


def _group_inspections(
    inspections: Sequence[suite.Inspection], layer: str, by: str
) -> dict[str, list[suite.Inspection]]:
    groups = defaultdict(list)
    for inspection in inspections:
        if inspection.layer == layer:
            groups[getattr(inspection, by)].append(inspection)
    return groups


def _check_table(
    warehouse: Warehouse, layers: Layers, checks: Sequence[suite.Inspection]
) -> list[dict]:
    """Run all checks on one table, write their findings, and return one report row per check."""
    table, df = checks[0].table, checks[0].rows(layers)
    if table in suite.PREFILTERS:
        df, _, rows_checked = materialize_where(df, suite.PREFILTERS[table]())
    else:
        rows_checked = df.count()

    def run_check(check: suite.Inspection) -> dict:
        finding_count = warehouse.full_refresh(
            f"quality.{check.layer}_{table}_{check.name}", check.run(layers, df)
        )
        return dict(
            zip(
                REPORT_SCHEMA.names,
                (check.name, table, rows_checked, finding_count, finding_count == 0),
            )
        )

    return [run_check(check) for check in checks]


def _store_profile(
    warehouse: Warehouse, layers: Layers, profiles: Sequence[suite.Inspection]
) -> None:
    warehouse.full_refresh(
        f"quality.{profiles[0].layer}_{profiles[0].name}",
        suite.union_results_by_target(profiles, layers),
    )
