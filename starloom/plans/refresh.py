"""End-to-end warehouse refresh, from a delivery of CSV extracts to a published star schema with quality reports."""

from functools import partial

from pyspark.sql import DataFrame

from starloom.concurrency import run_concurrently
from starloom.plans.layers import LAYERS, Layers
from starloom.plans.loads import load_bronze, load_silver, publish_gold
from starloom.quality.reports import run_quality_report
from starloom.sources.extracts import MAX_REJECTS_PER_CHUNK
from starloom.sources.warehouse import Warehouse


def refresh_warehouse(
    warehouse: Warehouse,
    delivery: DataFrame,
    max_rejects: int | None = MAX_REJECTS_PER_CHUNK,
    delivery_id: str | None = None,
) -> Layers:
    """Load bronze, silver and gold, write a quality report for each, and return the stored layers.

    The first table failure raises `LoadFailed` and leaves the previous star schema published. Failed quality
    checks never stop the run. Retrying is always safe, and reusing the same `delivery_id` skips bronze tables that
    are already loaded.
    """
    load_bronze(warehouse, delivery, max_rejects, delivery_id).raise_on_failure()
    load_silver(warehouse).raise_on_failure()

    def finalize_layer(layer: str) -> None:
        if layer == "gold":
            publish_gold(warehouse)
        run_quality_report(
            warehouse,
            Layers.stored_in(
                warehouse, through="gold" if layer == "gold" else "silver"
            ),
            layer,
        )

    run_concurrently(
        warehouse.spark, {layer: partial(finalize_layer, layer) for layer in LAYERS}
    )
    return Layers.stored_in(warehouse)
