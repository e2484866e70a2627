"""Checks specific to the sales model: order consistency, product history, quarantine and layer reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import month_start, timestamp_to_date
from starloom.functions.measures import measures_are_valid, total, has_multiple_values
from starloom.functions.text import fold
from starloom.operators.checks import check_unmatched_keys, is_out_of_order
from starloom.operators.hashing import hint_shuffle_hash
from starloom.operators.joins import normalize_key, flag_known_keys, build_key_set
from starloom.operators.shaping import any_of, filter_current_rows, drop_null_keys
from starloom.plans import rules, silver
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

VALID_SALES = "silver.sound_sales"
QUARANTINED_SALES = "quarantine.sales"


def check_order_consistency(sales: DataFrame) -> DataFrame:
    """Return orders whose silver lines have conflicting customers or order dates, or duplicate products.

    Three exact distinct counts would send four copies of every line through two shuffles. To avoid that, a fixed-size
    aggregate first rules out most orders: those with one customer, one date and no collisions in a product bitmask.
    Exact counts run only on the remaining candidates.
    """
    lines = drop_null_keys(sales, ["sls_ord_num"]).select(
        fold("sls_ord_num").alias("order_number"),
        "sls_cust_id",
        "sls_order_dt",
        fold("sls_prd_key").alias("product"),
    )
    product_bit = F.when(
        F.isnotnull("product"), F.expr("shiftleft(1L, pmod(hash(product), 64))")
    )
    has_collision = F.bit_count(F.bit_or(product_bit)) < F.count("product")
    is_candidate = (
        has_multiple_values("sls_cust_id")
        | has_multiple_values("sls_order_dt")
        | has_collision
    ).alias("doubtful")
    candidates = materialize(
        lines.groupBy("order_number")
        .agg(is_candidate)
        .filter("doubtful")
        .select("order_number")
    )
    return (
        lines.join(candidates, "order_number", "left_semi")
        .groupBy("order_number")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("sls_cust_id").alias("customers"),
            F.count_distinct("sls_order_dt").alias("order_dates"),
            (F.count("product") - F.count_distinct("product")).alias("repeated_lines"),
        )
        .filter("customers > 1 OR order_dates > 1 OR repeated_lines > 0")
    )


def check_version_ranges(raw_products: DataFrame) -> DataFrame:
    """Return product versions whose CRM end date differs from the rebuilt one, labeled with the issue type."""
    start_date = F.col("start_date")
    source_end = F.col("source_end")
    rebuilt_end = F.col("rebuilt_end")
    issue = (
        F.when(source_end < start_date, "inverted")
        .when(source_end.isNull() & rebuilt_end.isNotNull(), "left_open")
        .when(rebuilt_end.isNull() & source_end.isNotNull(), "closed_current")
        .when(source_end > rebuilt_end, "overlap")
        .when(source_end < rebuilt_end, "gap")
    )
    versions = silver.with_rebuilt_end(raw_products).select(
        "prd_id",
        "prd_key",
        timestamp_to_date(F.col("prd_start_dt")).alias("start_date"),
        timestamp_to_date(F.col("prd_end_dt")).alias("source_end"),
        "rebuilt_end",
    )
    return versions.withColumn("issue", issue).filter(F.isnotnull("issue"))


def summarize_unknown_key_impact(
    sales: DataFrame, sales_key: str, dimension: DataFrame, natural_key: str
) -> DataFrame:
    """Return the line count, revenue and order date range for each non-null sales key missing from the dimension."""
    totals = (
        drop_null_keys(sales, [sales_key])
        .groupBy(normalize_key(sales, sales_key).alias("key_value"))
        .agg(
            F.count("*").alias("line_count"),
            total("sls_sales").alias("revenue"),
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
        )
    )
    unmatched = check_unmatched_keys(
        totals, "key_value", dimension, natural_key, null_aware=False
    )
    return unmatched.withColumn("key_value", F.col("key_value").cast("string"))


def with_quarantine_reasons(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add comma-separated quarantine `reasons` to each silver order line. Valid lines get an empty string."""
    key_sets = run_concurrently(
        sales.sparkSession,
        {
            "products": lambda: build_key_set(
                filter_current_rows(products, "prd_end_dt"), "prd_key"
            ),
            "customers": lambda: build_key_set(customers, "cst_id"),
        },
    )
    lines = flag_known_keys(sales, "sls_prd_key", key_sets["products"], "has_product")
    lines = flag_known_keys(lines, "sls_cust_id", key_sets["customers"], "has_customer")
    quarantine_rules = {
        "no_order_date": F.isnull("sls_order_dt"),
        "date_order": is_out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
        "measures": ~measures_are_valid(*map(F.col, silver.SALES_MEASURES)),
        "unknown_product": ~F.col("has_product"),
        "unknown_customer": ~F.col("has_customer"),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in quarantine_rules.items()),
    )
    return lines.select(*sales.columns, reasons.alias("reasons"))


def quarantine_sales(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame, customers: DataFrame
) -> None:
    """Overwrite the valid and quarantined sales tables in a single pass over the silver sales."""
    lines = with_quarantine_reasons(sales, products, customers)
    is_invalid = F.col("reasons") != ""
    warehouse.commit(
        *warehouse.stage_split(
            lines,
            is_invalid,
            (VALID_SALES, sales.columns),
            (QUARANTINED_SALES, lines.columns),
        )
    )


def reconcile_layers(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare row counts and amounts across layers by order month, showing the effect of repairs and join fan-out.

    `sales` is the output of `silver.sales_with_repairs`. A month present on only one side gets zeros for the other.
    """
    source_totals = sales.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count("*").alias("bronze_rows"),
        total("raw_amount").alias("bronze_amount"),
        total("sls_sales").alias("silver_amount"),
        F.count_if("amount_repaired").alias("amounts_repaired"),
        F.count_if("price_repaired").alias("prices_repaired"),
    )
    gold_totals = fact.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("gold_rows"), total("sales_amount").alias("gold_amount")
    )
    combined = source_totals.unionByName(gold_totals, allowMissingColumns=True)
    return combined.groupBy("order_month").agg(
        *(total(name).alias(name) for name in combined.columns[1:])
    )


def relink_orphan_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    new_customers: DataFrame,
    new_products: DataFrame,
) -> DataFrame:
    """Return bronze order lines whose customer or product is missing from the snapshot, with any late arrival times."""
    _, product_number = rules.split_product_key("prd_key")
    products, new_products = (
        df.withColumn("prd_key", product_number) for df in (products, new_products)
    )
    arrivals = run_concurrently(
        sales.sparkSession,
        {
            "customer": lambda: _get_key_arrivals(customers, new_customers, "cst_id"),
            "product": lambda: _get_key_arrivals(products, new_products, "prd_key"),
        },
    )
    join_keys = {"customer": "sls_cust_id", "product": "sls_prd_key"}
    line_cols = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    lines = sales.select(*line_cols)
    for dim, key in join_keys.items():
        is_missing = F.isnotnull(key) & ~F.coalesce("in_snapshot", F.lit(False))
        lines = (
            lines.join(
                hint_shuffle_hash(arrivals[dim]),
                normalize_key(lines, key) == F.col("key"),
                "left",
            )
            .withColumns(
                {
                    f"missing_{dim}": is_missing,
                    f"{dim}_found_at": F.when(is_missing, F.col("arrived_at")),
                }
            )
            .drop(*arrivals[dim].columns)
        )
    flag_cols = [f"missing_{dim}" for dim in join_keys]
    found_at_cols = [f"{dim}_found_at" for dim in join_keys]
    is_unresolved = any_of(
        F.col(flag) & F.isnull(found_at)
        for flag, found_at in zip(flag_cols, found_at_cols)
    )
    return lines.filter(any_of(map(F.col, flag_cols))).select(
        *line_cols, *flag_cols, *found_at_cols, (~is_unresolved).alias("resolved")
    )


def _get_key_arrivals(
    snapshot: DataFrame, increments: DataFrame, key: str
) -> DataFrame:
    """Return one row per key in either table, so a single join gives both snapshot presence and first arrival time."""
    records = snapshot.unionByName(increments, allowMissingColumns=True)
    return materialize(
        records.groupBy(normalize_key(records, key).alias("key")).agg(
            F.bool_or(F.isnull("delivered_at")).alias("in_snapshot"),
            F.min("delivered_at").alias("arrived_at"),
        )
    )
