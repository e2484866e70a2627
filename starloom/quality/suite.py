"""Checks and profiles for the sales warehouse. To monitor another column, add an entry to `CHECKS` or `PROFILES`."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN
from starloom.functions.text import fold
from starloom.operators import checks, profiles
from starloom.operators.shaping import any_of, union_with_label
from starloom.plans import gold, rules
from starloom.plans.layers import Layers
from starloom.plans.silver import SALES_DATES, SALES_MEASURES
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, FACT_SALES, LOCATIONS, TEXT

# Business-defined bounds for valid dates.
EARLIEST_SALES_DATE = 19000101
LATEST_SALES_DATE = 20500101
EARLIEST_BIRTHDATE = date(1925, 1, 1)

DOMAIN_COLUMNS = ("value_1", "value_2", "value_3")
# Not a stored table: an intermediate result of the customer dimension build that still has both source values.
GENDER_SOURCES = "gender_sources"
GENDERS = ("crm_gender", "erp_gender")

_CUSTOMER_NUMBER_RULES = {
    DEMOGRAPHICS: rules.demographics_customer_number,
    LOCATIONS: rules.location_customer_number,
}
_MAPPING_RULES = {
    "cntry": rules.standardize_country,
    "maintenance": rules.standardize_flag,
}


@dataclass(frozen=True)
class Inspection:
    """A check or profile applied to specific columns of one table."""

    name: str
    function: "Kind"
    layer: str
    table: str
    columns: tuple[str, ...]

    @property
    def target(self) -> str:
        return f"{self.layer}.{self.table}.{'+'.join(self.columns)}"

    def rows(self, layers: Layers) -> DataFrame:
        """Return the DataFrame to inspect."""
        if self.table == GENDER_SOURCES:
            return gender_sources(layers)
        if self.table in gold.DIMENSIONS:
            return layers.members(self.table)
        return layers.table(self.layer, self.table)

    def run(self, layers: Layers, df: DataFrame | None = None) -> DataFrame:
        """Run the inspection on the full table, or on the subset `df` if given."""
        return self.function(
            Subject(
                self.rows(layers) if df is None else df,
                self.table,
                self.columns,
                layers,
            )
        )


@dataclass(frozen=True)
class Subject:
    """The input to an inspection: the data to inspect, plus the layers for looking up reference data."""

    rows: DataFrame
    table: str
    columns: tuple[str, ...]
    layers: Layers


# Each inspection function below binds a generic operator to the warehouse's bounds and rules.
InspectionFunction = Callable[[Subject], DataFrame]


def check_primary_key(on: Subject) -> DataFrame:
    return checks.check_primary_key(on.rows, on.columns).toDF("key_value", "row_count")


def check_untrimmed(on: Subject) -> DataFrame:
    return checks.check_untrimmed(on.rows, on.columns, keep=on.rows.columns[:1])


def check_non_negative(on: Subject) -> DataFrame:
    return checks.check_non_negative(on.rows, *on.columns)


def check_int_date(on: Subject) -> DataFrame:
    return checks.check_int_date(
        on.rows,
        on.columns,
        EARLIEST_SALES_DATE,
        LATEST_SALES_DATE,
        keep=on.rows.columns[:1],
    )


def check_date_order(on: Subject) -> DataFrame:
    return checks.check_date_order(on.rows, on.columns[0], on.columns[1:])


def check_date_range(on: Subject) -> DataFrame:
    return checks.check_date_range(
        on.rows, *on.columns, EARLIEST_BIRTHDATE, on.layers.load_time
    )


def check_measures(on: Subject) -> DataFrame:
    return checks.check_measures(on.rows, *on.columns)


def preview_repair(on: Subject) -> DataFrame:
    return profiles.preview_repair(on.rows, *on.columns)


def check_hidden_characters(on: Subject) -> DataFrame:
    return checks.check_hidden_characters(on.rows, *on.columns)


def check_unmatched_keys(on: Subject) -> DataFrame:
    return checks.check_unmatched_keys(
        normalize_erp_customer_numbers(on.rows, on.table),
        "cid",
        on.layers.silver(CUSTOMERS),
        "cst_key",
    )


def check_join_fanout(on: Subject) -> DataFrame:
    return checks.check_join_fanout(on.rows, on.columns)


def check_linked(on: Subject) -> DataFrame:
    return on.rows.filter(F.isnull(*on.columns))


def check_agreement(on: Subject) -> DataFrame:
    return on.rows.filter(genders_conflict())


def profile_domain(on: Subject) -> DataFrame:
    null_padding = [F.lit(None).cast(TEXT)] * (len(DOMAIN_COLUMNS) - len(on.columns))
    counts = profiles.profile_domain(on.rows, on.columns)
    return counts.select(*on.columns, *null_padding, "row_count").toDF(
        *DOMAIN_COLUMNS, "row_count"
    )


def profile_lengths(on: Subject) -> DataFrame:
    return profiles.profile_lengths(on.rows, *on.columns)


def preview_mapping(on: Subject) -> DataFrame:
    return profiles.preview_mapping(on.rows, *on.columns, _MAPPING_RULES[on.columns[0]])


def lacks_a_key() -> Column:
    """Return a condition matching fact rows with a null product or customer surrogate key."""
    return any_of(
        F.isnull(dimension.surrogate_key) for dimension in gold.DIMENSIONS.values()
    )


def genders_conflict() -> Column:
    """Return a condition matching rows where the CRM and ERP genders are both known and differ."""
    crm_gender, erp_gender = (F.nullif(name, F.lit(UNKNOWN)) for name in GENDERS)
    return crm_gender != erp_gender


# Filters for tables that require joins to compute. Each must retain every row that any check on its table would
# flag. A report scans the table once and runs all its checks on the filtered rows.
PREFILTERS = {FACT_SALES: lacks_a_key, GENDER_SOURCES: genders_conflict}


def _make_inspection(
    function: InspectionFunction, table: str, *columns: str, name: str | None = None
) -> Inspection:
    return Inspection(name or function.__name__, function, *table.split("."), columns)


CHECKS = (
    _make_inspection(check_primary_key, "bronze.crm_cust_info", "cst_id"),
    _make_inspection(check_untrimmed, "bronze.crm_cust_info", "cst_key"),
    _make_inspection(check_int_date, "bronze.crm_sales_details", *SALES_DATES),
    _make_inspection(preview_repair, "bronze.crm_sales_details", *SALES_MEASURES),
    _make_inspection(check_unmatched_keys, "bronze.erp_cust_az12", "cid"),
    _make_inspection(check_date_range, "bronze.erp_cust_az12", "bdate"),
    _make_inspection(check_unmatched_keys, "bronze.erp_loc_a101", "cid"),
    _make_inspection(check_hidden_characters, "bronze.erp_loc_a101", "cntry"),
    _make_inspection(
        check_untrimmed, "bronze.erp_px_cat_g1v2", "cat", "subcat", "maintenance"
    ),
    _make_inspection(check_hidden_characters, "bronze.erp_px_cat_g1v2", "maintenance"),
    _make_inspection(check_primary_key, "silver.crm_cust_info", "cst_id"),
    _make_inspection(
        check_untrimmed,
        "silver.crm_cust_info",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
    ),
    _make_inspection(check_primary_key, "silver.crm_prd_info", "prd_id"),
    _make_inspection(check_untrimmed, "silver.crm_prd_info", "prd_nm"),
    _make_inspection(check_non_negative, "silver.crm_prd_info", "prd_cost"),
    _make_inspection(check_date_order, "silver.crm_sales_details", *SALES_DATES),
    _make_inspection(check_measures, "silver.crm_sales_details", *SALES_MEASURES),
    _make_inspection(check_date_range, "silver.erp_cust_az12", "bdate"),
    _make_inspection(
        check_join_fanout, "gold.dim_customers", "customer_id", name="customer_fanout"
    ),
    _make_inspection(
        check_join_fanout, "gold.dim_products", "product_number", name="product_fanout"
    ),
    _make_inspection(
        check_linked, "gold.fact_sales", "product_key", name="missing_product"
    ),
    _make_inspection(
        check_linked, "gold.fact_sales", "customer_key", name="missing_customer"
    ),
    _make_inspection(
        check_agreement, f"gold.{GENDER_SOURCES}", *GENDERS, name="gender_conflict"
    ),
)

PROFILES = (
    _make_inspection(profile_domain, "bronze.crm_cust_info", "cst_material_status"),
    _make_inspection(profile_domain, "bronze.erp_cust_az12", "gen"),
    _make_inspection(profile_lengths, "bronze.erp_cust_az12", "gen"),
    _make_inspection(profile_domain, "bronze.erp_loc_a101", "cntry"),
    _make_inspection(preview_mapping, "bronze.erp_loc_a101", "cntry"),
    _make_inspection(
        profile_domain, "bronze.erp_px_cat_g1v2", "cat", "subcat", "maintenance"
    ),
    _make_inspection(preview_mapping, "bronze.erp_px_cat_g1v2", "maintenance"),
    _make_inspection(
        profile_domain, "silver.crm_cust_info", "cst_material_status", "cst_gndr"
    ),
    _make_inspection(profile_domain, "silver.erp_cust_az12", "gen"),
    _make_inspection(profile_lengths, "silver.erp_cust_az12", "gen"),
    _make_inspection(profile_domain, "silver.erp_loc_a101", "cntry"),
    _make_inspection(preview_mapping, "silver.erp_loc_a101", "cntry"),
    _make_inspection(profile_domain, "gold.dim_customers", "gender"),
)


def find_inspections(function: InspectionFunction) -> list[Inspection]:
    """Return all registered inspections that use `function`."""
    return [
        inspection
        for inspection in (*CHECKS, *PROFILES)
        if inspection.function is function
    ]


def get_single_inspection(function: InspectionFunction) -> Inspection:
    """Return the inspection that uses `function`. Raises `ValueError` unless there is exactly one."""
    [inspection] = find_inspections(function)
    return inspection


def union_results_by_target(
    inspections: Iterable[Inspection], layers: Layers
) -> DataFrame:
    """Run inspections of the same type and union their results, with a leading `target` column."""
    return union_with_label(
        {inspection.target: inspection.run(layers) for inspection in inspections},
        "target",
    )


def normalize_erp_customer_numbers(df: DataFrame, table: str) -> DataFrame:
    """Normalize `cid` in a bronze ERP table to the CRM format, keeping the original value as `raw_cid`."""
    raw_cid = F.col("cid")
    return df.withColumns(
        {"cid": _CUSTOMER_NUMBER_RULES[table](raw_cid), "raw_cid": raw_cid}
    )


def gender_sources(layers: Layers) -> DataFrame:
    """Return each customer's CRM gender alongside the gender from each matching ERP row."""
    joined = gold.with_demographics(
        layers.silver(CUSTOMERS), layers.silver(DEMOGRAPHICS)
    )
    return joined.select("cst_id", "cst_key", "cst_gndr", "gen").toDF(
        "cst_id", "cst_key", *GENDERS
    )


def count_gender_pairs(layers: Layers) -> DataFrame:
    """Return the gender pairs of `gender_sources` with their row counts in `pairs`.

    Both sides are aggregated before the join to avoid fan-out.
    """
    crm_counts, erp_counts = (
        layers.silver(table)
        .groupBy(fold(key), gender_col)
        .count()
        .toDF("number", name, f"{name}_rows")
        for name, table, key, gender_col in zip(
            GENDERS, (CUSTOMERS, DEMOGRAPHICS), ("cst_key", "cid"), ("cst_gndr", "gen")
        )
    )
    pair_count = F.col("crm_gender_rows") * F.coalesce("erp_gender_rows", F.lit(1))
    return crm_counts.join(erp_counts, "number", "left").select(
        *GENDERS, pair_count.alias("pairs")
    )
