"""Build one golden record per person from CRM and ERP records with malformed keys, typos and conflicting values.

The star schema uses strict joins and keeps any resulting fan-out. This module matches more leniently:

1. Customer numbers are normalized to letters and digits, without prefixes, so that more ERP rows match a customer.
   A missing CRM id is backfilled if the record's customer number has only ever belonged to one id.
2. Each CRM id gets a profile: its latest non-null values and the most frequent ERP values for its current number.
3. Two ids match when their names are within edit distance 1 and they share a plausible birth date or their current
   customer number. Matches are transitive.
4. The golden record takes the latest non-null CRM values and the most frequent ERP values across the person's ids.

Remaining CRM records without an id, and ERP rows whose customer number matches no id, are dropped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.codes import UNKNOWN, coalesce_sources
from starloom.functions.dates import date_literal
from starloom.functions.measures import has_multiple_values
from starloom.identity import spellings
from starloom.operators.components import connected_components
from starloom.operators.joins import build_key_set
from starloom.operators.shaping import drop_null_keys
from starloom.operators.similarity import find_one_edit_pairs
from starloom.sources.scratch import materialize

# Sentinel value the ERP uses for a missing birth date.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)

_CRM_VALUES = (
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "crm_gender",
)
_ERP_VALUES = ("birthdate", "erp_gender", "country")


def build_customer_profiles(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, as_of: date
) -> DataFrame:
    """Build one profile per CRM id from the three raw tables. Each CRM attribute is a (record date, value) struct."""
    records = customers.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_create_date").alias("day"),
        spellings.normalize_customer_number("cst_key").alias("customer_number"),
        spellings.normalize_whitespace("cst_firstname").alias("first_name"),
        spellings.normalize_whitespace("cst_lastname").alias("last_name"),
        spellings.marital_status("cst_material_status").alias("marital_status"),
        spellings.normalize_gender("cst_gndr").alias("crm_gender"),
    )
    sources = run_concurrently(
        customers.sparkSession,
        {
            "crm": lambda: _with_recovered_ids(records),
            "erp": lambda: materialize(
                _aggregate_erp_attributes(demographics, locations, as_of)
            ),
        },
    )
    crm = (
        sources["crm"]
        .groupBy("customer_id")
        .agg(
            *map(_latest_non_null, _CRM_VALUES),
            F.min("day").alias("first_seen"),
            F.count("*").alias("crm_records"),
        )
    )
    return crm.join(
        sources["erp"], F.col("customer_number.value") == F.col("erp_number"), "left"
    ).drop("erp_number")


def with_master_ids(profiles: DataFrame) -> DataFrame:
    """Add `master_id`, each person's smallest customer id, to the output of `build_customer_profiles`."""
    profiles = materialize(profiles)
    blocking_keys = F.array(
        F.concat(F.lit("born "), F.col("birthdate").cast("string")),
        F.concat(F.lit("no. "), "customer_number.value"),
    )
    full_name = F.lower(F.concat("first_name.value", F.lit(" "), "last_name.value"))
    candidates = profiles.select(
        "customer_id", full_name.alias("name"), F.explode(blocking_keys).alias("clue")
    ).dropna()

    # Use one representative id per blocking key and name, so exact-match edges grow linearly, not quadratically.
    names = materialize(
        candidates.groupBy("clue", "name").agg(
            F.min("customer_id").alias("customer_id")
        )
    )
    multi_name_keys = materialize(
        names.groupBy("clue").count().filter("count > 1").select("clue")
    )
    fuzzy_matches = find_one_edit_pairs(
        names.join(multi_name_keys, "clue", "left_semi"), ["clue"], "name"
    )
    for side in "ab":
        fuzzy_matches = fuzzy_matches.join(
            names.toDF("clue", f"text_{side}", f"id_{side}"), ["clue", f"text_{side}"]
        )
    exact_matches = candidates.join(
        names.toDF("clue", "name", "id_b"), ["clue", "name"]
    ).select("customer_id", "id_b")

    components = connected_components(
        fuzzy_matches.select("id_a", "id_b").union(exact_matches)
    )
    linked = profiles.join(components, F.col("customer_id") == F.col("node"), "left")
    return linked.select(
        F.coalesce("component", "customer_id").alias("master_id"), *profiles.columns
    )


def build_golden_records(profiles: DataFrame) -> DataFrame:
    """Merge profiles into one row per `master_id`. `conflicts` lists attributes that differ across ids or sources."""
    conflict_checks = {
        "name": has_multiple_values(F.lower("first_name.value"))
        | has_multiple_values(F.lower("last_name.value")),
        "gender": F.bool_or("erp_gender_varies")
        | (
            F.min(F.least("crm_gender.value", "erp_gender"))
            != F.max(F.greatest("crm_gender.value", "erp_gender"))
        ),
        "birthdate": F.bool_or("birthdate_varies") | has_multiple_values("birthdate"),
        "country": F.bool_or("country_varies") | has_multiple_values("country"),
    }
    merged = profiles.groupBy("master_id").agg(
        *(F.max(name)["value"].alias(name) for name in _CRM_VALUES),
        *(F.mode(name, deterministic=True).alias(name) for name in _ERP_VALUES),
        F.min("first_seen").alias("first_seen"),
        F.count("*").alias("crm_ids"),
        F.sum("crm_records").alias("crm_records"),
        F.concat_ws(
            ",", *(F.when(check, name) for name, check in conflict_checks.items())
        ).alias("conflicts"),
    )
    return merged.select(
        "master_id",
        "customer_number",
        "first_name",
        "last_name",
        coalesce_sources("crm_gender", "erp_gender").alias("gender"),
        F.coalesce("marital_status", F.lit(UNKNOWN)).alias("marital_status"),
        "birthdate",
        "country",
        "first_seen",
        "crm_ids",
        "crm_records",
        "conflicts",
    )


def _with_recovered_ids(records: DataFrame) -> DataFrame:
    """Backfill null ids where the customer number maps to exactly one id, and drop the other null-id records."""
    with_id = drop_null_keys(records, ["customer_id"])
    missing_id = materialize(
        records.filter(F.isnull("customer_id")).drop("customer_id")
    )
    id_lookup = (
        with_id.join(
            build_key_set(missing_id, "customer_number"),
            F.col("customer_number") == F.col("known_key"),
            "left_semi",
        )
        .groupBy("customer_number")
        .agg(
            F.when(~has_multiple_values("customer_id"), F.min("customer_id")).alias(
                "customer_id"
            )
        )
        .dropna()
    )
    return with_id.unionByName(
        missing_id.join(materialize(id_lookup), "customer_number")
    )


def _aggregate_erp_attributes(
    demographics: DataFrame, locations: DataFrame, as_of: date
) -> DataFrame:
    is_valid_birthdate = (F.col("bdate") > date_literal(PLACEHOLDER_BIRTHDATE)) & (
        F.col("bdate") <= date_literal(as_of)
    )
    cleaned_locations = locations.withColumn(
        "cntry", spellings.normalize_whitespace("cntry")
    )
    erp_records = demographics.unionByName(
        cleaned_locations, allowMissingColumns=True
    ).select(
        spellings.normalize_customer_number("cid").alias("erp_number"),
        F.when(is_valid_birthdate, F.col("bdate")).alias("birthdate"),
        spellings.normalize_gender("gen").alias("erp_gender"),
        spellings.normalize_country(F.col("cntry")).alias("country"),
    )
    return erp_records.groupBy("erp_number").agg(
        *(F.mode(name, deterministic=True).alias(name) for name in _ERP_VALUES),
        *(has_multiple_values(name).alias(f"{name}_varies") for name in _ERP_VALUES),
    )


def _latest_non_null(name: str) -> Column:
    return F.max(
        F.when(F.isnotnull(name), F.struct("day", F.col(name).alias("value")))
    ).alias(name)
