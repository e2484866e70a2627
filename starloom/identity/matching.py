"""Match customer ids by shared customer number, or by birth date and name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold
from starloom.operators.components import connected_components, build_shared_value_edges
from starloom.operators.shaping import drop_null_keys
from starloom.operators.similarity import find_one_edit_pairs
from starloom.operators.spreading import spread_join
from starloom.sources.scratch import materialize


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Assign each id to a cluster of ids that are transitively linked by shared customer numbers.

    Superseded records are included, because the ERP may still hold data under a number that has been reassigned.
    """
    records = drop_null_keys(raw_customers, ["cst_id"])
    customer_numbers = records.select("cst_id", fold("cst_key").alias("number")).filter(
        "number != ''"
    )
    clusters = connected_components(
        build_shared_value_edges(customer_numbers, "cst_id", ["number"])
    )
    return (
        records.select("cst_id")
        .distinct()
        .join(clusters, F.col("cst_id") == F.col("node"), "left")
        .select(
            "cst_id",
            F.coalesce("component", "cst_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def match_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find all id pairs in the customer dimension with the same birth date and full names within edit distance 1.

    Distinct names are matched first and ids are joined afterwards, so a placeholder birth date shared by a third
    of the customers costs no more than any other. Pairs for very common names are generated across many tasks.
    """
    candidates = customers.filter(
        "birthdate IS NOT NULL AND first_name != '' AND last_name != ''"
    )
    full_name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    people = materialize(
        candidates.select(
            "birthdate", full_name.alias("name"), "customer_id"
        ).distinct()
    )

    exact_matches = (
        people.groupBy("birthdate", "name")
        .count()
        .filter("count > 1")
        .select("birthdate", "name", "name")
    )
    matches = materialize(
        find_one_edit_pairs(people, ["birthdate"], "name").union(exact_matches)
    )
    for side in "ab":
        id_lookup = people.toDF("born", "name", f"id_{side}")
        join_keys = [
            (F.col("birthdate"), F.col("born")),
            (F.col(f"text_{side}"), F.col("name")),
        ]
        matches = spread_join(matches, id_lookup, join_keys).drop("born", "name")
    return (
        matches.filter("id_a < id_b OR (id_a > id_b AND text_a != text_b)")
        .groupBy(
            F.least("id_a", "id_b").alias("customer_id_a"),
            F.greatest("id_a", "id_b").alias("customer_id_b"),
        )
        .agg(
            F.min("birthdate").alias("birthdate"),
            F.min(F.expr("int(text_a != text_b)")).alias("distance"),
        )
    )
