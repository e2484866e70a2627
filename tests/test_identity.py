import random
from collections import Counter
from datetime import date
from itertools import combinations, pairwise, product

import pytest

from starloom import schemas
from starloom.identity import golden, jobs, spellings
from starloom.operators.components import connected_components
from starloom.operators.similarity import find_one_edit_pairs
from starloom.plans.layers import Layers
from tests.support import (
    apply_rule,
    run_reference_query,
    create_df,
    ordered_rows,
    rows,
    write_tables,
)


@pytest.mark.parametrize("edges_per_task", [10_000, 20])
def test_connected_components_of_chain_star_and_cycle(spark, edges_per_task):
    nodes = random.Random(9).sample(range(-500, 500), 103)
    chain = nodes[:60]
    star = nodes[60:100]
    cycle = nodes[100:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *combinations(cycle, 2),
        (999, 999),
        (998, None),
    ]
    components = connected_components(
        create_df(spark, "a bigint, b bigint", edges), edges_per_task
    )
    assert rows(components) == Counter(
        (node, min(group), len(group))
        for group in (chain, star, cycle)
        for node in group
    )


def one_edit_apart(*texts):
    shorter, longer = sorted(texts, key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_finds_all_pairs_with_edit_distance_one(spark):
    words = sorted(
        "".join(letters)
        for size in range(5)
        for letters in product("a é\U0001d4b9", repeat=size)
    )
    df = create_df(
        spark,
        "block int, word string",
        [(1, word) for word in words * 2] + [(2, "a"), (None, "a"), (1, None)],
    )
    assert rows(find_one_edit_pairs(df, ["block"], "word")) == Counter(
        (1, *pair) for pair in combinations(words, 2) if one_edit_apart(*pair)
    )


@pytest.fixture(scope="module")
def people_dir(tmp_path_factory):
    """Write synthetic customers: IDs 1 to 3 are the same person, and the rest are similar but distinct."""
    birthdate = date(1980, 5, 6)
    placeholder_date = date(1900, 1, 1)
    tables = {
        schemas.CUSTOMERS: [
            (1, "CU1", "Ada", "Oak", "S", "F", date(2020, 1, 1)),
            (1, " cu1", "Ada\t", None, None, None, date(2021, 1, 1)),
            (2, "CU2", "Adda", "Oak", "M", None, date(2022, 1, 1)),
            (3, "CU2 ", "Adda", "Oaks", None, None, date(2019, 1, 1)),
            (4, "CU4", "Eve", "Fir", None, None, None),
            (5, "CU5", "Ben", "Elm", "S", "M", date(2020, 1, 1)),
            (6, "CU6", "Ben", "Elm", "S", "M", date(2020, 1, 1)),
            (None, "CU7", "No", "Body", None, None, None),
        ],
        schemas.DEMOGRAPHICS: [
            ("NASNASCU1", birthdate, "Female\r"),
            (" NASCU2", birthdate, None),
            ("CU4", birthdate, "f"),
            ("CU5", placeholder_date, "F"),
            ("CU6", placeholder_date, None),
        ],
        schemas.LOCATIONS: [
            ("CU–1", "DE"),
            ("CU-1", "Germany\r"),
            ("CU-1", "France\t"),
            ("CU-4", " Spain\r"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("people"), tables)


def test_golden_records_normalize_keys_match_typos_transitively_and_ignore_placeholders(
    spark, people_dir
):
    birthdate = date(1980, 5, 6)
    create_date = date(2020, 1, 1)
    assert rows(jobs.customer_golden_records(spark, people_dir)) == Counter(
        [
            (
                1,
                "CU2",
                "Adda",
                "Oak",
                "Female",
                "Married",
                birthdate,
                "Germany",
                date(2019, 1, 1),
                3,
                4,
                "name,country",
            ),
            (
                4,
                "CU4",
                "Eve",
                "Fir",
                "Female",
                "n/a",
                birthdate,
                "Spain",
                None,
                1,
                1,
                "",
            ),
            (
                5,
                "CU5",
                "Ben",
                "Elm",
                "Male",
                "Single",
                None,
                None,
                create_date,
                1,
                1,
                "gender",
            ),
            (
                6,
                "CU6",
                "Ben",
                "Elm",
                "Male",
                "Single",
                None,
                None,
                create_date,
                1,
                1,
                "",
            ),
        ]
    )


def test_missing_id_is_recovered_only_from_unambiguous_customer_number(spark, tmp_path):
    # Synthetic customer records.
    customers = [
        (1, "CU1", "Ada", "Oak", "S", "F", date(2020, 1, 1)),
        (None, "cu1 ", "Ada", "Elm", "Married", None, date(2021, 1, 1)),
        (2, "CU2", "Ben", "Fir", "S", "M", None),
        (3, "CU2", "Cem", "Yew", "S", "M", None),
        (None, "CU2", "Dan", "Ash", "M", "M", date(2021, 1, 1)),
    ]
    records = jobs.customer_golden_records(
        spark, write_tables(tmp_path, {schemas.CUSTOMERS: customers})
    )
    assert rows(
        records.select("master_id", "last_name", "marital_status", "crm_records")
    ) == Counter(
        [(1, "Elm", "Married", 2), (2, "Fir", "Single", 1), (3, "Yew", "Single", 1)]
    )


def test_normalize_country_handles_abbreviations_periods_and_single_typos(spark):
    cases = {
        "uk\r": "United Kingdom",
        "U.S.": "United States",
        "Germny": "Germany",
        "Austria": "Austria",
        " Spain\t": "Spain",
        " \r": None,
        None: None,
    }
    assert (
        apply_rule(
            spark,
            lambda value: spellings.normalize_country(
                spellings.normalize_whitespace(value)
            ),
            "string",
            cases,
        )
        == cases
    )


def test_each_customer_id_maps_to_exactly_one_golden_record(spark, awkward_dir):
    id_mappings = rows(jobs.customer_master_ids(spark, awkward_dir))
    expected_ids = run_reference_query(awkward_dir, "silver_customers").select(
        ["cst_id"]
    )
    assert Counter((customer_id,) for customer_id, _ in id_mappings.elements()) == rows(
        expected_ids
    )
    cluster_sizes = Counter(master_id for _, master_id in id_mappings)
    records = jobs.customer_golden_records(spark, awkward_dir)
    assert rows(records.select("master_id", "crm_ids")) == Counter(
        cluster_sizes.items()
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_master_ids_match_brute_force_pairwise_comparison(request, spark, folder):
    layers = Layers.open(spark, request.getfixturevalue(folder))
    sources = map(
        layers.bronze, (schemas.CUSTOMERS, schemas.DEMOGRAPHICS, schemas.LOCATIONS)
    )
    profiles = golden.build_customer_profiles(*sources, as_of=layers.load_time)
    name = "lower(first_name.value || ' ' || last_name.value)"
    customers = ordered_rows(
        profiles.selectExpr("customer_id", name, "birthdate", "customer_number.value")
    )

    master_ids = {customer_id: customer_id for customer_id, *_ in customers}
    for (customer_id, name, *match_keys), (
        other_id,
        other_name,
        *other_match_keys,
    ) in combinations(customers, 2):
        has_shared_key = any(
            left and left == right for left, right in zip(match_keys, other_match_keys)
        )
        if (
            has_shared_key
            and name
            and other_name
            and (name == other_name or one_edit_apart(name, other_name))
        ):
            min_id, max_id = sorted((master_ids[customer_id], master_ids[other_id]))
            master_ids = {
                member_id: min_id if master_id == max_id else master_id
                for member_id, master_id in master_ids.items()
            }
    assert len(set(master_ids.values())) < len(master_ids)
    assert rows(
        golden.with_master_ids(profiles).select("customer_id", "master_id")
    ) == Counter(master_ids.items())
