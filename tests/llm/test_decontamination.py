import re
from collections import Counter

import pytest

from starloom.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import get_executed_plan, create_df, rows

BENCHMARK_ITEMS = [
    (1, "a b c d"),
    (1, "a b c d"),
    (2, "B, c; D!"),
    (3, "Écho"),
    (None, "lost id"),
    (4, None),
    (5, " ?! "),
]
TEXTS = [
    (10, "(A-b c d), then x a b c."),
    (11, "a b x c d, écho"),
    (12, "Écho"),
    (12, "Écho"),
    (None, "the lost ID here"),
]


@pytest.fixture
def benchmark(spark):
    return create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "broadcast_bytes, join",
    [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin|ShuffledHashJoin")],
)
def test_finds_contamination_without_udfs_using_broadcast_or_shuffle_join(
    spark, benchmark, as_on_a_cluster, broadcast_bytes, join
):
    result_df = find_contamination(
        create_documents_df(spark, [*TEXTS, (13, None)]), benchmark, 3, broadcast_bytes
    )
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids, *row.spans)
        for row in result_df.collect()
    ) == {
        (10, 9, 7, 1, 2, (0, 4), (6, 9)): 1,
        (11, 6, 0): 1,
        (12, 1, 1, 3, (0, 1)): 2,
        (None, 4, 2, (1, 3)): 1,
        (13, 0, 0): 1,
    }
    plan = get_executed_plan(result_df)
    assert re.search(join, plan) and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan
    )


def test_drop_contaminated_keeps_clean_rows_unchanged(spark, benchmark):
    clean_df = drop_contaminated(
        create_documents_df(spark, TEXTS + EDGE_CASE_ROWS), benchmark, 3
    )
    assert rows(clean_df) == rows(
        create_documents_df(spark, [TEXTS[1], *EDGE_CASE_ROWS])
    )


def test_cut_contaminated_spans_removes_only_matched_words(spark, benchmark):
    clean_df = cut_contaminated_spans(
        create_documents_df(spark, TEXTS + EDGE_CASE_ROWS), benchmark, 3
    )
    expected_rows = [(10, "(then x "), TEXTS[1], (12, ""), (12, ""), (None, "the here")]
    assert rows(clean_df) == Counter(
        [*expected_rows, *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)]
    )
