import random
from collections import Counter, defaultdict

import pytest

from starloom.llm.line_dedup import (
    apply_keep_bitmaps,
    build_keep_bitmaps,
    decode_keep_bitmap,
)
from tests.llm.corpus import create_documents_df
from tests.support import rows


def brute_force_dedup_lines(records, min_documents, keep_first, min_length):
    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(set(records)):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[line.encode().strip().lower().decode()].append(
                (doc_id, position)
            )
    dropped_occurrences = {
        occurrence
        for normalized_line, occurrences in occurrences_by_line.items()
        if len(normalized_line) >= min_length
        and len(dict(occurrences)) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    for doc_id, text in records:
        lines = text.split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped_occurrences
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("rule", [(2, True, 1), (10, False, 1), (1, True, 3)])
def test_matches_brute_force_across_batch_and_partition_boundaries(
    spark, settings, as_on_a_cluster, rule
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(4)

    def generate_line():
        return rng.choice(
            ["Hot", " hot\r", "", "É", "é", *[f"line {int(rng.expovariate(0.04))}"] * 6]
        )

    records = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 12))))
        for doc_id in range(120)
    ]
    records += records[:3] * 10
    docs_df = create_documents_df(spark, records)
    assert rows(
        apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df, *rule))
    ) == Counter(brute_force_dedup_lines(records, *rule))


def test_builds_compact_bitmaps_only_for_documents_with_dropped_lines(spark):
    docs_df = create_documents_df(
        spark,
        [
            (None, "menu"),
            (2, "own\n" + "MENU\n" * 100_000 + "end"),
            (3, "alone"),
            (4, None),
        ],
    )
    [row] = build_keep_bitmaps(docs_df).collect()
    assert (row.doc_id, row.n_lines, row.n_dropped) == (2, 100_002, 100_000) and len(
        row.keep_bitmap
    ) < 100
    assert decode_keep_bitmap(row.keep_bitmap, row.n_lines).nonzero()[0].tolist() == [
        0,
        100_001,
    ]
