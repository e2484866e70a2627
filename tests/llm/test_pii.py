import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from starloom.llm import pii
from starloom.llm.crf import ChainCrf
from starloom.llm.pii_examples import generate_examples, create_synthetic_dataset
from starloom.llm.pii_patterns import base_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, rows

LABELLED_SCHEMA = f"text string, spans {pii.SPANS_TYPE}"


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(create_synthetic_dataset(spark))


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(map(int, str(digit * (1 + i % 2))))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_time_search_matches_reference_regexes():
    # Synthetic PII fragments.
    fragments = [
        "a",
        "@",
        "b.c",
        "x@y.z",
        ".",
        "1.2",
        "0255.",
        "256",
        "4111 1111-11111111",
        " ",
        "-",
        "é٣",
    ]
    fragments += ["+", "+1 (5", "555"]
    rng, kind_counts = random.Random(3), Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=9))
        assert base_spans(text) == find_reference_spans(text), text
        kind_counts.update(kind for kind, _, _ in base_spans(text))
    assert len(kind_counts) == 4
    assert base_spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1") == []


def score_label_sequences(crf, features):
    """Return the score of every possible label sequence for a single chain."""
    scores = crf.emissions[features].sum(axis=0)
    return {
        path: scores[np.arange(len(path)), list(path)].sum()
        + crf.transitions[list(path[:-1]), list(path[1:])].sum()
        for path in product(range(len(crf.transitions)), repeat=len(scores))
    }


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    crf = ChainCrf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    return crf, rng.integers(6, size=(2, lengths.sum())), lengths


def test_batched_viterbi_matches_brute_force(chains):
    crf, features, lengths = chains
    chain_scores = [
        score_label_sequences(crf, chain)
        for chain in np.split(features, np.cumsum(lengths)[:-1], axis=1)
    ]
    expected = [
        label
        for path_scores in chain_scores
        for label in max(path_scores, key=path_scores.get)
    ]
    assert crf.decode(features, lengths).tolist() == expected


def test_gradients_match_finite_differences(chains):
    crf, features, lengths = chains
    labels = np.arange(lengths.sum()) % 3
    offsets = np.cumsum(lengths)[:-1]

    def compute_loss():
        scored_chains = zip(
            (
                score_label_sequences(crf, chain)
                for chain in np.split(features, offsets, axis=1)
            ),
            np.split(labels, offsets),
        )
        return sum(
            np.logaddexp.reduce(list(path_scores.values()))
            - path_scores[tuple(true_labels)]
            for path_scores, true_labels in scored_chains
        )

    base_loss = compute_loss()
    for name, gradient in crf.gradients(features, labels, lengths).items():
        for index in np.ndindex(gradient.shape):
            getattr(crf, name)[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            getattr(crf, name)[index] -= 1e-6


def test_tagger_finds_exact_spans_in_held_out_examples(tagger):
    examples = generate_examples(1000, seed=99)
    predicted = {
        (i, *span)
        for i, spans in enumerate(tagger.spans([row["text"] for row in examples]))
        for span in spans
    }
    expected = {
        (i, *span.values()) for i, row in enumerate(examples) for span in row["spans"]
    }
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_tagger_finds_no_spans_in_documents_without_digits_or_at_signs(
    tagger, medium_dir
):
    clean_texts = [
        text
        for text, in read_sample_rows(medium_dir, "documents", "text")
        if not re.search("[0-9@]", text)
    ]
    assert len(clean_texts) > 500 and not any(tagger.spans(clean_texts))


def test_crf_adds_spans_in_long_text_and_preserves_base_spans(spark, tagger):
    # The email address and numbers are synthetic.
    prefix = "🙂 " + generate_text(1, words=3000)
    text = f"{prefix} write to ann.lee@example.com or call (555) 010-4477 about version 2.1"
    detections = pii.detect_pii(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (9, text)]), tagger
    ).collect()
    email = ("email", len(prefix) + 10, len(prefix) + 29)
    phone = ("phone", len(prefix) + 38, len(prefix) + 52)
    assert Counter(
        (row.doc_id, tuple(row.base_spans), tuple(row.spans)) for row in detections
    ) == Counter(
        [
            *((doc_id, (), ()) for doc_id, _ in EDGE_CASE_ROWS),
            (9, (email,), (email, phone)),
        ]
    )
    assert rows(
        pii.redact_pii(create_documents_df(spark, [(9, text), (1, None)]), tagger)
    ) == Counter(
        [(9, f"{prefix} write to [EMAIL] or call [PHONE] about version 2.1"), (1, "")]
    )


def test_tagger_learns_new_entity_type_from_few_examples(spark):
    prefixes = [f"{generate_text(n, 1 + n % 5)} " for n in range(20)]
    badge_rows = [
        (
            f"{prefix}B{n:05} {generate_text(-n, 3)}",
            [("badge", len(prefix), len(prefix) + 6)],
        )
        for n, prefix in enumerate(prefixes)
    ]
    badge_tagger = pii.fit_tagger(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*badge_rows, (None, None), ("room 12", [None, (None, 0, 1)])],
        )
    )
    assert badge_tagger.spans(["she wore B77123 in room 12", ""]) == [
        [("badge", 9, 15)],
        [],
    ]


def test_tagger_trained_on_empty_dataset_finds_no_spans(spark):
    assert pii.fit_tagger(create_df(spark, LABELLED_SCHEMA, [])).spans(
        ["call 555-010-4477", ""]
    ) == [[], []]
