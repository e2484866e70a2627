from collections import Counter

import numpy as np
import pytest

from starloom.llm import jobs, quality
from starloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, ordered_rows, rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_for_short_and_empty_text():
    short_stats, empty_stats = (
        dict(zip(STATISTICS, row))
        for row in compute_text_statistics([b"Go on\ngo on\ngo on\n##", b""])
    )
    assert not any(empty_stats.values())
    expected = {
        "upper_case": 1 / 20,
        "symbols": 2 / 20,
        "distinct_words": 3 / 7,
        "repeated_word_pairs": 3 / 7,
    }
    assert {name: short_stats[name] for name in expected} == pytest.approx(
        expected
    ) and short_stats["repeated_lines"] == 1 / 4


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 5))
    features = quality.FourierFeatures.draw(
        np.zeros(5), np.ones(5), 20_000, bandwidth=2
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, levels = quality.isotonic_fit(
        np.arange(4.0), np.array([0, 1, 0, 1.0]), np.array([1, 1, 3, 1.0])
    )
    assert (knots.tolist(), levels.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels_by_id = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    result = ordered_rows(jobs.quality_scores(spark, medium_dir))
    labels, scores, predictions = np.array(
        [
            (labels_by_id[row[0]], *row[2:])
            for row in result
            if row[1] and row[0] in labels_by_id
        ]
    ).T
    assert (labels == predictions).mean() > 0.95 and (
        (labels - scores) ** 2
    ).mean() < 0.25 * labels.var()


def test_fit_matches_ridge_solution_and_filter_preserves_columns(spark):
    high_quality = [(100 + n, generate_text(n, 40 + n)) for n in range(40)]
    low_quality = [
        (200 + n, generate_text(n, 40 + n).upper().replace(" ", "### "))
        for n in range(20)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in high_quality + low_quality]
    docs_df = create_documents_df(spark, high_quality + low_quality + EDGE_CASE_ROWS)
    dirty_labels_df = create_df(
        spark, LABELS_SCHEMA, [*labels, *labels[:5], (None, 0), (4, None), (999, 1)]
    )
    model = quality.fit_quality_model(
        quality.compute_document_statistics(docs_df), dirty_labels_df, size=64
    )

    features = model.features(
        compute_text_statistics(
            [text.encode() for _, text in high_quality + low_quality]
        )
    )
    expected_weights = np.linalg.solve(
        features.T @ features + quality.RIDGE * np.eye(64),
        features.T @ [y for _, y in labels],
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)

    scores = ordered_rows(
        quality.score_quality(quality.compute_document_statistics(docs_df), model)
    )
    assert len(scores) == 60 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert rows(filtered_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id, score in scores if score >= quality.THRESHOLD
    )
    assert rows(filtered_df.filter("doc_id BETWEEN 100 AND 299")) == rows(
        create_documents_df(spark, high_quality)
    )


def test_scores_default_to_one_half_without_labels(spark):
    stats_df = quality.compute_document_statistics(
        create_documents_df(spark, [(1, "word"), (2, None)])
    )
    model = quality.fit_quality_model(stats_df, create_df(spark, LABELS_SCHEMA, []))
    assert rows(quality.score_quality(stats_df, model)) == Counter([(1, 0.5), (2, 0.5)])
