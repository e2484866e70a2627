from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs, language
from starloom.llm.byte_network import ByteNetwork, extract_windows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, ordered_rows, rows

LABELLED_SCHEMA = "text string, lang string"
TO_GREEK = str.maketrans("theronaigsuly", "τηερονάιγσυλψ")


def test_cross_entropy_gradients_match_finite_differences():
    network = ByteNetwork(
        {
            name: array.astype(float)
            for name, array in ByteNetwork.untrained(3, 2).weights.items()
        }
    )
    rng = np.random.default_rng(0)
    windows = extract_windows(
        rng.integers(256, size=400), np.array([0, 100, 300]), np.array([200, 130, 400])
    )
    labels = np.array([0, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(3), labels]).mean()

    baseline_loss = compute_loss()
    for name, gradient in network.gradients(windows, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        network.weights[name] -= perturbation


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_languages = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = ordered_rows(jobs.document_languages(spark, medium_dir))
    is_correct = [
        true_languages[doc_id] == predicted
        for doc_id, held_out, predicted, _ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(true_languages)
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.98
    )


def test_predicts_from_full_text_and_learns_rare_language_from_small_sample(spark):
    common_rows = [(generate_text(seed), "en") for seed in range(600)]
    rare_rows = [(generate_text(seed).translate(TO_GREEK), "el") for seed in range(3)]
    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [
            *common_rows,
            *rare_rows,
            *common_rows[:1] * 300,
            (None, "xx"),
            ("123", "xx"),
            ("abc", None),
        ],
    )
    model = language.fit_language_model(labelled_df, training_rows=40, steps=40)
    assert model.languages == ["el", "en"]
    repartitioned_model = language.fit_language_model(
        labelled_df.repartition(3, F.length("text")), training_rows=40, steps=40
    )
    assert np.array_equal(
        model.network.weights["filters"], repartitioned_model.network.weights["filters"]
    )

    mostly_greek = generate_text(1, words=2000) + generate_text(
        2, words=3000
    ).translate(TO_GREEK)
    records = [
        *EDGE_CASE_ROWS,
        (10, mostly_greek),
        (11, "12 + 34 🙂"),
        (12, generate_text(5).upper()),
    ]
    predictions = ordered_rows(
        language.identify_languages(create_documents_df(spark, records), model)
    )
    assert Counter(row[0] for row in predictions) == Counter(
        doc_id for doc_id, _ in records
    )
    assert {
        doc_id
        for doc_id, predicted, score in predictions
        if (predicted, score) == ("und", 0)
    } == {None, 1, 2, 3, 11}
    assert {(10, "el"), (12, "en")} <= {row[:2] for row in predictions} and all(
        0 <= row[2] <= 1 for row in predictions
    )


@pytest.mark.parametrize(
    "labelled, wanted", [([], ("und", 0.0)), ([("only this", "en")], ("en", 1.0))]
)
def test_handles_empty_or_single_language_training_data(spark, labelled, wanted):
    model = language.fit_language_model(create_df(spark, LABELLED_SCHEMA, labelled))
    predictions_df = language.identify_languages(
        create_documents_df(spark, [(1, "word"), (2, None)]), model
    )
    assert rows(predictions_df) == Counter([(1, *wanted), (2, "und", 0.0)])
