"""Language identification with a byte-level convolutional network, trained on the labelled subset of a corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import split_batches_by_bytes, to_utf8_bytes
from starloom.llm.byte_network import FILTERS_PER_WIDTH, ByteNetwork
from starloom.llm.documents import texts

UNDETERMINED = "und"
TRAINING_ROWS = 20_000
EXCERPT_LENGTH = 512
TRAINING_STEPS = 600


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork

    def predict(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_names = pa.array([*self.languages, UNDETERMINED])
        for batch in split_batches_by_bytes(batches):
            class_indices = np.full(batch.num_rows, len(self.languages))
            scores = np.zeros(batch.num_rows)
            if self.languages:
                has_letters = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                    zero_copy_only=False
                )
                probabilities = self.network.predict(
                    _to_lowercase_utf8(batch["text"].filter(has_letters))
                )
                class_indices[has_letters], scores[has_letters] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": class_names.take(class_indices),
                    "score": scores.clip(0, 1),
                }
            )


def fit_language_model(
    labelled_docs: DataFrame,
    training_rows: int = TRAINING_ROWS,
    steps: int = TRAINING_STEPS,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, using a class-balanced sample of at most `training_rows` rows.

    Each sampled row contributes one excerpt of `EXCERPT_LENGTH` characters from a pseudo-random offset. Rows and
    offsets are selected by hashing the text, so duplicates count once and the sample is independent of ids and row
    order. Rows with no language or no letters are ignored. If no rows remain, the model always predicts `und`.
    """
    sample = _sample_training_rows(labelled_docs, training_rows).toArrow()
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    network = ByteNetwork.untrained(len(languages), filters_per_width)
    if len(languages) > 1:
        network.train(_to_lowercase_utf8(sample["excerpt"]), labels, steps)
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely language of each row, returning `doc_id`, `lang_pred` and `score`.

    `score` is the predicted language's mean probability over the whole text. Texts that are null or contain no letters
    are labelled `und` with score 0. Ties are broken alphabetically by language.
    """
    return texts(docs).mapInArrow(
        model.predict, "doc_id bigint, lang_pred string, score double"
    )


def _to_lowercase_utf8(strings: pa.Array) -> list[bytes]:
    return to_utf8_bytes(pc.utf8_lower(strings))


def _sample_training_rows(labelled_docs: DataFrame, training_rows: int) -> DataFrame:
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # The sample cannot contain more languages than rows, which bounds the broadcast size.
    counts = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    counts = counts.orderBy(F.desc("texts"), "lang").limit(training_rows)
    # Estimate each row's rank in a pseudo-random ordering of the texts in its language.
    approx_rank = (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("texts")
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.lit(1), F.length("text") - EXCERPT_LENGTH + 1)
        )
        + 1
    )
    return (
        valid_docs.join(F.broadcast(counts), "lang")
        .filter(approx_rank <= training_rows)
        .select(
            approx_rank.alias("turn"),
            "lang",
            F.substring("text", start, EXCERPT_LENGTH).alias("excerpt"),
        )
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(training_rows)
    )
