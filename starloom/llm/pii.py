"""PII detection using regex patterns, plus a conditional random field (CRF) over word shapes for what they miss.

The CRF learns arbitrary PII kinds from a small labelled table, such as local phone numbers, spelled-out addresses,
names and access keys. It only adds spans and never removes a pattern match.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    split_batches_by_bytes,
    split_ranges_by_size,
    lengths_to_offsets,
)
from starloom.llm.crf import ChainCrf
from starloom.llm.documents import texts, text_or_empty
from starloom.llm.pii_patterns import BASE_KINDS, Span, base_spans
from starloom.llm.word_shapes import NUM_SHAPES, Tokens, tokenize

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
TRAINING_ROWS = 10_000
TRAINING_STEPS = 40
# Longer texts are decoded as multiple sequences, split at a line break or space where possible.
MAX_SEQUENCE_CHARACTERS = 4096

# Relative positions of the tokens whose shapes and spellings, respectively, are used as a token's features.
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_CUE_OFFSETS = (-3, -2, -1, 0, 1)
# Minimum number of training rows a spelling must appear in to become a cue word.
_CUE_ROWS = 12
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels: 0 is outside any span, 2k + 1 begins a `kinds[k]` span, and 2k + 2 continues it."""

    kinds: tuple[str, ...]
    cues: np.ndarray
    field: ChainCrf

    def spans(self, strings: Sequence[str]) -> list[list[Span]]:
        """Return the spans predicted by the CRF for each text, sorted by start offset."""
        predicted_spans = [[] for _ in strings]
        sequences = [
            (row, *bounds)
            for row, text in enumerate(strings)
            for bounds in pairwise(_find_sequence_boundaries(text))
        ]
        for first, stop in split_ranges_by_size(
            [end - start for _, start, end in sequences], 2**20
        ):
            tokens = tokenize(
                [strings[row][start:end] for row, start, end in sequences[first:stop]]
            )
            labels = self.field.decode(
                _extract_features(tokens, self.cues), tokens.counts
            )
            for sequence_id, kind_id, start, end in _labels_to_spans(tokens, labels):
                row, offset, _ = sequences[first + sequence_id]
                predicted_spans[row].append(
                    (self.kinds[kind_id], offset + start, offset + end)
                )
        return predicted_spans


def fit_tagger(
    labelled_df: DataFrame,
    training_rows: int = TRAINING_ROWS,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train a tagger on the `text` and `spans` columns of at most `training_rows` short texts, sampled by hash.

    A span is (kind, start, end) in code points and labels every token it overlaps. Null spans mean the text has no PII.
    An empty table produces a tagger that predicts no spans.
    """
    examples = labelled_df.select(text_or_empty().alias("text"), "spans")
    rows = examples.orderBy(F.xxhash64("text", "spans")).limit(training_rows).collect()
    spans = [
        [span for span in row["spans"] or () if span and None not in tuple(span)]
        for row in rows
    ]
    kinds = tuple(sorted({span["kind"] for row_spans in spans for span in row_spans}))
    tokens = tokenize([row["text"] for row in rows])
    labels = np.zeros(len(tokens.starts), np.int64)
    for row_spans, (first, stop) in zip(
        spans, pairwise(lengths_to_offsets(tokens.counts))
    ):
        for span in row_spans:
            overlaps = (tokens.ends[first:stop] > span["start"]) & (
                tokens.starts[first:stop] < span["end"]
            )
            labels[first:stop][overlaps] = (
                2 * kinds.index(span["kind"]) + 1 + (np.arange(overlaps.sum()) > 0)
            )
    row_ids = np.repeat(np.arange(len(rows), dtype=np.uint64), tokens.counts)
    spellings, doc_frequencies = np.unique(
        np.unique([tokens.spellings, row_ids], axis=1)[0], return_counts=True
    )
    cues = spellings[doc_frequencies >= _CUE_ROWS]
    shape = (sum(_template_sizes(cues)), 2 * len(kinds) + 1)
    return Tagger(
        kinds,
        cues,
        ChainCrf.fit(
            _extract_features(tokens, cues), labels, tokens.counts, shape, steps
        ),
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's `doc_id`, pattern-matched `base_spans` and all `spans`, as (kind, start, end) in code points.

    The tagger's spans are added unless a base span already contains them. Both arrays are sorted by kind (`BASE_KINDS`
    first, then the others by name) and then by start offset. A null or empty text has no spans.
    """
    schema = f"doc_id bigint, base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return texts(docs).mapInArrow(
        partial(_detect_spans_in_batches, tagger=tagger), schema
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id` and `text` with each span replaced by its kind, e.g. `[EMAIL]`. Overlapping spans are merged."""
    return texts(docs).mapInArrow(
        partial(_redact_batches, tagger=tagger), "doc_id bigint, text string"
    )


def _combine_spans(base: list[Span], tagged: list[Span]) -> list[Span]:
    if base and tagged:
        starts, ends = np.array(sorted(span[1:] for span in base)).T
        max_ends = np.append(0, np.maximum.accumulate(ends))
        tagged = [
            span
            for span in tagged
            if max_ends[np.searchsorted(starts, span[1], "right")] < span[2]
        ]
    return sorted(
        base + tagged, key=lambda span: ((*BASE_KINDS, span[0]).index(span[0]), span)
    )


def _detect_spans_in_batches(
    batches: Iterable[pa.RecordBatch], tagger: Tagger
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        strings = batch["text"].to_pylist()
        base = [base_spans(text) for text in strings]
        spans = list(map(_combine_spans, base, tagger.spans(strings)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "base_spans": pa.array(base, _SPANS_ARROW_TYPE),
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
        )


def _redact_batches(
    batches: Iterable[pa.RecordBatch], tagger: Tagger
) -> Iterator[pa.RecordBatch]:
    def redact_text(text: str, tagged: list[Span]) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(
            _combine_spans(base_spans(text), tagged), key=lambda span: span[1]
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    for batch in split_batches_by_bytes(batches):
        strings = batch["text"].to_pylist()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": list(map(redact_text, strings, tagger.spans(strings))),
            }
        )


def _find_sequence_boundaries(text: str) -> list[int]:
    boundaries = [0]
    while (limit := boundaries[-1] + MAX_SEQUENCE_CHARACTERS) < len(text):
        positions = (
            text.rfind(separator, limit - MAX_SEQUENCE_CHARACTERS // 2, limit)
            for separator in ("\n", ", ", " ")
        )
        boundaries.append(
            next((position + 1 for position in positions if position >= 0), limit)
        )
    return [*boundaries, len(text)]


def _template_sizes(cues: np.ndarray) -> list[int]:
    return [NUM_SHAPES + 1] * len(_SHAPE_OFFSETS) + [len(cues) + 1] * len(_CUE_OFFSETS)


def _extract_features(tokens: Tokens, cues: np.ndarray) -> np.ndarray:
    """Return token feature ids. Each template has its own range, whose first id means no cue word or no neighbour."""
    padding = max(map(abs, _SHAPE_OFFSETS + _CUE_OFFSETS))
    positions = np.arange(len(tokens.shapes)) + padding * np.repeat(
        np.arange(1, len(tokens.counts) + 1), tokens.counts
    )
    shape_ids, cue_ids = np.zeros(
        (2, len(positions) + padding * (len(tokens.counts) + 1)), np.int32
    )
    shape_ids[positions] = tokens.shapes + 1
    candidate_ids = np.searchsorted(cues, tokens.spellings, "right")
    cue_ids[positions] = candidate_ids * (
        np.append(np.uint64(0), cues)[candidate_ids] == tokens.spellings
    )
    templates = [shape_ids[positions + offset] for offset in _SHAPE_OFFSETS]
    templates += [cue_ids[positions + offset] for offset in _CUE_OFFSETS]
    return np.stack(templates) + lengths_to_offsets(_template_sizes(cues))[
        :-1, None
    ].astype(np.int32)


def _labels_to_spans(tokens: Tokens, labels: np.ndarray) -> list[list[int]]:
    """Convert BIO token labels to spans of the form [sequence id, kind id, start, end]."""
    token_indices = np.flatnonzero(labels)
    sequence_ids = (
        np.searchsorted(lengths_to_offsets(tokens.counts), token_indices, "right") - 1
    )
    kind_ids, is_continuation = np.divmod(labels[token_indices] - 1, 2)
    same_span = (
        (np.diff(token_indices) == 1)
        & (np.diff(sequence_ids) == 0)
        & (np.diff(kind_ids) == 0)
        & (is_continuation[1:] == 1)
    )
    is_start = np.append(True, ~same_span)[: len(token_indices)]
    is_end = np.append(~same_span, True)[: len(token_indices)]
    bounds = [
        tokens.starts[token_indices[is_start]],
        tokens.ends[token_indices[is_end]],
    ]
    return np.column_stack(
        [sequence_ids[is_start], kind_ids[is_start], *bounds]
    ).tolist()
