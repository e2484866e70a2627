"""Vectorized tokenization and word shape features.

A token is an alphanumeric run, a run of one repeated non-alphanumeric character, or a line break. A word's shape
encodes its character classes, whether it is capitalized, and its length bucket. Each ASCII symbol has its own shape.
Every shape also encodes whether the token is preceded by whitespace.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import lengths_to_offsets

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SIGN = 8
_SPACE = 0
# A word's length bucket is the number of these thresholds it reaches. Short digit runs are bucketed by exact length.
_LENGTH_BUCKETS = (2, 3, 4, 5, 7, 9, 12, 15, 17, 20, 32)
_NUM_WORD_SHAPES = 16 * (len(_LENGTH_BUCKETS) + 1)
NUM_SHAPES = 2 * (_NUM_WORD_SHAPES + 129)


class Tokens(NamedTuple):
    """`counts` has one entry per text, other fields one per token. Offsets are in code points within each text."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    spellings: np.ndarray


def tokenize(texts: Sequence[str]) -> Tokens:
    code_points = np.frombuffer(" ".join([*texts, " " * 8]).encode("utf-32-le"), "<u4")
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    char_classes = _classify_code_points(code_points)
    is_alnum = (char_classes & (_LOWER | _UPPER | _DIGIT)) > 0
    is_boundary = np.append(
        True, ~(is_alnum[1:] & is_alnum[:-1]) & (code_points[1:] != code_points[:-1])
    )
    boundaries = np.flatnonzero(is_boundary)
    is_token = char_classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]

    class_masks = np.bitwise_or.reduceat(char_classes, starts).astype(np.int64)
    length_buckets = np.searchsorted(
        _LENGTH_BUCKETS, np.arange(_LENGTH_BUCKETS[-1] + 1), "right"
    ).take(ends - starts, mode="clip")
    word_shapes = (
        16 * length_buckets + 8 * (char_classes[starts] == _UPPER) + class_masks
    )
    shapes = np.where(
        is_alnum[starts],
        word_shapes,
        _NUM_WORD_SHAPES + np.minimum(code_points[starts], 128),
    )
    follows_space = (char_classes[starts - 1] == _SPACE) | (
        code_points[starts - 1] == ord("\n")
    )

    counts = np.diff(np.searchsorted(starts, text_starts))
    text_offsets = np.repeat(text_starts[:-1], counts)
    return Tokens(
        counts,
        starts - text_offsets,
        ends - text_offsets,
        2 * shapes + follows_space,
        _spellings(code_points, starts, ends),
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    def classify_char(char: str) -> int:
        if char.isalpha():
            return _UPPER if char.isupper() else _LOWER
        if char.isdigit():
            return _DIGIT
        return _SPACE if char.isspace() and char != "\n" else _SIGN

    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    class_lookup[unique_code_points] = [
        classify_char(chr(code_point)) for code_point in unique_code_points
    ]
    return class_lookup.take(code_points)


def _spellings(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack each token's first eight characters into an integer for matching cue words, ignoring ASCII case."""
    case_folded = (np.minimum(code_points, 255) | 0x20).astype(np.uint8)
    packed_prefixes = np.ndarray(
        len(case_folded) - 7, "<u8", case_folded, strides=(1,)
    )[starts]
    return packed_prefixes << (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
