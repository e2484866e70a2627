"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# UTF-8 byte classes. Each produces one statistic: the fraction of a text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_lines",
)

_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in class_bytes for class_bytes in BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def compute_text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of `STATISTICS` per text. An empty text produces all zeros."""
    return np.array([_compute_statistics(text) for text in texts], float).reshape(
        len(texts), len(STATISTICS)
    )


def _compute_statistics(text: bytes) -> list[float]:
    byte_probs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_probs = byte_probs[byte_probs > 0]
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    num_words = max(len(words), 1)
    num_lines = max(len(lines), 1)
    return [
        *byte_probs @ _BYTE_CLASS_MATRIX,
        -nonzero_probs @ np.log2(nonzero_probs),
        np.log1p(len(words)),
        np.log1p(word_lengths.sum() / num_words),
        np.log1p(len(words) / num_lines),
        np.count_nonzero(word_lengths <= 3) / num_words,
        len(word_counts) / num_words,
        (max(word_counts.values(), default=1) - 1) / num_words,
        (num_words - 1 - len(set(map(hash, pairwise(words))))) / num_words,
        (len(lines) - len(set(lines))) / num_lines,
    ]
