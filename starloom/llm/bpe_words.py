"""Splitting batches of texts into the words that byte-pair encoding works on."""

import heapq
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starloom.llm.arrays import (
    concatenate_entries,
    cut_texts,
    distinct_pieces,
    interleaved,
    list_array,
)

# The usual way to split text into words for byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Folding is quadratic in the length of a word, so one of more characters is first cut into its tokens with a heap.
LONGEST_FOLDED_WORD = 128

_OTHER, _SPACE, _LETTER, _SIGN = range(4)
_MEMBERS = {
    _SPACE: " ",
    _LETTER: string.ascii_letters,
    _SIGN: string.punctuation + string.digits,
}
_KINDS = bytes(
    next((kind for kind in _MEMBERS if chr(byte) in _MEMBERS[kind]), _OTHER)
    for byte in range(256)
)

Ranks = Mapping[bytes, int]


def distinct_words(
    texts: pa.Array, pattern: str, ranks: Ranks
) -> tuple[pa.Array, pa.ListArray]:
    """The distinct matches of `pattern` in some texts, as bytes, and each text as places among those.

    Under the usual pattern the texts are first cut wherever a match surely starts. Most of those pieces repeat or are
    plainly one word, and the pattern is only run on the rest.
    """
    if pattern != SPLIT_PATTERN:
        return distinct_pieces(_matches(texts, pattern, ranks))
    pieces, pieces_of_texts = distinct_pieces(cut_texts(texts, _surely_starts_match))
    is_short = pc.less_equal(pc.binary_length(pieces), LONGEST_FOLDED_WORD)
    is_word = pc.and_(pc.match_substring_regex(pieces, r"^ ?\pL+$"), is_short).to_numpy(
        zero_copy_only=False
    )
    single = list_array(
        pieces.filter(is_word).view(pa.binary()), np.ones(is_word.sum(), np.int64)
    )
    split = interleaved(
        is_word, single, _matches(pieces.filter(~is_word), pattern, ranks)
    )
    words, words_of_pieces = distinct_pieces(split)
    return words, concatenate_entries(words_of_pieces, pieces_of_texts)


def merging_pairs(ranks: Ranks) -> Iterator[tuple[int, int, int]]:
    """The ids of the left part, the right part and the token, for every merge that can happen in any word.

    A token can often be cut into two others in several ways, but only one of them ever merges. Until the token forms,
    no merge crosses its ends, so the merges inside it are those of its bytes alone, and end with the same two parts.
    """
    for token, rank in ranks.items():
        if len(parts := _merged_parts(token, ranks, fewest=2)) == 2:
            yield ranks[parts[0]], ranks[parts[1]], rank


def _surely_starts_match(data: bytes) -> np.ndarray:
    """In ASCII: a space after a visible character, and a sign or digit after a letter."""
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    before, here = kinds[:-1], kinds[1:]
    return (before >= _LETTER) & (here == _SPACE) | (before == _LETTER) & (
        here == _SIGN
    )


def _matches(texts: pa.Array, pattern: str, ranks: Ranks) -> pa.ListArray:
    split = regex.compile(pattern).findall

    def words_of(text: str) -> list[str | bytes]:
        if len(text) <= LONGEST_FOLDED_WORD:
            return split(text)
        return [
            piece for word in split(text) for piece in _foldable_pieces(word, ranks)
        ]

    return pa.array(list(map(words_of, texts.to_pylist())), pa.list_(pa.binary()))


def _foldable_pieces(word: str, ranks: Ranks) -> list[str | bytes]:
    """The word itself, or the tokens of a word that is too long to fold: the same merges, in the same order."""
    if len(word) <= LONGEST_FOLDED_WORD or (data := word.encode()) in ranks:
        return [word]
    return _merged_parts(data, ranks)


def _merged_parts(data: bytes, ranks: Ranks, fewest: int = 1) -> list[bytes]:
    """The parts of some bytes once no merge is possible, or only `fewest` parts are left."""
    ends = list(range(1, len(data) + 1))
    previous = list(range(-1, len(data)))
    merges = []

    def offer(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(data):
            if (rank := ranks.get(data[start : ends[middle]])) is not None:
                heapq.heappush(merges, (rank, start, middle, ends[middle]))

    for start in range(len(data)):
        offer(start)
    parts = len(data)
    while merges and parts > fewest:
        _, start, middle, end = heapq.heappop(merges)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], previous[end] = end, None, start
            parts -= 1
            offer(previous[start])
            offer(start)
    return [data[start:end] for start, end in enumerate(ends) if end is not None]
