"""Batch text encoding with the `tokenizers` library."""

import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    Lexicon,
    concatenate_entries,
    split_texts,
    dictionary_encode_lists,
    merge_by_mask,
)

# The cache of words and their token ids is cleared when it exceeds this size.
MEMORY_BYTES = 96 * 2**20

# Covers every ASCII character after lowercase and uppercase letters, and varied whitespace around other characters.
_PROBE_TEXT = (
    "".join(f"Ab{chr(code)}cD{chr(code)} " for code in range(128))
    + "It's  12,\tÉté\n\n. \r\n"
)
_OTHER, _LETTER, _SIGN, _SPACE = range(4)
_CHARS_BY_CLASS = {
    _LETTER: string.ascii_letters,
    _SIGN: string.punctuation,
    _SPACE: string.whitespace,
}
_BYTE_CLASSES = bytes(
    next(
        (kind for kind in _CHARS_BY_CLASS if chr(byte) in _CHARS_BY_CLASS[kind]), _OTHER
    )
    for byte in range(256)
)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class TextEncoder:
    """Produces the same token ids as the library. Special tokens are not added, and are plain text in the input.

    If the tokenizer discards whitespace and handles words independently, each distinct word is encoded once and cached.
    If it also ignores case and splits on punctuation, words are pre-tokenized the same way, greatly reducing misses.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cut = next(
            filter(self._is_harmless, (_pre_tokenize, pc.ascii_split_whitespace)), None
        )
        self._spellings = self._letter_spellings()
        # Disable the model's word cache: it would never be hit, and its memory outlives the tokenizer on worker reuse.
        if self._cut and hasattr(model := self._tokenizer.model, "_resize_cache"):
            model._resize_cache(0)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cut is None:
            return self._ask(texts)
        if self._lexicon.words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        words, word_indices = dictionary_encode_lists(
            self._cut(texts.cast(pa.string()))
        )
        cache_indices, new_words = self._lexicon.number(words)
        self._ids = pa.concat_arrays(
            [self._ids, self._ask_words(new_words.view(pa.string()))]
        )
        return concatenate_entries(self._ids.take(cache_indices), word_indices)

    def _is_harmless(self, split_fn: Callable[[pa.Array], pa.ListArray]) -> bool:
        """Check that splitting the probe text with `split_fn` does not change the pre-tokens passed to the model."""
        words = split_fn(pa.array([_PROBE_TEXT]))[0].as_py()
        return self._pieces(_PROBE_TEXT) == [
            piece for word in words for piece in self._pieces(word)
        ]

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(normalized)]
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table for European letters that normalize identically in isolation and within a word."""
        if not all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return {}
        letter_forms = {
            letter: "".join(self._pieces(letter))
            for letter in map(chr, range(0x530))
            if letter.isalpha()
        }
        return {
            ord(letter): normalized
            for letter, normalized in letter_forms.items()
            if normalized
            and self._pieces(f"{letter}a{letter}{letter}")
            == [f"{normalized}a{normalized}{normalized}"]
        }

    def _ask_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, using a fast path for those whose characters are all in the translation table.

        The fast path skips normalization and pre-tokenization, which cost far more than the model itself.
        """
        if not self._spellings:
            return self._ask(words)
        letters = "".join(map(chr, self._spellings))
        is_fast_path = pc.match_substring_regex(words, f"^[{letters}]+$").to_numpy(
            zero_copy_only=False
        )
        normalized = (
            word.translate(self._spellings)
            for word in words.filter(is_fast_path).to_pylist()
        )
        token_ids = (
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, normalized)
        )
        return merge_by_mask(
            is_fast_path,
            pa.array(token_ids, _TOKEN_IDS_TYPE),
            self._ask(words.filter(~is_fast_path)),
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_pylist()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [
                encoding.ids
                for i in range(0, len(strings), 32)
                for encoding in encode(strings[i : i + 32])
            ],
            _TOKEN_IDS_TYPE,
        )

    def _forget(self) -> None:
        self._lexicon, self._ids = Lexicon(), pa.array([], _TOKEN_IDS_TYPE)


def _pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text, then split on whitespace and wherever punctuation follows a letter (ASCII only)."""

    def is_boundary(data: bytes) -> np.ndarray:
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        return (byte_classes[:-1] == _SPACE) | (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _SIGN
        )

    pre_tokens = split_texts(pc.ascii_lower(texts), is_boundary)
    return pa.ListArray.from_arrays(
        pre_tokens.offsets, pc.ascii_rtrim_whitespace(pre_tokens.values)
    )
