"""Byte-level byte-pair encoding (BPE) and decoding, with merges applied by Spark's higher-order functions.

Encoding runs in a single stage with no shuffle. Each task splits its texts into words and emits only the words it has
not seen before. Spark applies the ranked merges to the bytes of each of these distinct words, looking pairs up in a
literal rank map. Each document's token ids are then assembled by concatenating those of its words.
"""

import base64
import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    TokenIdLists,
    Lexicon,
    split_batches_by_bytes,
    split_ranges_by_size,
    frugal,
    list_array,
    pack_uint32_lists,
)
from starloom.llm.bpe_words import (
    SPLIT_PATTERN,
    Ranks,
    distinct_words,
    iter_merge_pairs,
)
from starloom.llm.documents import texts
from starloom.sources.sizing import estimate_task_count

# Large tasks get more cache hits: they see each word many times but encode it only once.
INPUT_BYTES_PER_TASK = 128 * 2**20
# A task resets its cache once it has seen this many distinct words, which bounds its memory usage.
MAX_CACHED_WORDS = 1_300_000

# Each part of a word is bit-packed into one integer, stored at the index of its last byte. From most to least
# significant, the fields are the rank of merging it with the next part (20 bits), the index of its first byte and that
# of the next part (10 bits each), and its token id (20 bits). The minimum part is thus the leftmost best merge.
_RANK, _START, _NEXT = 40, 30, 20
_ID, _INDEX = 2**20 - 1, 2**10 - 1
_NO_MERGE = _ID << _RANK
_ABSORBED = 2**60 - 1

_BLOCK_TEXT_BYTES = 2**20
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, word_counts array<int>, word_numbers binary, "
    "known_words int, new_words array<array<int>>, whole array<int>"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs_df: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    remembered_words: int = MAX_CACHED_WORDS,
    packed: bool = False,
) -> DataFrame:
    """Return the `doc_id` and token `ids` of each row. Null or empty text produces no tokens.

    Each match of `pattern` is encoded independently. A match in the vocabulary becomes a single token. Otherwise, the
    adjacent parts that form the lowest-ranked token are merged, leftmost first, until no merge applies. There are no
    special tokens. With `packed`, `packed_ids` holds the same ids as little-endian 32-bit integers, the format that
    training data loaders read.
    """
    if max(ranks.values()) >= _ID:
        raise ValueError(f"Token ids must be below {_ID}")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    schema = "doc_id bigint, ids array<int>" + (", packed_ids binary" if packed else "")
    build_blocks = partial(
        _build_word_blocks,
        ranks=ranks,
        pattern=pattern,
        remembered_words=remembered_words,
    )

    def get_token_ids(word: Column, whole_word_id: Column) -> Column:
        return _if(
            whole_word_id.isNull(), _encode_word(word, ranks), F.array(whole_word_id)
        )

    return (
        texts(docs_df)
        .coalesce(estimate_task_count(docs_df, INPUT_BYTES_PER_TASK))
        .mapInArrow(build_blocks, _BLOCK_SCHEMA)
        .withColumn("new_ids", F.zip_with("new_words", "whole", get_token_ids))
        .drop("new_words", "whole")
        .mapInArrow(partial(_assemble_documents, packed=packed), schema)
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes, skipping out-of-vocabulary ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)]
    # Only strings can be joined in linear time. The casts preserve every byte, even in a partial UTF-8 sequence.
    lookup_table = _large_literal(
        [base64.b64encode(token).decode() for token in tokens], "array<binary>"
    ).cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(lookup_table, token_id)), ""
    ).cast("binary")


def _large_literal(value: list, schema: str) -> Column:
    """Build a large literal from JSON. The optimizer parses it once; `lit` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _build_rank_map(ranks: Ranks) -> Column:
    """Build a lookup of the rank of each mergeable pair of token ids, indexed as `[left ^ right][left]`.

    Map lookups in Spark are linear scans, so the pairs are bucketed into many small maps. Spark also includes every
    literal in full in the plan descriptions it keeps in memory, so pairs that never merge are omitted.
    """
    buckets = defaultdict(dict)
    for left, right, rank in iter_merge_pairs(ranks):
        buckets[left ^ right][left] = rank
    maps = list(map(buckets.get, range(2 ** max(ranks.values()).bit_length())))
    return _large_literal(maps, "array<map<string,bigint>>").cast(
        "array<map<long,long>>"
    )


def _ranked_part(
    rank_map: Column, left: Column, right: Column, *fields: Column
) -> Column:
    """Pack `fields` and the merge rank of two tokens into a part. `right` is null at the end of a word."""
    rank = F.coalesce(rank_map[left.bitwiseXOR(right)][left], F.lit(_ID))
    return reduce(
        lambda part, field: part.bitwiseOR(field), fields, F.shiftleft(rank, _RANK)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, which is evaluated once and appears once in the plan however often it is referenced."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Build a SQL `if`. In interpreted mode it is several times cheaper than `when`, which iterates over branches."""
    return F.call_function("if", condition, then, otherwise)


def _extract_index(part: Column, shift: int) -> Column:
    return F.shiftright(part, shift).bitwiseAND(_INDEX).cast("int")


def _encode_word(word: Column, ranks: Ranks) -> Column:
    """Encode an array of bytes as token ids.

    The parts form an array-backed linked list, so a merge rewrites three elements and moves none. Spark interprets
    the lambdas inside `aggregate`, and slicing, concatenating or searching arrays there would cost many times as much.
    """
    byte_ids = _large_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )

    def extract_token_ids(parts: Column) -> Column:
        remaining = F.filter(parts, lambda part: part < _ABSORBED)
        return F.transform(remaining, lambda part: part.bitwiseAND(_ID).cast("int"))

    def apply_merges(rank_map: Column) -> Column:
        def init_part(byte: Column, index: Column) -> Column:
            links = index.cast("bigint") * (2**_START + 2**_NEXT) + 2**_NEXT
            return _ranked_part(
                rank_map,
                byte_ids[byte],
                byte_ids[F.get(word, index + 1)],
                links,
                byte_ids[byte],
            )

        def merge_best_pair(parts: Column, _: Column) -> Column:
            return _let(
                F.array_min(parts),
                lambda best: _if(
                    best < _NO_MERGE, _merge(parts, best, rank_map), parts
                ),
            )

        return F.aggregate(
            word, F.transform(word, init_part), merge_best_pair, extract_token_ids
        )

    return _let(_build_rank_map(ranks), apply_merges)


def _merge(parts: Column, best: Column, rank_map: Column) -> Column:
    """Merge `best` into the next part, and recompute the ranks of the merged part and its predecessor."""
    merged_id = F.shiftright(best, _RANK)
    make_part = partial(_ranked_part, rank_map)

    def relink_predecessor(part: Column) -> Column:
        start_and_id = part.bitwiseAND(_INDEX << _START | _ID)
        return make_part(
            part.bitwiseAND(_ID),
            merged_id,
            start_and_id,
            best.bitwiseAND(_INDEX << _NEXT),
        )

    def build_merged_part(part: Column) -> Column:
        next_id = F.get(parts, _extract_index(part, _NEXT)).bitwiseAND(_ID)
        return make_part(
            merged_id,
            next_id,
            best.bitwiseAND(_INDEX << _START),
            part.bitwiseAND(_INDEX << _NEXT),
            merged_id,
        )

    def update_range(prev_index: Column, next_index: Column) -> Column:
        def update_part(part: Column, index: Column) -> Column:
            replacement = _if(
                index == prev_index,
                relink_predecessor(part),
                _if(index == next_index, build_merged_part(part), F.lit(_ABSORBED)),
            )
            return _if((index < prev_index) | (index > next_index), part, replacement)

        return F.transform(parts, update_part)

    return _let(
        _extract_index(best, _START) - 1,
        lambda prev_index: _let(
            _extract_index(best, _NEXT), partial(update_range, prev_index)
        ),
    )


@frugal
def _build_word_blocks(
    batches: Iterable[pa.RecordBatch], ranks: Ranks, pattern: str, remembered_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of documents, with each document encoded as word indices.

    The block's new words are indexed starting at `known_words`. `whole` holds the token id of each new word that is
    itself in the vocabulary.
    """
    lexicon = Lexicon()
    for batch in split_batches_by_bytes(batches, _BLOCK_TEXT_BYTES):
        if len(lexicon.words) >= remembered_words:
            lexicon = Lexicon()
        words, documents = distinct_words(batch["text"], pattern, ranks)
        num_known_words, (word_indices, new_words) = len(lexicon.words), lexicon.number(
            words
        )
        word_bytes = new_words.to_pylist()
        byte_arrays = list_array(
            np.frombuffer(b"".join(word_bytes), np.uint8).astype(np.int32),
            list(map(len, word_bytes)),
        )
        yield pa.record_batch(
            {
                "doc_ids": list_array(batch["doc_id"], [batch.num_rows]),
                "word_counts": list_array(documents.value_lengths(), [batch.num_rows]),
                "word_numbers": [
                    word_indices.take(documents.flatten().to_numpy()).tobytes()
                ],
                "known_words": pa.array([num_known_words], pa.int32()),
                "new_words": list_array(byte_arrays, [len(new_words)]),
                "whole": pa.array(
                    [list(map(ranks.get, word_bytes))], pa.list_(pa.int32())
                ),
            }
        )


@frugal
def _assemble_documents(
    blocks: Iterable[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    """Assemble each document's token ids. Runs in the same task as `_build_word_blocks`, so blocks arrive in order."""
    token_cache = TokenIdLists()
    for batch in blocks:
        for doc_ids, word_counts, word_indices, num_known_words, new_ids in zip(
            *batch.columns
        ):
            if num_known_words.as_py() == 0:
                token_cache = TokenIdLists()
            token_cache.extend(new_ids.values)
            counts = word_counts.values.to_numpy()
            documents = list_array(
                np.frombuffer(word_indices.as_buffer(), np.int32), counts
            )
            for start, stop in split_ranges_by_size(counts, 2**17):
                ids = token_cache.concatenate(documents[start:stop])
                encoded = pa.record_batch(
                    {"doc_id": doc_ids.values[start:stop], "ids": ids}
                )
                yield (
                    encoded.append_column("packed_ids", pack_uint32_lists(ids))
                    if packed
                    else encoded
                )
