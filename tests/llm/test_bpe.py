import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from starloom.llm import bpe
from starloom.llm.bpe_words import (
    MAX_SPARK_WORD_LENGTH,
    distinct_words,
    iter_merge_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_vocabulary_path,
)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def round_trip(docs_df, ranks, **options):
    encoded_df = bpe.encode(docs_df, ranks, **options).withColumn(
        "decoded", bpe.decode(F.col("ids"), ranks)
    )
    return Counter(
        (doc_id, tuple(ids), bytes(decoded))
        for doc_id, ids, decoded in encoded_df.collect()
    )


def expected_round_trip(records, ranks):
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    return Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in records
    )


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\S+ ?|\s"])
def test_pretokenization_matches_regex_findall(pattern):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaB   \n\t\xa0'sllé1٣.!語🙂", k=rng.randrange(30)))
        for _ in range(5000)
    ]
    words, word_indices = distinct_words(
        pa.array(["cut off", *texts])[1:], pattern, ranks={}
    )
    decoded_words = [word.decode() for word in words.to_pylist()]
    assert [
        [decoded_words[i] for i in indices] for indices in word_indices.to_pylist()
    ] == [regex.findall(pattern, t) for t in texts]


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark):
    ranks = bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab  \n'sLé1.!語🙂́\x85", k=80)) for _ in range(60)
    ]
    lengths = (MAX_SPARK_WORD_LENGTH, MAX_SPARK_WORD_LENGTH + 1, 3000)
    long_words = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("etaoin", "🙂😀", "=-")
    ]
    records = EDGE_CASE_ROWS + list(
        enumerate(
            [*random_texts, *long_words, generate_text(1), "<|endoftext|>"], start=10
        )
    )
    assert round_trip(
        create_documents_df(spark, records), ranks
    ) == expected_round_trip(records, ranks)


def test_ties_merge_leftmost_and_cache_eviction_preserves_token_ids(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    # The last token is unreachable through merges, so it can only match a whole word.
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"aa",
        b"ab",
        b"aab",
        b"bb",
        b"aaaa",
        b"xyz",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    rng = random.Random(2)
    texts = [
        "aaa",
        "xyz",
        "xyzx",
        *("".join(rng.choices("aab ", k=30)) for _ in range(90)),
    ]
    records = list(enumerate(texts))
    actual = round_trip(create_documents_df(spark, records), ranks, remembered_words=25)
    assert actual == expected_round_trip(records, ranks)
    assert {(0, (256, 97), b"aaa"), (1, (261,), b"xyz")} <= actual.keys()


def test_only_reachable_merge_pairs_are_listed():
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"abc", b"xyz"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    assert list(iter_merge_pairs(ranks)) == [
        (98, 99, 256),
        (97, 98, 257),
        (97, 256, 258),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_token_ids_match_tiktoken_for_arbitrary_rank_order(spark, seed):
    # Unlike in a trained vocabulary, a token may rank before its subtokens, and most tokens have several possible splits.
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 6))) for _ in range(300)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    records = [
        (doc_id, "".join(rng.choices("aaabbbccc ", k=200))) for doc_id in range(200)
    ]
    assert round_trip(
        create_documents_df(spark, records), ranks
    ) == expected_round_trip(records, ranks)


def test_packed_ids_are_little_endian_uint32(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"th": 70_000}
    encoded_rows = bpe.encode(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (10, "the")]), ranks, packed=True
    ).collect()
    assert len(encoded_rows) == len(EDGE_CASE_ROWS) + 1 and [70_000, 101] in [
        row.ids for row in encoded_rows
    ]
    assert all(
        row.packed_ids == struct.pack(f"<{len(row.ids)}I", *row.ids)
        for row in encoded_rows
    )


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(create_documents_df(spark, []), {b"a": 0})


def test_rejects_vocabulary_with_out_of_range_token_ids(spark):
    with pytest.raises(ValueError, match="below"):
        bpe.encode(create_documents_df(spark, []), {b"a": 2**20})
