from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import token_store, tokenizing
from starloom.llm.addressable_codes import AddressableCodes, encode
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_vocabulary_path,
)


def open_codes(data, read_sizes=None):
    def read(size, offset):
        if read_sizes is not None:
            read_sizes.append(size)
        return data[offset : offset + size]

    return AddressableCodes(read)


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=80,
    )
)
def test_codes_round_trip_uint32_values(values):
    codes = open_codes(encode(np.array(values, np.uint32)))
    assert codes.range(0, len(values)).tolist() == values
    assert [codes[i] for i in range(len(codes))] == values


def test_encoding_is_compact_and_random_access_reads_few_bytes():
    values = np.random.default_rng(0).zipf(1.2, 200_000) % 50_000
    data, read_sizes = encode(values), []
    assert len(data) < 1.5 * len(values)
    codes = open_codes(data, read_sizes)
    for i in [
        0,
        511,
        512,
        513,
        len(values) - 1,
        *np.flatnonzero(values > 40_000)[::200].tolist(),
    ]:
        read_sizes.clear()
        assert codes[i] == values[i] and sum(read_sizes) < 400
    with pytest.raises(IndexError):
        codes[len(values)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 6000)
    fragments = [
        *"aAbsStİΣσςßǅʰжéÉ1.,'<=_ \t\n\x1c\x85 ̸́語🙂",
        "'re",
        "'LL",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(1)
    reference_encoder = load_reference_encoder(name)
    encoder = tokenizing.TextEncoder(
        Tokenizer.from_file(get_vocabulary_path(name)).to_str()
    )
    for _ in range(12):
        texts = [
            "",
            *("".join(rng.choice(fragments, rng.integers(40))) for _ in range(40)),
            "",
        ]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == list(
            map(reference_encoder, texts)
        )
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_store_preserves_token_order_and_supports_range_reads(spark, tmp_path):
    records = [
        *EDGE_CASE_ROWS,
        *((900 - seed, generate_text(seed)) for seed in range(40)),
    ]
    store_path = str(tmp_path / "a store")
    write_args = (
        create_documents_df(spark, records),
        store_path,
        get_vocabulary_path("word_bpe_49k.json"),
        1,
    )
    token_store.write_tokens(*write_args, segment_text_bytes=1000)
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "a store/segments/000000-00000-lost.dac").write_bytes(b"half a file")

    stored_docs = sorted(
        token_store.read_documents(spark, store_path).collect(),
        key=lambda row: row.start,
    )
    encode_text = load_reference_encoder("word_bpe_49k.json")
    assert Counter((row.doc_id, *row.ids) for row in stored_docs) == Counter(
        (i, *encode_text(t), 1) for i, t in records
    )
    assert [row.doc_id for row in stored_docs] == [None] * 3 + sorted(
        i for i, _ in records if i is not None
    )
    assert [row.start for row in stored_docs] == [
        0,
        *accumulate(len(row.ids) for row in stored_docs[:-1]),
    ]

    tokens = [token for row in stored_docs for token in row.ids]
    for start, stop in [
        (0, 1),
        (3, 3),
        (stored_docs[-9].start - 5, stored_docs[-2].start + 5),
        (len(tokens) - 2, 10**9),
    ]:
        assert (
            token_store.read_range(spark, store_path, start, stop).tolist()
            == tokens[start:stop]
        )
    with pytest.raises(FileExistsError):
        token_store.write_tokens(*write_args)


@pytest.mark.parametrize(
    "doc_id, is_shuffled", [("99 - id", False), ("id * 7 % 100", True)]
)
def test_shuffles_only_when_partition_ranges_overlap(
    spark, tmp_path, monkeypatch, doc_id, is_shuffled
):
    docs_df = spark.range(100, numPartitions=20).selectExpr(
        f"{doc_id} AS doc_id", "repeat('word ', int(doc_id)) AS text"
    )
    check_results = []
    original_are_ranges = token_store._are_ranges
    monkeypatch.setattr(
        token_store,
        "_are_ranges",
        lambda ids: check_results.append(original_are_ranges(ids)) or check_results[-1],
    )
    token_store.write_tokens(
        docs_df, str(tmp_path), get_vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    assert check_results == ([False] if is_shuffled else [True, True])
    packed_word = np.array(
        load_reference_encoder("word_bpe_49k.json")("word"), "<u4"
    ).tobytes()
    assert sorted(
        token_store.read_documents(spark, str(tmp_path), packed=True).collect()
    ) == [(n, n * (n + 1) // 2, packed_word * n + b"\x01\0\0\0") for n in range(100)]
