import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starloom.llm import simhash
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import create_df, rows


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def test_fingerprints_match_reference_simhash(spark):
    records = [
        *EDGE_CASE_ROWS,
        *(
            (10 + num_words, generate_text(num_words, num_words).title())
            for num_words in range(1, 9)
        ),
    ]
    fingerprints_df = simhash.compute_fingerprints(
        create_documents_df(spark, records)
    ).drop("text_hash")
    assert rows(fingerprints_df) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in records
    )


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    ).view(np.int64)
    masks = simhash.covering_masks(radius)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32


def test_connected_components_match_brute_force_with_sliced_buckets(spark):
    rng = random.Random(5)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(12):
        chain.append(flip_random_bits(chain[-1], rng.choice([4, 4, 5])))
    dense_cluster = [flip_random_bits(centre, rng.randint(0, 6)) for _ in range(400)]
    fingerprints = [
        *chain,
        *dense_cluster,
        *(rng.getrandbits(64) for _ in range(50)),
        0,
        0,
        2**64 - 1,
    ]
    rng.shuffle(fingerprints)
    component_ids = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4 and component_ids[
            i
        ] != component_ids[j]:
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [low if label == high else label for label in component_ids]

    records = [
        (doc_id, 0, to_signed_int64(fingerprint))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    fingerprints_df = create_df(
        spark, "doc_id bigint, text_hash bigint, fingerprint bigint", records
    )
    components_df = simhash.group_fingerprints(fingerprints_df, slice_size=8).select(
        "doc_id", "component_id", "kept"
    )
    assert rows(components_df) == Counter(
        (doc_id, label, doc_id == label) for doc_id, label in enumerate(component_ids)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    original = generate_text(1, words=3000)
    records = [
        *EDGE_CASE_ROWS,
        (20, original + " more"),
        (21, original.upper()),
        (22, generate_text(2)),
    ]
    docs_df = create_documents_df(spark, records)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    duplicates = {
        (2, ""),
        (3, " \t\n\r\n"),
        (None, None),
        (None, "a repeated row"),
        records[-2],
    }
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == rows(
        create_documents_df(spark, list(set(records) - duplicates))
    )
