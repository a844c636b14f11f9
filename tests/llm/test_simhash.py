"""Golay blocking keys cover every close pair, and SimHash groups match a brute-force comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstrata.llm.golay import (
    generate_bit_patterns,
    compute_blocking_keys,
    find_nearby_codeword_indices,
)
from shopstrata.llm.queries import simhash_groups
from shopstrata.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import hamming_groups, simhash, label_connected_components
from tests.llm.odd_rows import EDGE_CASE_ROWS


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def flip_random_bits(rng: random.Random, fingerprint: int, num_bits: int) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_every_word_within_three_bits_decodes_to_its_codeword():
    indices = find_nearby_codeword_indices(np.array(generate_bit_patterns(23, 3)))
    assert set(indices[:, 0]) == {0}
    assert Counter(len(set(row)) for row in indices.tolist()) == {1: 277, 6: 1771}


@pytest.mark.parametrize("max_distance", [2, 4])
def test_blocking_keys_match_nearby_but_not_unrelated_fingerprints(max_distance):
    rng = random.Random(5)
    for _ in range(5):
        base = rng.getrandbits(64)
        nearby = [base ^ error_mask for error_mask in generate_bit_patterns(64, 2)]
        nearby += [flip_random_bits(rng, base, max_distance) for _ in range(2000)]
        unrelated = [rng.getrandbits(64) for _ in range(200)]
        keys, fingerprints = compute_blocking_keys(
            to_signed_int64(nearby + unrelated), max_distance
        )
        candidates = fingerprints[
            np.isin(keys, keys[fingerprints == to_signed_int64([base])])
        ]
        assert set(candidates) == set(to_signed_int64(nearby))


@pytest.mark.parametrize(
    ("max_distance", "small_bucket"), [(2, 999), (2, 4), (1, 1), (3, 4)]
)
def test_dense_cluster_components_match_brute_force(table, max_distance, small_bucket):
    rng = random.Random(6)
    samples = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(250):
        samples.append(
            flip_random_bits(rng, rng.choice(samples[:40]), rng.randint(1, 4))
        )
    fingerprints = sorted(set(to_signed_int64(samples).tolist()))
    fingerprints_df = table("fingerprint bigint", zip(fingerprints))
    edges = build_fingerprint_edges(
        fingerprints_df, max_distance, small_bucket
    ).collect()
    expected = hamming_groups(dict(zip(fingerprints, fingerprints)), max_distance)
    assert label_connected_components(fingerprints, edges) == expected
    assert 3 < len(set(expected.values())) < len(fingerprints)


def test_near_duplicates_are_grouped_under_min_doc_id(documents):
    rng = random.Random(7)
    tokens = [f"w{rng.randrange(10**6)}" for _ in range(900)]
    texts = [
        " ".join(tokens[:index] + tokens[index + 1 :]) for index in range(0, 900, 15)
    ]
    texts += ["Short  TEXT", "short\ttext", "ÉTÉ", "été"]
    rows = find_near_duplicate_groups(documents(texts)).collect()
    expected = hamming_groups(dict(enumerate(map(simhash, texts))), 2)
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert len(set(expected.values())) < len({row.fingerprint for row in rows})
    assert [expected[doc_id] for doc_id in range(60, 64)] == [60, 60, 62, 63]


def test_edge_case_rows_are_grouped_and_deduplicated(odd_documents, no_documents):
    groups = defaultdict(list)
    for doc_id, text, _ in EDGE_CASE_ROWS:
        groups[simhash(text)].append(doc_id)
    rows = find_near_duplicate_groups(odd_documents).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows
    ) == Counter(
        (doc_id, fingerprint, ids[0])
        for fingerprint, ids in groups.items()
        for doc_id in ids
    )
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected_id_counts = Counter(ids[0] for ids in groups.values())
    assert (
        Counter(row.doc_id for row in deduplicated_df.collect()) == expected_id_counts
    )
    assert drop_near_duplicates(no_documents).count() == 0


def test_simhash_groups_query_matches_brute_force(spark, sample_tables, sample_texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in sample_texts.items()}
    groups = hamming_groups(fingerprints, 2)
    assert sorted(simhash_groups(spark, sample_tables).collect()) == sorted(
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
