"""Tests that content-defined chunk fingerprints match a text regardless of its offset."""

import random
import statistics

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstrata.llm.chunk_fingerprints import (
    ChunkingConfig,
    iter_chunks,
    containment,
    compute_gear_hashes,
    with_fingerprint,
)
from tests.llm.odd_rows import EDGE_CASE_ROWS


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"wörd{rng.randrange(10**5)}" for _ in range(num_words))


@given(st.binary(max_size=200))
def test_gear_hashes_match_rolling_recurrence(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(compute_gear_hashes(bytes([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_cover_input_and_normalisation_reduces_size_variance():
    data = generate_text(1, 20_000).encode() + b"x" * 1000
    chunks = list(iter_chunks(data))
    assert b"".join(chunks) == data
    assert all(16 <= len(chunk) <= 256 for chunk in chunks[:-1])
    baseline_chunks = iter_chunks(data, ChunkingConfig(normalisation=1))
    assert statistics.stdev(map(len, chunks)) < 0.8 * statistics.stdev(
        map(len, baseline_chunks)
    )


def test_containment_is_shared_byte_fraction_regardless_of_offset(table):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    candidates = [
        text,
        f"x{text}",
        f"{other} {text} {other}",
        text[: len(text) // 2],
        other,
        "",
    ]
    pairs = [*((text, candidate) for candidate in candidates), ("", None), (None, text)]
    df = table("part string, whole string", pairs)
    df = with_fingerprint(with_fingerprint(df, "part", "part"), "whole", "whole")
    scores = [score for (score,) in df.select(containment(df.part, df.whole)).collect()]
    assert [round(score, 1) for score in scores] == [1, 1, 1, 0.5, 0, 0, 1, 0]

    text_chunks = set(iter_chunks(text.encode()))
    prefix_chunks = set(iter_chunks(candidates[3].encode()))
    assert scores[3] == sum(map(len, text_chunks & prefix_chunks)) / sum(
        map(len, text_chunks)
    )


def test_fingerprints_edge_case_rows_and_preserves_columns(odd_documents, no_documents):
    result_df = with_fingerprint(odd_documents)
    assert result_df.columns == odd_documents.columns
    assert [size for (size,) in result_df.select(F.size("fingerprint")).collect()] == [
        len(set(iter_chunks((text or "").encode()))) for _, text, _ in EDGE_CASE_ROWS
    ]
    assert with_fingerprint(no_documents).count() == 0
