"""Tests that line deduplication by deletion-neighbourhood join matches an all-pairs comparison."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.line_dedup import dedup_lines
from shopstrata.llm.line_variants import (
    SimilarityConfig,
    generate_deletion_variants,
    compute_segment_keys,
    is_within_edit_distance,
)
from shopstrata.llm.queries import deduplicated_lines
from shopstrata.operators.joins import MAX_BROADCAST_SETTING
from shopstrata.runtime import session_settings
from tests.comparison import sorted_rows
from tests.llm.brute_force import edit_distance
from tests.llm.odd_rows import LONG_TEXT, EDGE_CASE_ROWS

UNITS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=4, max_size=8)


def list_deletion_variants(units: list[bytes], max_edits: int) -> list[tuple[int, set]]:
    return [
        (variant_hash, set(variant_gaps) - {-1})
        for hashes, gaps in generate_deletion_variants(units, max_edits)
        for variant_hash, variant_gaps in zip(hashes.tolist(), gaps.tolist())
    ]


def remove_duplicate_lines(texts: list[str], likeness: SimilarityConfig) -> list[str]:
    def is_near_duplicate(a: list, b: list) -> bool:
        max_edits = (
            likeness.max_edits if min(len(a), len(b)) >= likeness.min_units else 0
        )
        return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits

    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            units = line.split() if likeness.unit == "word" else list(line.strip())
            if not units or not any(is_near_duplicate(units, other) for other in seen):
                retained_lines.append(line)
            seen.append(units)
        results.append("\n".join(retained_lines))
    return results


@settings(max_examples=400, deadline=None)
@given(UNITS, UNITS, st.integers(1, 3))
def test_join_keys_and_verification_match_edit_distance(a, b, max_edits):
    is_within_threshold = edit_distance(a, b) <= max_edits
    other_variants = list_deletion_variants(b, max_edits)
    has_matching_variant = any(
        variant_hash == other_hash and len(gaps | other_gaps) <= max_edits
        for variant_hash, gaps in list_deletion_variants(a, max_edits)
        for other_hash, other_gaps in other_variants
    )
    assert (
        has_matching_variant
        == is_within_edit_distance(a, b, max_edits)
        == is_within_threshold
    )
    assert not is_within_threshold or set(compute_segment_keys(a, max_edits)) & set(
        compute_segment_keys(b, max_edits)
    )


@pytest.mark.parametrize(
    ("likeness", "broadcast_bytes"),
    [
        (SimilarityConfig(), 0),
        (SimilarityConfig(2, "character", 9), 10**6),
        (SimilarityConfig(0), 10**6),
    ],
)
def test_dedup_lines_matches_brute_force(spark, documents, likeness, broadcast_bytes):
    rng = random.Random(8)

    def generate_line() -> str:
        return " ".join(rng.choices("abé", k=rng.randint(0, 9))) + rng.choice(
            ["", " ", "\r"]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(60)
    ]
    with session_settings(spark, {MAX_BROADCAST_SETTING: broadcast_bytes}):
        actual = sorted_rows(dedup_lines(documents(texts).repartition(3), likeness))
    assert [text for _, text in actual] == remove_duplicate_lines(texts, likeness)


def test_keeps_only_first_instance_of_templated_line(documents):
    texts = [f"Own {i}\nThis page was viewed {i} times today" for i in range(3000)]
    result_df = dedup_lines(documents(texts), report_as="removed").select(
        "doc_id", "removed"
    )
    assert sorted_rows(result_df) == [
        (doc_id, [1] if doc_id else []) for doc_id in range(3000)
    ]


def test_very_long_lines_are_compared_without_truncation(documents):
    texts = [f"{LONG_TEXT} a b", f"{LONG_TEXT} a c", f"{LONG_TEXT} d e"]
    assert [text for _, text in sorted_rows(dedup_lines(documents(texts)))] == [
        texts[0],
        "",
        texts[2],
    ]


def test_preserves_edge_case_rows_and_schema(odd_documents, no_documents):
    result_df = dedup_lines(odd_documents)
    assert result_df.dtypes == odd_documents.dtypes
    expected = [
        (doc_id, "A text without an id" if doc_id is None else text)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(sorted_rows(result_df.select("doc_id", "text"))) == Counter(expected)
    assert dedup_lines(no_documents).count() == 0


def test_query_removes_and_reports_duplicate_lines(spark, sample_tables, sample_texts):
    rows = deduplicated_lines(spark, sample_tables).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        removed = {int(line_no) for line_no in row.removed_lines.split(",") if line_no}
        lines = enumerate(sample_texts[row.doc_id].split("\n"))
        assert row.text == "\n".join(
            line for line_no, line in lines if line_no not in removed
        )
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_lines = {
        line for text in sample_texts.values() for line in text.split("\n")
    }
    assert (
        0.95 * len(distinct_lines)
        < len(retained_lines)
        == len(set(retained_lines))
        < len(distinct_lines)
    )
