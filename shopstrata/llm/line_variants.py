"""Blocking keys and deletion variants for matching lines within a small edit distance."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, islice

import numpy as np
from xxhash import xxh3_64_intdigest

_UTF8_CHAR_PATTERN = re.compile(rb"[^\x80-\xbf][\x80-\xbf]*")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_VARIANTS_PER_STEP = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two lines as near-duplicates.

    An edit inserts, deletes or replaces one ``unit``: a "word" or a "character". A line of n units
    has about ``n ** max_edits`` deletion variants.
    """

    max_edits: int = 1
    unit: str = "word"
    min_units: int = (
        6  # shorter lines must match exactly, since one edit changes them too much
    )

    def __post_init__(self):
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_units
        ):
            raise ValueError(
                "Units are words or characters, and lines need more than are edited."
            )

    def units(self, line: bytes) -> list[bytes]:
        return (
            line.split()
            if self.unit == "word"
            else _UTF8_CHAR_PATTERN.findall(line.strip())
        )


def compute_segment_keys(units: Sequence[bytes], max_edits: int) -> list[int]:
    """Return 63-bit blocking keys such that lines within ``max_edits`` share at least one.

    The shorter line has ``max_edits + 1`` disjoint segments, so by the pigeonhole principle at
    least one is unedited. The first and last segments are anchored to the ends of the line, while
    the others can shift by up to ``max_edits`` positions.
    """
    num_units = len(units)
    num_segments = max_edits + 1
    keys = set()
    for size in {
        max(num_units - max_edits, num_segments) // num_segments,
        num_units // num_segments,
    }:
        starts = [(0, 0), (max_edits, num_units - size)]
        for segment in range(1, max_edits):
            min_start = max(segment * size - max_edits, 0)
            starts += [
                (segment, start)
                for start in range(min_start, segment * size + num_segments)
            ]
        for segment, start in starts:
            keys.add(
                xxh3_64_intdigest(b" ".join(units[start : start + size]), segment) >> 1
            )
    return list(keys)


def generate_deletion_variants(
    units: Sequence[bytes], max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (hashes, gaps) for all variants with up to ``max_edits`` units deleted.

    Each variant has ``max_edits`` gap codes that encode its deletion positions, padded with -1.
    If two lines share a variant, their edit distance is at most the size of the union of their
    gaps, since a shared gap is a single substitution (Bocek, Hunt and Stiller, "Fast similarity
    search in large dictionaries", 2007). Prefix sums give each hash in constant time.
    """
    num_units = len(units)
    unit_hashes = np.fromiter(map(xxh3_64_intdigest, units), np.uint64, num_units)
    powers = np.cumprod(np.full(num_units, _HASH_BASE))
    # Row d holds the polynomial hash prefix sums with units shifted left by d earlier deletions.
    prefix_sums = np.zeros((max_edits + 1, num_units + 1), np.uint64)
    for shift in range(max_edits + 1):
        np.cumsum(
            unit_hashes[shift:] * powers[: num_units - shift],
            out=prefix_sums[shift, shift + 1 :],
        )
    yield prefix_sums[0, -1:].view(np.int64), np.full((1, max_edits), -1)

    for num_deletions in range(1, max_edits + 1):
        deletion_sets = combinations(range(num_units), num_deletions)
        while batch := list(islice(deletion_sets, _VARIANTS_PER_STEP)):
            deleted = np.fromiter(chain.from_iterable(batch), np.int64).reshape(
                -1, num_deletions
            )
            variant_hashes = np.full(len(batch), prefix_sums[num_deletions, -1])
            gaps = np.full((len(batch), max_edits), -1)
            for shift, positions in enumerate(deleted.T):
                variant_hashes += (
                    prefix_sums[shift, positions]
                    - prefix_sums[shift + 1, positions + 1]
                )
                # Adjacent deletions map to the same position, so they get consecutive gap codes.
                gaps[:, shift] = np.maximum(
                    (positions - shift) * max_edits, gaps.max(axis=1) + 1
                )
            yield variant_hashes.view(np.int64), gaps


def is_within_edit_distance(
    a: Sequence[bytes], b: Sequence[bytes], max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    for i, (left, right) in enumerate(zip(a, b)):
        if left != right:
            return any(
                is_within_edit_distance(a[i + skip_a :], b[i + skip_b :], max_edits - 1)
                for skip_a, skip_b in ((1, 1), (1, 0), (0, 1))
            )
    return True
