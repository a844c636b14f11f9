"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from xxhash import xxh64_intdigest

Span = tuple[str, int, int]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
STRONG_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def find_pattern_spans(text: str | None, patterns: Mapping[str, tuple]) -> list[Span]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Return the SimHash fingerprint of ``text`` as an unsigned 64-bit integer."""
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    hash_bits = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    return sum(
        1 << bit for bit in range(64) if 2 * hash_bits[:, bit].sum() > len(hashes)
    )


def label_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def hamming_groups(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return label_connected_components(fingerprints, edges)


def edit_distance(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def capped_targets(
    sizes: Mapping, weights: Mapping, budget_ratio: float, max_epochs: float
) -> dict:
    capped: dict = {}
    while uncapped_sources := [source for source in sizes if source not in capped]:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        over_cap = [
            source
            for source in uncapped_sources
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def exact_nearest_neighbours(
    vectors: Mapping[int, Sequence[float]], query_id: int, k: int
) -> list[tuple]:
    """Return the top ``k`` (id, inner product) pairs, excluding the query vector itself."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1].tolist()
    candidates = [pair for pair in zip(ids, scores) if pair[0] != query_id]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:k]
