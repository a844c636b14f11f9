"""Blocking keys for fuzzy matching of 64-bit fingerprints, using the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its 23 one-bit neighbours gives one or six codeword indices. Two words that differ in at most
two bits share a neighbour, and therefore an index (Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing", 2000).

Each fingerprint is split into three segments. By the pigeonhole principle, some pair of segments
contains at most two of the differing bits, so keys are generated for every pair.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
GENERATOR_POLYNOMIAL = 0b1010_1110_0011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_DISTANCE = 4

# Bit offset and width of each segment. Segments are zero-padded to WORD_BITS.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def generate_bit_patterns(width: int, max_weight: int) -> list[int]:
    """Return all ``width``-bit integers with up to ``max_weight`` set bits, fewest first."""
    return [
        sum(1 << bit for bit in bits)
        for weight in range(max_weight + 1)
        for bits in combinations(range(width), weight)
    ]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


@cache
def _build_correction_masks() -> np.ndarray:
    """Build six XOR masks per syndrome that map a word's high bits to nearby codeword indices."""
    error_patterns = np.array(generate_bit_patterns(WORD_BITS, 3))
    error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    bit_flips = np.array(generate_bit_patterns(WORD_BITS, 1))
    syndromes = np.arange(1 << CHECK_BITS)[:, None]
    masks = (
        bit_flips ^ error_patterns[syndromes ^ _compute_syndromes(bit_flips)]
    ) >> CHECK_BITS
    return np.array([np.resize(list(dict.fromkeys(row)), 6) for row in masks.tolist()])


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first, repeating the index if it has one."""
    return (words >> CHECK_BITS)[:, None] ^ _build_correction_masks()[
        _compute_syndromes(words)
    ]


def compute_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of keys and their fingerprints, with up to 33 keys per fingerprint.

    Any two fingerprints within Hamming distance ``max_distance`` share a key.

    With up to four differing bits, some pair of segments contains at most two. One bit flip in each
    fingerprint then makes those segments equal, so a key combines the nearest index of one with any
    nearby index of the other. With up to two differing bits, the third segment can be chosen to
    match exactly. It is then included in the key unchanged, giving 45 bits that keep buckets small
    across billions of texts.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    indices = [find_nearby_codeword_indices(segment) for segment in segments]
    keys, key_fingerprints = [], []
    for segment_no, third_segment in enumerate(segments):
        first, second = (nearby for i, nearby in enumerate(indices) if i != segment_no)
        first = first << INDEX_BITS
        pairs = np.hstack([first | second[:, :1], first[:, :1] | second[:, 1:]])
        is_distinct = pairs != pairs[:, :1]
        is_distinct[:, 0] = True
        key_prefix = (segment_no << WORD_BITS) | (
            third_segment if max_distance <= 2 else np.zeros_like(third_segment)
        )
        keys.append(((key_prefix[:, None] << 2 * INDEX_BITS) | pairs)[is_distinct])
        key_fingerprints.append(np.repeat(fingerprints, is_distinct.sum(axis=1)))
    return np.concatenate(keys), np.concatenate(key_fingerprints)
