"""Document fingerprints based on content-defined chunking.

A rolling gear hash of the last 16 bytes sets the chunk boundaries, so an insertion affects only
nearby chunks. The boundary threshold is strict below the target size and loose above it, which
keeps chunks close to that size (Xia et al., "FastCDC", 2016). A fingerprint is the set of chunk
digests with their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopstrata.llm.batches import offsets, sorted_distinct, make_text_udf

HASH_BITS = 16
LENGTH_MASK = 0xFFF

_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Only a text's last chunk can be shorter than the minimum."""

    min_size: int = 16
    usual_size: int = 48
    max_size: int = 256
    normalisation: int = (
        2  # divides the cut probability below usual_size, multiplies it above
    )

    def __post_init__(self):
        if (
            not HASH_BITS
            <= self.min_size
            <= self.usual_size
            <= self.max_size
            <= LENGTH_MASK
        ):
            raise ValueError(
                f"Sizes must ascend and lie between {HASH_BITS} and {LENGTH_MASK}."
            )


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte, vectorised with doubling strides."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for stride in (1, 2, 4, 8):
        hashes[stride:] += hashes[:-stride] << stride
    return hashes


def iter_chunks(
    data: bytes, chunking: ChunkingConfig = ChunkingConfig()
) -> Iterator[bytes]:
    hashes = compute_gear_hashes(data)
    base_threshold = (1 << HASH_BITS) // chunking.usual_size
    find_strict = (hashes < base_threshold // chunking.normalisation).tobytes().find
    find_loose = (hashes < base_threshold * chunking.normalisation).tobytes().find
    min_size = chunking.min_size
    target_size = chunking.usual_size
    max_size = chunking.max_size
    start = 0
    while start < len(data):
        end = (
            find_strict(1, start + min_size - 1, start + target_size) + 1
            or find_loose(1, start + target_size, start + max_size) + 1
            or start + max_size
        )
        yield data[start:end]
        start = end


def _compute_fingerprint(data: bytes, chunking: ChunkingConfig) -> np.ndarray:
    chunks = list(iter_chunks(data, chunking))
    digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(np.int64)
    return sorted_distinct(
        (digests & ~LENGTH_MASK) | np.fromiter(map(len, chunks), np.int64)
    )


def _compute_fingerprints(texts: pa.Array, chunking: ChunkingConfig) -> pa.Array:
    fingerprints = [_compute_fingerprint(text, chunking) for text in texts.to_pylist()]
    list_offsets = offsets([len(fingerprint) for fingerprint in fingerprints]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(list_offsets, np.concatenate(fingerprints))


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``output_col``, replacing that column if it exists.

    A fingerprint is a sorted array with one value per distinct chunk: a 52-bit digest followed by a
    12-bit length. It depends only on the full text, so ids, duplicates and other columns have no
    effect and no shuffle is needed. Null or empty text produces an empty fingerprint, and empty
    input produces empty output.
    """
    fingerprint_func = partial(_compute_fingerprints, chunking=chunking)
    text_bytes = F.coalesce(text_col, F.lit("")).cast("binary")
    return df.withColumn(
        output_col,
        make_text_udf(df.sparkSession, fingerprint_func, "array<bigint>")(text_bytes),
    )


def _total_length(fingerprint: Column) -> Column:
    return F.aggregate(
        fingerprint, F.lit(0.0), lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK)
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the length-weighted fraction of distinct ``query`` chunks found in ``reference``.

    An empty query scores 1 against an empty reference and 0 against any other.
    """
    overlap_ratio = F.try_divide(
        _total_length(F.array_intersect(query, reference)), _total_length(query)
    )
    return F.coalesce(overlap_ratio, (F.size(reference) == 0).cast("double"))
