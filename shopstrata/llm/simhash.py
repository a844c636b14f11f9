"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Identical fingerprints are deduplicated first. Distinct fingerprints that share a blocking key form
candidate pairs, which are verified by Hamming distance and grouped into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstrata.llm.batches import make_text_udf
from shopstrata.llm.corpus import document_key, text_or_empty, join_document_results
from shopstrata.llm.golay import (
    MAX_DISTANCE,
    generate_bit_patterns,
    compute_blocking_keys,
)
from shopstrata.operators.components import connected_components
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import checkpointed, ship_package, materialize_to_parquet

SHINGLE_SEED = 42
# Buckets up to this size are compared pairwise. Larger buckets use midpoint candidates.
SMALL_BUCKET_SIZE = 16


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _hamming_distance(a: str, b: str) -> Column:
    return F.expr(f"bit_count({a} ^ {b})")


def _find_midpoint_candidates(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` that connect close fingerprints without an all-pairs join.

    Two close fingerprints are both within half the distance of some midpoint bit pattern, and so
    within the full distance of the fingerprint nearest to that midpoint. Each is paired only with
    that nearest one, so the work per fingerprint is constant regardless of bucket density.
    """
    masks = np.array(
        generate_bit_patterns(64, (max_distance + 1) // 2), np.uint64
    ).view(np.int64)
    midpoints = fingerprints.select(
        "a", F.explode(F.lit(masks)).alias("mask")
    ).selectExpr("a", "a ^ mask AS midpoint")
    nearest = F.min(F.struct(_hamming_distance("a", "midpoint"), "a"))["a"]
    hubs = midpoints.groupBy("midpoint").agg(
        nearest.alias("b"), F.count("*").alias("members")
    )
    return lookup_join(
        midpoints, hubs.filter("members > 1"), "midpoint", "inner"
    ).select("a", "b")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    small_bucket_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return enough edges ``a``, ``b`` to connect distinct fingerprints within ``max_distance``."""
    ship_package(fingerprints.sparkSession)

    def add_blocking_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = compute_blocking_keys(
                batch["fingerprint"].to_numpy(), max_distance
            )
            yield pa.record_batch({"bucket": keys, "a": values})

    keyed = fingerprints.select("fingerprint").mapInArrow(
        add_blocking_keys, "bucket bigint, a bigint"
    )
    sizes = keyed.groupBy("bucket").count().filter("count > 1")
    collisions = checkpointed(
        lookup_join(keyed, sizes.hint("shuffle_hash"), "bucket", "inner")
    )
    small_buckets = collisions.filter(F.col("count") <= small_bucket_size).select(
        "bucket", "a"
    )
    large_bucket_rows = (
        collisions.filter(F.col("count") > small_bucket_size).select("a").distinct()
    )
    return (
        small_buckets.join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter("a < b")
        .select("a", "b")
        .union(_find_midpoint_candidates(large_bucket_rows, max_distance))
        .filter(_hamming_distance("a", "b").between(1, max_distance))
        .distinct()
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the smallest key in its group."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Shingles need a word, and distances lie between 0 and {MAX_DISTANCE}."
        )
    fingerprint = make_text_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
    )(text_or_empty().cast("binary"))
    rows = materialize_to_parquet(
        documents.select(document_key(), fingerprint.alias("fingerprint"))
    )
    vertices = checkpointed(
        rows.groupBy("fingerprint").agg(F.min("key").alias("own_first"))
    )
    components = connected_components(build_fingerprint_edges(vertices, max_distance))
    linked = checkpointed(
        vertices.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = linked.groupBy("component").agg(F.min("own_first").alias("first"))
    canonical_keys = lookup_join(linked, min_keys, "component").select(
        "fingerprint", "first"
    )
    groups = vertices.join(canonical_keys, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first", "own_first").alias("first")
    )
    return lookup_join(rows, groups, "fingerprint")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``, its group's smallest id.

    Text is split on ASCII whitespace, with only A to Z lowercased. A fingerprint bit is set if it
    is set in the XXH64 of more than half the shingles, so ties give 0. Groups are the connected
    components of fingerprints within Hamming distance ``max_distance``; no match is missed.

    Texts are never truncated. A text shorter than a shingle counts as one shingle, and a null or
    blank text has fingerprint 0. Returns one row per input row, including duplicates.
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input produces empty output.
    """
    return _assign_duplicate_groups(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, exactly one is kept.
    """
    duplicate_keys = checkpointed(
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("key", F.expr("key = first").alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    deduped = join_document_results(documents, duplicate_keys, "anti").select("row")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.count():
        ties = join_document_results(documents, tied_keys, "semi")
        deduped = deduped.union(
            ties.groupBy("key").agg(F.first("row").alias("row")).select("row")
        )
    return deduped.select("row.*")
