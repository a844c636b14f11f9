"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are first reduced to their earliest occurrence. Two distinct lines within the edit
distance threshold share a deletion variant: a sequence obtained from each by deleting a few units.
Lines are joined on variant hashes, candidate pairs are verified by edit distance, and the later
line is dropped.

A line can be a near-duplicate only if it shares an unedited segment with another line. This
prefilter needs about three keys per line, and only lines that pass it generate variants or have
their text shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shopstrata.llm.batches import make_text_udf
from shopstrata.llm.corpus import document_key, join_document_results
from shopstrata.llm.line_variants import (
    SimilarityConfig,
    generate_deletion_variants,
    compute_segment_keys,
    is_within_edit_distance,
)
from shopstrata.llm.spans import let
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import checkpointed, ship_package, materialize_to_parquet

_VARIANTS_PER_BATCH = 200_000


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _hash_lines(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the position (``place``), ``digest`` and segment keys of every non-blank line."""
    for batch in batches:
        digests, segment_keys = [], []
        for line in batch["line"].to_numpy(zero_copy_only=False):
            units = likeness.units(line)
            allow_fuzzy_match = likeness.max_edits and len(units) >= likeness.min_units
            digests.append(xxh3_128_digest(b" ".join(units)) if units else None)
            segment_keys.append(
                compute_segment_keys(units, likeness.max_edits)
                if allow_fuzzy_match
                else []
            )
        columns = {
            "place": batch["place"],
            "digest": pa.array(digests, pa.binary()),
            "parts": pa.array(segment_keys, pa.list_(pa.int64())),
        }
        yield pa.record_batch(columns).drop_null()


def _generate_variant_batches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(buffer: list[tuple]) -> pa.RecordBatch:
        line_ids, hashes, gaps = map(np.concatenate, zip(*buffer))
        gap_cols = {f"gap_{i}": column for i, column in enumerate(gaps.T)}
        return pa.record_batch({"turn": line_ids, "variant": hashes, **gap_cols})

    buffer, variant_count = [], 0
    for batch in batches:
        for line_id, line in zip(*batch.to_pydict().values()):
            for hashes, gaps in generate_deletion_variants(
                likeness.units(line), likeness.max_edits
            ):
                buffer.append((np.full(len(hashes), line_id), hashes, gaps))
                variant_count += len(hashes)
                if variant_count >= _VARIANTS_PER_BATCH:
                    yield to_record_batch(buffer)
                    buffer, variant_count = [], 0
    if buffer:
        yield to_record_batch(buffer)


def _are_near_duplicates(
    lines: pa.Array, others: pa.Array, likeness: SimilarityConfig
) -> pa.Array:
    pairs = zip(
        map(likeness.units, lines.to_pylist()), map(likeness.units, others.to_pylist())
    )
    return pa.array(
        [is_within_edit_distance(a, b, likeness.max_edits) for a, b in pairs],
        pa.bool_(),
    )


def _find_candidate_lines(
    documents_df: DataFrame, distinct_lines_df: DataFrame
) -> DataFrame:
    """Return the distinct lines that share a segment key.

    Each row has the line's text, its position (``place``) and an id in corpus order (``turn``).
    """
    segments_df = distinct_lines_df.select("place", F.explode("parts").alias("part"))
    shared_segments_df = (
        segments_df.groupBy("part").count().filter("count > 1").select("part")
    )
    ordered_df = checkpointed(
        lookup_join(
            segments_df, shared_segments_df.hint("shuffle_hash"), "part", "semi"
        )
        .select("place")
        .distinct()
        .orderBy("place")
        .select("place.*", F.monotonically_increasing_id().alias("turn"))
    )
    doc_candidates_df = checkpointed(
        ordered_df.groupBy("key").agg(
            F.collect_list(F.struct("line_no", "turn")).alias("wanted")
        )
    )
    candidate_lines = let(
        _split_lines("row.text"),
        lambda lines: F.transform(
            "wanted", lambda x: x.withField("line", lines[x["line_no"]])
        ),
    )
    return materialize_to_parquet(
        join_document_results(
            documents_df.select("doc_id", "text"),
            doc_candidates_df,
            "inner",
            32 * F.size("wanted"),
        )
        .select("key", F.inline(candidate_lines))
        .select(
            "turn",
            F.col("line").cast("binary"),
            F.struct("key", "line_no").alias("place"),
        )
        .distinct()
    )


def _find_near_duplicate_lines(
    candidates_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``place`` of each candidate within the edit distance threshold of an earlier one.

    Lines with the same variant and deletion positions match the same other lines. Only the earliest
    is kept on the lookup side of the join, so the number of candidate pairs from templated lines
    grows linearly rather than quadratically.
    """
    gap_cols = [f"gap_{i}" for i in range(likeness.max_edits)]
    schema = ", ".join(f"{name} bigint" for name in ("turn", "variant", *gap_cols))
    lines_df = candidates_df.select("turn", "line")
    variants_df = lines_df.mapInArrow(
        partial(_generate_variant_batches, likeness=likeness), schema
    )
    earliest_df = (
        variants_df.groupBy("variant", *gap_cols)
        .agg(F.min("turn").alias("earlier"))
        .select("variant", "earlier", F.array(*gap_cols).alias("earlier_gaps"))
    )
    edit_count = F.size(
        F.array_remove(F.array_union(F.array(*gap_cols), "earlier_gaps"), -1)
    )
    # Force a sort-merge join, or Spark would broadcast the variants based on the much smaller
    # size of their input lines.
    pairs_df = (
        lookup_join(variants_df, earliest_df.hint("merge"), "variant", "inner")
        .filter((F.col("earlier") < F.col("turn")) & (edit_count <= likeness.max_edits))
        .select("turn", "earlier")
        .distinct()
    )
    pairs_with_text_df = lookup_join(
        pairs_df, lines_df.toDF("earlier", "earlier_line"), "earlier", "inner"
    )
    is_near_duplicate = make_text_udf(
        candidates_df.sparkSession,
        partial(_are_near_duplicates, likeness=likeness),
        "boolean",
    )
    verified_df = lookup_join(
        pairs_with_text_df, candidates_df, "turn", "inner"
    ).filter(is_near_duplicate("line", "earlier_line"))
    return verified_df.select("place")


def _find_duplicate_lines(
    documents_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return exact and near-duplicate line numbers (``redundant``) per document ``key``."""
    ship_package(documents_df.sparkSession)
    lines_df = (
        documents_df.select(document_key(), "text")
        .select("key", F.posexplode(_split_lines("text")).alias("line_no", "line"))
        .select(F.struct("key", "line_no").alias("place"), F.col("line").cast("binary"))
    )
    position_type = lines_df.schema["place"].dataType.simpleString()
    schema = f"place {position_type}, digest binary, parts array<bigint>"
    hashed_df = materialize_to_parquet(
        lines_df.mapInArrow(partial(_hash_lines, likeness=likeness), schema)
    )
    distinct_lines_df = materialize_to_parquet(
        hashed_df.groupBy("digest").agg(
            F.min("place").alias("place"),
            F.first("parts").alias("parts"),
            F.count("*").alias("copies"),
        )
    )
    duplicate_digests_df = distinct_lines_df.filter("copies > 1").selectExpr(
        "digest", "place AS earliest"
    )
    duplicates_df = lookup_join(
        hashed_df, duplicate_digests_df.hint("shuffle_hash"), "digest", "inner"
    )
    duplicates_df = duplicates_df.filter("place <> earliest").select("place")
    if likeness.max_edits:
        duplicates_df = duplicates_df.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(documents_df, distinct_lines_df), likeness
            )
        )
    duplicate_line_nos = F.sort_array(F.collect_set("line_no")).alias("redundant")
    return checkpointed(
        duplicates_df.select("place.*").groupBy("key").agg(duplicate_line_nos)
    )


def dedup_lines(
    documents_df: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    report_as: str | None = None,
) -> DataFrame:
    """Remove every line of ``text`` that is an exact or near-duplicate of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed
    even if its earlier match is also removed. Leading and trailing whitespace is ignored, as is
    whitespace between words when comparing by word. Blank lines are kept. ``report_as`` names an
    optional output column for the zero-based numbers of the removed lines.

    All rows and other columns are preserved, even if every line is removed. Null text stays null,
    and lines are never truncated for comparison. Null ids sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text are treated as one document and get
    the same result. Empty input produces empty output.
    """
    duplicates_df = _find_duplicate_lines(documents_df, likeness)
    joined_df = join_document_results(
        documents_df, duplicates_df, extra_bytes=4 * F.size("redundant")
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "redundant")
        return F.array_join(F.transform(line_nos, lambda line_no: lines[line_no]), "\n")

    deduplicated_text = let(_split_lines("row.text"), join_remaining_lines)
    text = F.when(F.isnull("redundant"), F.col("row.text")).otherwise(deduplicated_text)
    columns = {name: F.col("row").getField(name) for name in documents_df.columns} | {
        "text": text
    }
    if report_as:
        columns[report_as] = F.coalesce("redundant", F.array())
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))
