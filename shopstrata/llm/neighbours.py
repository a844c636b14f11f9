"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Vectors and queries are ordered along each curve with a range-partitioned sort. A query's candidates
are the vectors within a window of positions around it on any curve. Candidates are scored exactly,
one curve block at a time, and the top results of all blocks are merged.

The window size is calibrated by brute-force search on a sample of the queries: it is the smallest
window that reaches the target recall on that sample. It stays small for well-structured vectors
and grows, up to the whole curve, for unstructured ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.hilbert import CurveProjections
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ranking import number_rows, top_k
from shopstrata.runtime import checkpointed, ship_package, create_small_dataframe

MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 32, 8192

_QUERIES_PER_MATMUL = 256
_SCORED_SCHEMA = "probe bigint, point bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class CurveIndexConfig:
    """Settings for building the Hilbert curve index and calibrating the search window."""

    curves: int = 4
    axes: int = 15  # number of projected dimensions per curve
    recall: float = (
        0.95  # target recall on the sampled queries, used to size the window
    )
    sample_vectors: int = (
        2048  # maximum vectors used to fit the projections; all are indexed
    )
    sample_queries: int = 256  # maximum queries searched by brute force
    seed: int = 0


class SearchResult(NamedTuple):
    neighbours: DataFrame
    window: int  # number of positions on each side of a query
    sample_recall: float


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _find_top_k_in_block(
    probes: pa.Table, block: pa.Table, dim: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` vectors in the block for each probe, breaking ties by smaller id.

    A matrix product selects the candidates. Its floating-point rounding depends on the layout of
    the block, so candidates are rescored with a left-to-right sum for deterministic results.
    """
    vectors = _to_padded_matrix(block["vector"], dim)
    ids = block["id"].to_numpy()
    k = min(k, len(ids))
    magnitudes = np.abs(vectors).max(axis=0)
    for batch in probes.to_batches(_QUERIES_PER_MATMUL):
        queries = _to_padded_matrix(batch["vector"], dim)
        products = queries @ vectors.T
        cutoffs = np.partition(products, -k)[:, -k] - 1e-12 * (
            np.abs(queries) @ magnitudes
        )
        top_indices, scores = [], []
        for query, is_below_cutoff in zip(queries, products < cutoffs[:, None]):
            candidates = np.flatnonzero(~is_below_cutoff)
            exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            order = np.lexsort((ids[candidates], -exact_scores))[:k]
            top_indices.append(candidates[order])
            scores.append(exact_scores[order])
        top_indices = np.concatenate(top_indices)
        yield pa.record_batch(
            {
                "probe": np.repeat(batch["point"].to_numpy(), k),
                "point": block["point"].to_numpy()[top_indices],
                "vec_id": ids[top_indices],
                "score": np.concatenate(scores),
            }
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).selectExpr("bigint(vec_id) AS id", "embedding AS vector")


def _neighbour_sort_order() -> list[Column]:
    return [F.desc("score"), F.col("vec_id")]


def _with_curve_positions(
    points: DataFrame, curves: CurveProjections, dim: int
) -> DataFrame:
    """Add ``places``: one 0-based position per curve, numbered across the concatenated curves."""

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(
                _to_padded_matrix(batch["vector"], dim), np.asarray(batch["is_query"])
            )
            columns = {name: batch[name] for name in ("id", "is_query", "point")}
            for curve, curve_keys in enumerate(keys.T):
                yield pa.record_batch(
                    {"curve": [curve] * len(batch), "key": curve_keys, **columns}
                )

    keyed_points = points.mapInArrow(
        compute_curve_keys,
        "curve bigint, key bigint, id bigint, is_query boolean, point bigint",
    )
    positions = (
        number_rows(checkpointed(keyed_points), keyed_points.columns, "number")
        .groupBy("point")
        .agg(F.sort_array(F.collect_list(F.col("number") - 1)).alias("places"))
    )
    return checkpointed(points.join(positions, "point"))


def _sample_neighbour_gaps(
    points: DataFrame, dim: int, k: int, sample_size: int
) -> np.ndarray:
    """Return sorted position gaps between sampled queries and their true neighbours.

    Each gap is the minimum over all curves.
    """
    probes = checkpointed(
        points.filter("is_query").orderBy(F.xxhash64("vector")).limit(sample_size)
    )
    broadcast_probes = points.sparkSession.sparkContext.broadcast(
        probes.select("point", "vector").toArrow()
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_in_block(
                broadcast_probes.value, pa.table(batch), dim, k + 1
            )

    candidates = points.filter("NOT is_query")
    scored = candidates.select("point", "id", "vector").mapInArrow(
        search_brute_force, _SCORED_SCHEMA
    )
    queries = probes.selectExpr(
        "point AS probe", "id AS query_id", "places AS query_places"
    )
    top_matches = top_k(scored, ["probe"], _neighbour_sort_order(), k + 1)
    non_self_matches = top_matches.join(F.broadcast(queries), "probe").filter(
        "vec_id <> query_id"
    )
    ground_truth = top_k(non_self_matches, ["probe"], _neighbour_sort_order(), k)
    min_gap = F.array_min(
        F.zip_with("places", "query_places", lambda a, b: F.abs(a - b))
    )
    gaps = candidates.join(F.broadcast(ground_truth), "point").select(
        min_gap.alias("gap")
    )
    return np.sort(gaps.toArrow()["gap"].to_numpy())


def _search_windows(
    points: DataFrame, num_points: int, window: int, dim: int, k: int
) -> DataFrame:
    """Return each probe's top ``k`` vectors from every block that overlaps one of its windows."""
    block_rows = min(max(window // 2, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    search_radius = F.when(F.col("is_query"), window).otherwise(0)

    def get_overlapping_blocks(position: Column) -> Column:
        curve_start = position - position % num_points
        first = F.greatest(position % num_points - search_radius, F.lit(0))
        last = F.least(position % num_points + search_radius, F.lit(num_points - 1))
        return F.sequence(
            *(curve_start + F.floor(bound / block_rows) for bound in (first, last))
        )

    def split_batches_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            is_query = np.asarray(batch["is_query"])
            boundaries = np.flatnonzero(np.diff(blocks) | np.diff(is_query)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield (blocks[start], is_query[start]), batch[start:end]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer one block of vectors at a time and score its probes as they stream in."""
        buffered_block, vectors = None, None
        for (block, is_query), chunks in groupby(
            split_batches_by_key(batches), itemgetter(0)
        ):
            if not is_query:
                buffered_block = block
                vectors = pa.Table.from_batches(chunk for _, chunk in chunks)
            elif block == buffered_block:
                for _, probes in chunks:
                    yield from _find_top_k_in_block(pa.table(probes), vectors, dim, k)

    blocks = F.explode(F.flatten(F.transform("places", get_overlapping_blocks))).alias(
        "block"
    )
    return (
        points.select(blocks, "is_query", "point", "id", "vector")
        .repartition("block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(search_partition, _SCORED_SCHEMA)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CurveIndexConfig = CurveIndexConfig(),
) -> SearchResult:
    """Search ``vectors`` for the ``k`` largest inner products with each of ``queries``.

    Both inputs have the columns ``vec_id`` and ``embedding``. Neighbours are returned as
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which is exact in double precision.
    Ties are broken by smaller id, and a query never matches its own id.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null, infinite or
    NaN component. Shorter vectors are zero-padded to the longest. Duplicate ids count once, with
    their best score. Identical query vectors are searched once. Among identical indexed vectors,
    only the ``k + 1`` smallest ids are candidates, since no others can rank in the top ``k``. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid_queries = checkpointed(_filter_valid_vectors(queries))
    candidates = top_k(
        _filter_valid_vectors(vectors).distinct(), ["vector"], ["id"], k + 1
    )
    probes = valid_queries.groupBy("vector").agg(F.min("id").alias("id"))
    points = checkpointed(
        candidates.select("id", "vector", F.lit(False).alias("is_query"))
        .union(probes.select("id", "vector", F.lit(True)))
        .withColumn("point", F.monotonically_increasing_id())
    )
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    num_points, num_probes, dim, max_norm = points.agg(
        F.count("*"),
        F.count_if("is_query"),
        F.max(F.size("vector")),
        F.max(F.when(~F.col("is_query"), norm)),
    ).first()
    if num_probes in (0, num_points):
        return SearchResult(create_small_dataframe(spark, [], _RESULT_SCHEMA), 0, 1.0)

    sample = points.filter("NOT is_query").orderBy(F.xxhash64("id", "vector"))
    sample = _to_padded_matrix(
        sample.limit(config.sample_vectors).toArrow()["vector"], dim
    )
    curves = CurveProjections.fit(
        sample, max_norm, config.curves, config.axes, config.seed
    )
    indexed_points = _with_curve_positions(points, curves, dim)
    gaps = _sample_neighbour_gaps(indexed_points, dim, k, config.sample_queries)
    window = (
        int(gaps[math.ceil(config.recall * len(gaps)) - 1]) if len(gaps) else num_points
    )

    scored = _search_windows(indexed_points, num_points, window, dim, k + 1)
    probe_matches = top_k(
        scored.drop("point").distinct(), ["probe"], _neighbour_sort_order(), k + 1
    )
    probe_lookup = points.filter("is_query").selectExpr("vector", "point AS probe")
    query_probes = lookup_join(
        valid_queries, probe_lookup, "vector", "inner"
    ).selectExpr("id AS query_id", "probe")
    query_matches = (
        lookup_join(query_probes, probe_matches, "probe", "inner")
        .filter("vec_id <> query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    neighbours = top_k(
        query_matches, ["query_id"], _neighbour_sort_order(), k
    ).selectExpr("query_id", "rank_no AS rank", "vec_id", "score")
    return SearchResult(
        neighbours, window, float(np.mean(gaps <= window)) if len(gaps) else 1.0
    )
