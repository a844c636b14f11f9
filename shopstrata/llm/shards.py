"""Deterministic range sharding, with boundaries that depend only on the document ids.

Spark's built-in range partitioning samples its boundaries, so they differ from run to run.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.ranking import number_rows
from shopstrata.runtime import shuffle_partitions

# At this limit, shard size grows instead of shard count, which keeps the boundary list bounded.
MAX_SHARDS = 1 << 17


def sort_id() -> Column:
    """Return ``doc_id`` as a sort key, mapping null to the maximum long value."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def _distribute_skewed_rows(skewed_rows: DataFrame) -> DataFrame:
    """Salt rows across their id's shards by text hash, splitting duplicates into ``copies`` counts."""
    salts = F.sequence(F.lit(0), F.least("count", "width") - 1)
    return (
        skewed_rows.groupBy("shard", "width", "doc_id", "text")
        .count()
        .withColumn("turn", F.explode(salts))
        .selectExpr(
            "int(shard - pmod(hash(text) + turn, width)) AS shard",
            "doc_id",
            "text",
            "int((count - turn - 1) div width + 1) AS copies",
        )
    )


def _sort_within_shards(df: DataFrame) -> DataFrame:
    partitioned = df.repartitionById(shuffle_partitions(df.sparkSession), "shard")
    return partitioned.sortWithinPartitions("shard", F.asc_nulls_last("doc_id"), "text")


@dataclass(frozen=True)
class ShardBoundaries:
    """The lower bound (smallest ``sort_id``) of each shard. There is always at least one shard.

    An id is skewed if it has enough rows to be the lower bound of several shards.
    """

    first_ids: list[int]

    @classmethod
    def of(cls, documents: DataFrame, shard_size: int) -> ShardBoundaries:
        """Compute boundaries for shards of ``shard_size`` rows by sorting only the ids."""
        # The second column lets the sort split a skewed id across several range partitions.
        ids = documents.select(
            sort_id().alias("id"), F.spark_partition_id().alias("origin")
        )
        numbered = number_rows(ids, ids.columns, "number")
        shard_size = max(shard_size, math.ceil(numbered.count() / MAX_SHARDS))
        bounds = (
            numbered.filter((F.col("number") - 1) % shard_size == 0)
            .select("id")
            .collect()
        )
        return cls(sorted(bound for (bound,) in bounds) or [0])

    def first_id(self, shard: Column) -> Column:
        # Spark constant-folds this into one array. A list of literals would be sent one at a time.
        ids_csv = F.lit(",".join(map(str, self.first_ids)))
        return F.get(F.split(ids_csv, ",").cast("array<bigint>"), shard)

    def _count(self, precedes: Callable[[Column, Column], Column]) -> Column:
        """Count the lower bounds that precede the row's id, using binary search."""

        def advance(count: Column, stride: Column) -> Column:
            can_advance = precedes(self.first_id(count + stride - 1), sort_id())
            return F.when(can_advance, count + stride).otherwise(count)

        strides = [
            1 << power for power in reversed(range(len(self.first_ids).bit_length()))
        ]
        return F.aggregate(F.lit(strides), F.lit(0), advance)

    def number(self) -> Column:
        """Return the row's zero-based ``shard``; a skewed id maps to the last shard it starts."""
        return F.greatest(self._count(operator.le) - 1, F.lit(0)).alias("shard")

    def width(self) -> Column:
        """Return how many consecutive shards the row's id spans, ending at ``number``."""
        num_shards = self._count(operator.le) - self._count(operator.lt)
        return F.greatest(num_shards, F.lit(1)).alias("width")

    def deal(self, documents: DataFrame) -> DataFrame:
        """Return ``shard``, ``doc_id`` and ``text``, with each shard sorted within one partition.

        Shard assignment is independent of how ``documents`` is partitioned.
        """
        rows = documents.select(self.number(), "doc_id", "text")
        if len(set(self.first_ids)) == len(self.first_ids):
            return _sort_within_shards(rows)
        rows = rows.select("*", self.width())
        unskewed = rows.filter("width = 1").drop("width").withColumn("copies", F.lit(1))
        sharded = _sort_within_shards(
            unskewed.union(_distribute_skewed_rows(rows.filter("width > 1")))
        )
        copy_number = F.explode(F.sequence(F.lit(1), "copies"))
        return sharded.select("*", copy_number).select("shard", "doc_id", "text")
