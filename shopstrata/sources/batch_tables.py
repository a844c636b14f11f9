"""Append-only tables of numbered batches, with idempotent writes that are safe to retry.

A batch is written as is, without reading existing rows, so its cost depends only on the batch
size. Rows from different batches are merged on read. The newest segments are periodically
compacted into one, but a segment is included only once the later ones together reach its size.
Both the number of segments and the number of rewrites per row are therefore logarithmic.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.operators.skew import Transform
from shopstrata.runtime import create_small_dataframe
from shopstrata.sources.files import HadoopFileSystem
from shopstrata.sources.table_folders import TableFolder


class _Segment(NamedTuple):
    """A data folder containing consecutive batches."""

    folder: str
    last_number: int
    size: int


class BatchTable:
    """A table in which each numbered batch is stored exactly once.

    ``merge`` combines rows across batches on read and during compaction. Merging a subset of the
    batches first must not change the result. ``fold_at`` is the minimum number of segments to
    compact.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform = lambda df: df,
        fold_at: int = 8,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._home = TableFolder(self._files, path)
        self._merge, self._fold_at = merge, fold_at
        self._empty = create_small_dataframe(spark, [], schema)
        self.columns = self._empty.columns

    def last_number(self) -> int | None:
        segments, _ = self._state()
        return segments[-1].last_number if segments else None

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch. Replaying the last committed batch ID is a no-op."""
        segments, retired_folders = self._state()
        if segments and batch_id <= segments[-1].last_number:
            if batch_id < segments[-1].last_number:
                raise ValueError(
                    f"Batch {batch_id} can't follow batch {segments[-1].last_number}."
                )
            return
        if len(to_compact := _select_segments_to_compact(segments)) >= self._fold_at:
            segments[-len(to_compact) :] = [
                self._write(self._read(to_compact), to_compact[-1].last_number)
            ]
            # Retain the old folders until the next compaction so in-flight reads can finish.
            retired_folders = [segment.folder for segment in to_compact]
            self._commit(segments, retired_folders)
        self._commit([*segments, self._write(df, batch_id)], retired_folders)

    def read(self, since: int = 0) -> DataFrame:
        """Return the merged rows, skipping segments that only contain batches before ``since``."""
        segments, _ = self._state()
        return self._read(
            [segment for segment in segments if segment.last_number >= since]
        )

    def _state(self) -> tuple[list[_Segment], list[str]]:
        state = self._home.state() or {"runs": [], "retired": []}
        return [_Segment(*segment) for segment in state["runs"]], state["retired"]

    def _commit(self, segments: list[_Segment], retired_folders: list[str]) -> None:
        folders = [*(segment.folder for segment in segments), *retired_folders]
        self._home.commit({"runs": segments, "retired": retired_folders}, folders)

    def _write(self, df: DataFrame, last_batch_id: int) -> _Segment:
        with self._home.new_folder() as folder:
            path = self._home.path_of(folder)
            df.to(self._empty.schema).write.parquet(path, mode="append")
        return _Segment(folder, last_batch_id, self._files.total_bytes(path))

    def _read(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return self._empty
        paths = [self._home.path_of(segment.folder) for segment in segments]
        return self._merge(self._spark.read.schema(self._empty.schema).parquet(*paths))


def _select_segments_to_compact(segments: list[_Segment]) -> list[_Segment]:
    """Return the first segment no larger than its successors combined, plus those successors."""
    for index, segment in enumerate(segments):
        if segment.size <= sum(successor.size for successor in segments[index + 1 :]):
            return segments[index:]
    return []


def latest_per_key(key: str, version_expr: str, least: Sequence[str] = ()) -> Transform:
    """Build a merge function that keeps the latest row per key, including its null values.

    The latest row has the greatest value of the SQL expression ``version_expr``. Columns listed
    in ``least`` take the minimum across all rows for the key instead.
    """

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = (
            (
                F.min(name) if name in least else F.max_by(name, F.expr(version_expr))
            ).alias(name)
            for name in df.columns
            if name != key
        )
        return df.groupBy(key).agg(*agg_exprs).select(*df.columns)

    return merge
