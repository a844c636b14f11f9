"""Shared helpers for document text, keys and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.operators.joins import broadcast_if_small, lookup_join
from shopstrata.runtime import checkpointed

# Estimated in-memory size of a key, a few numeric fields and a hash table slot.
KEYED_ROW_BYTES = 128


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Build a join and sort key for documents that handles duplicate or null ``doc_id`` values.

    Keys sort by id, nulls last, and then by text hash. The key itself is never null.
    """
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def join_document_results(
    documents_df: DataFrame,
    results_df: DataFrame,
    how: str = "left",
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join documents, nested in a ``row`` struct, to the materialised ``results_df`` on ``key``.

    The struct prevents column name collisions. Small results are broadcast to avoid shuffling the
    text; ``extra_bytes`` is the size of the arrays and strings in each result row.
    """
    keyed_df = documents_df.select(F.struct("*").alias("row"), document_key())
    results_df = broadcast_if_small(results_df, F.lit(KEYED_ROW_BYTES) + extra_bytes)
    return lookup_join(keyed_df, results_df, "key", how)


def get_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for the documents labelled 0 or 1.

    ``labels_df`` has ``doc_id`` and ``label`` columns. Conflicting labels resolve to 1. Results are
    deduplicated on text and label so that a large group of duplicates can't dominate. If there are
    more than ``max_examples`` labels, those with the smallest id hashes are sampled. This bounds
    the size of the broadcast, which avoids shuffling the corpus.
    """
    valid_labels_df = checkpointed(
        labels_df.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    if (label_count := valid_labels_df.count()) > max_examples:
        sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
        valid_labels_df = (
            valid_labels_df.filter(sample_key < 2 * max_examples / label_count)
            .orderBy(sample_key)
            .limit(max_examples)
        )
    labelled_df = documents_df.select("doc_id", text_or_empty()).join(
        F.broadcast(valid_labels_df), "doc_id"
    )
    return labelled_df.select(
        F.make_valid_utf8("text").alias("text"), "label"
    ).distinct()
