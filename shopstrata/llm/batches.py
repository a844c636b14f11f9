"""Helpers for running NumPy and Arrow code on DataFrame columns in size-bounded slices."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shopstrata.runtime import ship_package

SLICE_BYTES = 2 << 20
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…、。！？"


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func``, which takes a text array and optionally more arrays, as an Arrow UDF.

    Each call receives about ``SLICE_BYTES`` of complete, non-null texts, so its memory usage
    doesn't depend on Spark's batch size.
    """
    ship_package(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slice_ids = np.cumsum(pc.binary_length(columns[0]).to_numpy()) // SLICE_BYTES
        boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(slice_ids)]
        slices = (
            [column[start:end] for column in columns]
            for start, end in pairwise(boundaries)
        )
        return pa.concat_arrays([func(*arrays) for arrays in slices])

    return F.arrow_udf(apply_in_slices, return_type)


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate like ``np.unique``, but several times faster on large integer arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def distinct_per_text(
    row_indices: np.ndarray, values: np.ndarray, text_count: int
) -> pa.ListArray:
    """Group 31-bit ``values`` by ``row_indices`` and return the distinct values for each text."""
    packed_pairs = sorted_distinct(row_indices.astype(np.int64) << 32 | values)
    list_offsets = np.searchsorted(packed_pairs, np.arange(text_count + 1) << 32)
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), packed_pairs.astype(np.int32)
    )


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words from a batch of texts, so each distinct word is processed once."""

    spellings: pa.Array  # vocabulary of distinct whitespace-delimited words
    codes: np.ndarray  # index into ``spellings`` for each word, in text order
    rows: np.ndarray  # index of the source text for each word

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        tokens = pc.utf8_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        row_indices = pc.list_parent_indices(tokens).filter(is_word)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
        )

    def bare(self) -> pa.Array:
        """Return the vocabulary with leading and trailing punctuation stripped."""
        return pc.utf8_trim(self.spellings, PUNCTUATION)

    def spread(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return np.asarray(vocab_values)[self.codes]
