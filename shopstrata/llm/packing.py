"""Pack documents, in order, into training sequences using dynamic programming.

Documents are range-partitioned by id into shards, which are packed independently. Split points are
chosen among document and sentence boundaries to minimise padding plus the penalties for splitting
a text. A sequence's padding is linear in its start position, so the best start is a sliding-window
minimum, which a monotonic queue provides in amortised constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.batches import sorted_distinct
from shopstrata.llm.corpus import text_or_empty
from shopstrata.llm.shards import ShardBoundaries
from shopstrata.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, shared_encoder
from shopstrata.runtime import ship_package

# Shards are packed in batches of about this many bytes to bound task memory.
RUN_BYTES = 8 << 20

_ROW_BYTES = 100
# A sequence id holds the shard number in its high bits and a per-shard counter in these low bits.
_SEQUENCE_BITS = 32
_SENTENCE_ENDS = (".", "!", "?", '."', '!"', '?"')
# Token flags. A sentence ends where terminal punctuation (_CLOSES) is followed by a token with
# leading whitespace (_OPENS), or after a line break or ideographic full stop (_BREAKS).
_CLOSES, _OPENS, _BREAKS = 1, 2, 4
_PIECE_SCHEMA = """
    doc_id bigint, copy_no bigint, start bigint, length bigint, token_ids binary,
    doc_tokens bigint, sequence_id bigint, offset bigint
"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence lengths and packing penalties. Penalties are measured in padding tokens."""

    length: int = 1024
    unpadded_lengths: tuple[
        int, ...
    ] = ()  # shorter lengths that training accepts without padding
    short_penalty: int = 128  # for a sequence with one of the unpadded lengths
    sentence_penalty: int = 8  # for splitting a document at a sentence boundary
    truncation_penalty: int = 48  # for splitting mid-sentence

    def __post_init__(self):
        if self.length < 1 or not all(
            0 < length < self.length for length in self.unpadded_lengths
        ):
            raise ValueError(
                "Lengths must be positive, and unpadded ones below the full length."
            )


class _Document(NamedTuple):
    copy_no: int
    doc_id: int | None
    text: bytes


def find_split_candidates(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may end, and the penalty for each.

    Sentences longer than 1/8 of the sequence length also get internal split points, spaced at 1/64
    of the sequence length, so that any text can be packed.
    """
    boundaries = sorted_distinct(np.concatenate([doc_offsets, sentence_ends]))
    stride = max(config.length // 64, 1)
    long_sentences = np.flatnonzero(np.diff(boundaries) > config.length // 8)
    inner_splits = [
        np.arange(boundaries[i] + stride, boundaries[i + 1], stride)
        for i in long_sentences
    ]
    positions = np.sort(np.concatenate([boundaries, *inner_splits]))
    penalties = np.full(len(positions), config.truncation_penalty)
    penalties[np.searchsorted(positions, sentence_ends)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions, penalties


def _find_unpadded_starts(
    positions: np.ndarray, config: PackingConfig
) -> tuple[list[int], Iterator[int]]:
    """Find the candidate starts that lie exactly an unpadded length before each position.

    Return the number of starts per position and a flat iterator over their indices, in order.
    """
    lengths = np.array(config.unpadded_lengths, np.int64)
    index_by_position = np.full(config.length + positions[-1] + 1, -1, np.int32)
    index_by_position[config.length + positions] = np.arange(len(positions))
    starts = index_by_position[(config.length + positions)[:, None] - lengths]
    return np.count_nonzero(starts >= 0, axis=1).tolist(), iter(
        starts[starts >= 0].tolist()
    )


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, config: PackingConfig
) -> np.ndarray:
    """Return the minimum-cost subset of ``positions`` spaced at most ``config.length`` apart.

    The first and last positions are always included.
    """
    unpadded_counts, unpadded_starts = _find_unpadded_starts(positions, config)
    position_list = positions.tolist()
    max_length = config.length
    short_penalty = config.short_penalty
    costs, backpointers = [0], [0]
    # Monotonic queue of feasible starts, as (cost + max_end, max_end, index). All three fields
    # increase along the queue, so the front is the best start.
    queue = deque([(max_length, max_length, 0)])
    for end, position, penalty, num_unpadded in islice(
        zip(count(), position_list, penalties.tolist(), unpadded_counts), 1, None
    ):
        while queue[0][1] < position:
            queue.popleft()
        cost, _, best_start = queue[0]
        cost -= position
        if num_unpadded:
            for start in islice(unpadded_starts, num_unpadded):
                if costs[start] + short_penalty < cost:
                    cost = costs[start] + short_penalty
                    best_start = start
        cost += penalty
        costs.append(cost)
        backpointers.append(best_start)
        max_end = position + max_length
        priority = cost + max_end
        while queue and queue[-1][0] >= priority:
            queue.pop()
        queue.append((priority, max_end, end))

    path = [len(position_list) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    return positions[path[::-1]]


@lru_cache(maxsize=1)
def _compute_token_flags(encoder: Encoder) -> np.ndarray:
    """Return a bitmask of ``_CLOSES``, ``_OPENS`` and ``_BREAKS`` for each token id."""
    flags = [
        _CLOSES * token.endswith(_SENTENCE_ENDS)
        + _OPENS * token[:1].isspace()
        + _BREAKS * token.endswith(("\n", "。"))
        for token in encoder.spellings
    ]
    return np.array(flags, np.uint8)


def _find_sentence_ends(ids: np.ndarray, encoder: Encoder) -> np.ndarray:
    flags = _compute_token_flags(encoder)[ids]
    pair_flags = (flags[:-1] & (_CLOSES | _BREAKS)) | (flags[1:] & _OPENS)
    return np.flatnonzero(pair_flags >= (_CLOSES | _OPENS)) + 1


def _pack_batch(
    documents: list[_Document],
    encoder: Encoder,
    eos_id: int,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    copy_numbers, doc_ids, texts = zip(*documents)
    ids, text_offsets = encoder.encode(texts)
    sentence_ends = _find_sentence_ends(ids, encoder)

    ids = np.insert(ids, text_offsets[1:], eos_id)
    doc_offsets = text_offsets + np.arange(len(text_offsets))
    sentence_ends += np.searchsorted(text_offsets[1:], sentence_ends, side="right")

    splits = find_optimal_splits(
        *find_split_candidates(doc_offsets, sentence_ends, config), config
    )
    chunk_offsets = sorted_distinct(np.concatenate([doc_offsets, splits]))
    starts = chunk_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(splits, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer(chunk_offsets * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "copy_no": np.array(copy_numbers)[doc_indices],
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(chunk_offsets),
            "token_ids": token_ids.cast(pa.binary()),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
        }
    )


def _iter_document_batches(shard_rows: Iterable[tuple]) -> Iterator[list[_Document]]:
    """Yield size-bounded batches of a shard, each sorted so duplicates follow all first copies."""
    batch, batch_bytes = [], 0
    for doc_id, copies in groupby(shard_rows, itemgetter(1)):
        for copy_no, (_, _, text) in enumerate(copies):
            if batch_bytes >= RUN_BYTES:
                yield sorted(batch, key=itemgetter(0))
                batch, batch_bytes = [], 0
            batch.append(
                _Document(copy_no, doc_id, text.decode(errors="replace").encode())
            )
            batch_bytes += len(text) + _ROW_BYTES
    yield sorted(batch, key=itemgetter(0))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    shard_documents: int = 2048,
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk within a sequence.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` tokens in
    total. A chunk holds ``length`` of them, beginning at ``start``, as little-endian 32-bit
    ``token_ids``, and is placed at ``offset`` in its sequence. ``sequence_id`` increases in packing
    order but is not contiguous. The result is independent of the input partitioning, and each text
    is shuffled once.

    A null or empty text is encoded as just ``eos_id``, and a long text spans as many sequences as
    needed. Every row is packed: rows with the same id are distinguished by ``copy_no``, ordered by
    text, and null ids come last. An id with enough rows to fill several shards is distributed
    across them, which adds a shuffle of its texts and leaves ``copy_no`` unique but not contiguous.
    Ties between equal-cost splits go to the later one. Other columns are ignored, and empty input
    produces an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            encoder = shared_encoder(broadcast_tokenizer.value)
            next_sequence_id = shard << _SEQUENCE_BITS
            for doc_batch in _iter_document_batches(shard_rows):
                chunks = _pack_batch(
                    doc_batch, encoder, eos_id, config, next_sequence_id
                )
                next_sequence_id = chunks["sequence_id"][-1].as_py() + 1
                yield chunks

    shards = ShardBoundaries.of(documents, shard_documents)
    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    chunks = shards.deal(texts).mapInArrow(pack_shards, _PIECE_SCHEMA)
    # Each shard numbers an id's rows from 0, so interleave copy_no across shards to keep it unique.
    shard_offset = shards.number() - F.shiftright("sequence_id", _SEQUENCE_BITS)
    return chunks.withColumn(
        "copy_no", F.col("copy_no") * shards.width() + shard_offset
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate chunks into ``sequence_id``, unpadded ``length`` and padded ``token_ids``."""
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
    )
    is_unpadded = F.col("length").isin(list(config.unpadded_lengths))
    target_bytes = (
        F.when(is_unpadded, F.col("length")).otherwise(config.length)
        * TOKEN_ID_DTYPE.itemsize
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.withColumn(
        "token_ids", F.rpad("token_ids", target_bytes.cast("int"), padding)
    )
