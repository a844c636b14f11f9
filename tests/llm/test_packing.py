"""Tests that sequence packing preserves every document's tokens and chooses minimum-cost splits."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstrata.llm import packing, queries
from shopstrata.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    find_split_candidates,
    pack_documents,
)
from shopstrata.llm.shards import ShardBoundaries
from shopstrata.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, get_tokenizer_path
from tests.comparison import sorted_rows
from tests.llm.odd_rows import EDGE_CASE_ROWS

TEXT_FRAGMENTS = [*" \n\r\t.,'sa1é\xa0\u2003\x1c\x85“😀", "  ", "re", "<|endoftext|>"]


@cache
def plain_and_fast(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def token_ids(text: str | None) -> list[int]:
    tokenizer, _ = plain_and_fast(queries.TOKENIZER)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def collect_packed_pieces(documents, config: PackingConfig, **options) -> list:
    pieces = pack_documents(
        documents, get_tokenizer_path(queries.TOKENIZER), 0, config, **options
    )
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = []
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        lengths.append(0)
        for piece in sequence_pieces:
            assert piece.offset == lengths[-1] and piece.length > 0
            lengths[-1] += piece.length
    return lengths


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
@example(texts=["\n\n", "a"])
def test_fragment_encoding_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = plain_and_fast(name)
    ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.lists(st.tuples(st.integers(1, 70), st.booleans()), min_size=1, max_size=12),
    st.sampled_from(
        [PackingConfig(32), PackingConfig(64, (4, 16, 32), 3, 2, 9), PackingConfig(1)]
    ),
)
@settings(deadline=None)
def test_split_cost_matches_brute_force_minimum(sentences, config):
    sentence_ends = np.cumsum([length for length, _ in sentences])
    doc_boundaries = np.unique(
        [0, *sentence_ends[[is_last for _, is_last in sentences]], sentence_ends[-1]]
    )
    positions, penalties = find_split_candidates(doc_boundaries, sentence_ends, config)
    penalty_by_position = dict(zip(positions.tolist(), penalties.tolist()))

    def compute_cost(start: int, end: int) -> float:
        if end - start > config.length:
            return np.inf
        unpadded_cost = (
            config.short_penalty if end - start in config.unpadded_lengths else np.inf
        )
        return penalty_by_position[end] + min(
            config.length - (end - start), unpadded_cost
        )

    min_costs = {0: 0}
    for end in positions[1:].tolist():
        min_costs[end] = min(
            prefix_cost + compute_cost(start, end)
            for start, prefix_cost in min_costs.items()
        )
    splits = find_optimal_splits(positions, penalties, config).tolist()
    assert (splits[0], splits[-1]) == (0, sentence_ends[-1])
    assert (
        sum(compute_cost(*window) for window in pairwise(splits))
        == min_costs[sentence_ends[-1]]
    )


def test_splits_documents_at_sentence_boundaries(documents):
    tokenizer, _ = plain_and_fast(queries.TOKENIZER)
    pieces = collect_packed_pieces(
        documents(["The cat sat on example.org all day. " * 40] * 3), PackingConfig(128)
    )
    texts = [
        tokenizer.decode(np.frombuffer(piece.token_ids, TOKEN_ID_DTYPE))
        for piece in pieces
    ]
    non_final_texts = [
        text for text, p in zip(texts, pieces) if p.start + p.length < p.doc_tokens
    ]
    assert len(non_final_texts) > 6 and all(
        text.endswith("all day.") for text in non_final_texts
    )


def test_packs_all_edge_case_rows_regardless_of_partitioning(
    odd_documents, no_documents
):
    pieces = collect_packed_pieces(odd_documents, PackingConfig(256), shard_documents=4)
    assert pieces == collect_packed_pieces(
        odd_documents.repartition(7), PackingConfig(256), shard_documents=4
    )
    assert max(get_sequence_lengths(pieces)) <= 256
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id, piece.copy_no])
        restored[piece.doc_id, piece.copy_no] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    actual = [(doc_id, ids) for (doc_id, _), ids in restored.items()]
    expected = [(doc_id, token_ids(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    first_copy_ids = [doc_id for doc_id, copy_no in restored if copy_no == 0]
    assert first_copy_ids == [-7, 1, 2, 3, 4, 5, 6, 2**62 + 1, None]
    assert collect_packed_pieces(no_documents, PackingConfig()) == []


@pytest.mark.parametrize("crowded_id", [0, 17, None])
def test_distributes_skewed_doc_id_across_shards(table, crowded_id):
    rows = [(doc_id, f"Text {doc_id}.") for doc_id in range(40)]
    rows += [(crowded_id, "A copy.")] * 101 + [
        (crowded_id, f"Other {n}.") for n in range(50)
    ]
    documents = table("doc_id bigint, text string", rows)
    pieces = collect_packed_pieces(documents, PackingConfig(256), shard_documents=10)
    assert pieces == collect_packed_pieces(
        documents.repartition(7), PackingConfig(256), shard_documents=10
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) <= 25
    assert max(get_sequence_lengths(pieces)) <= 256
    assert len({(piece.doc_id, piece.copy_no) for piece in pieces}) == len(rows)
    actual = Counter(
        (p.doc_id, *np.frombuffer(p.token_ids, TOKEN_ID_DTYPE).tolist()) for p in pieces
    )
    assert actual == Counter((doc_id, *token_ids(text)) for doc_id, text in rows)
    shard_assignments = sorted(
        (p.sequence_id >> 32, np.inf if p.doc_id is None else p.doc_id) for p in pieces
    )
    assert all(
        prev_id <= next_id for (_, prev_id), (_, next_id) in pairwise(shard_assignments)
    )


def test_batches_respect_size_limit_and_interleave_duplicates(monkeypatch):
    monkeypatch.setattr(packing, "RUN_BYTES", 3000)
    rows = [(0, doc_id, b"x" * 1000) for doc_id in (1, 1, 2, 2, 3)]
    batches = [
        [(doc.doc_id, doc.copy_no) for doc in batch]
        for batch in packing._iter_document_batches(rows)
    ]
    assert batches == [[(1, 0), (2, 0), (1, 1)], [(3, 0), (2, 1)]]


def test_shards_are_range_partitioned_by_doc_id(table):
    ids = [i**3 for i in range(-20, 21)]
    df = table("doc_id bigint", zip([*ids, None]))
    actual = sorted_rows(df.select("doc_id", ShardBoundaries.of(df, 4).number()))
    assert actual == [
        *((doc_id, index // 4) for index, doc_id in enumerate(ids)),
        (None, 10),
    ]


def test_sequences_are_padded_unless_their_length_is_exempt(documents):
    config = PackingConfig(8, unpadded_lengths=(4,), short_penalty=0)
    texts = ["a b c d e f", "g h i"]
    pieces = pack_documents(
        documents(texts), get_tokenizer_path(queries.TOKENIZER), 0, config
    )
    sequences = sorted_rows(assemble_sequences(pieces, 99, config))
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for _, _, ids in sequences] == [
        [*token_ids(texts[0]), 99],
        token_ids(texts[1]),
    ]


def test_query_covers_all_tokens_with_low_padding_overhead(
    spark, sample_tables, sample_texts
):
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    lengths = get_sequence_lengths(pieces)
    padding = sum(1024 - length for length in lengths if length.bit_count() > 1)
    assert max(lengths) <= 1024 and padding < 0.025 * sum(lengths)

    pieces_by_doc = [
        (doc_id, list(doc_pieces))
        for doc_id, doc_pieces in groupby(pieces, lambda p: p.doc_id)
    ]
    assert [doc_id for doc_id, _ in pieces_by_doc] == sorted(sample_texts)
    for doc_id, doc_pieces in pieces_by_doc:
        ids = np.array(token_ids(sample_texts[doc_id]), TOKEN_ID_DTYPE)
        parts = np.split(ids, [piece.start for piece in doc_pieces[1:]])
        assert [
            (piece.length, piece.ids_crc32, piece.doc_tokens) for piece in doc_pieces
        ] == [(len(part), zlib.crc32(part), len(ids)) for part in parts]
