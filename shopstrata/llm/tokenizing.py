"""Batch tokenization with a fragment cache that avoids re-encoding repeated words.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across those
splits. Texts are therefore pre-split where that regex is guaranteed to split, each distinct
fragment is encoded once, and the token ids are reassembled. Other tokenizers receive whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shopstrata.llm.batches import offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# These limits keep each worker's fragment cache to about 150 MB.
_MAX_CACHED_FRAGMENTS = 1_000_000
_MAX_CACHED_FRAGMENT_BYTES = 32
_WORDS_PER_CALL = 200

_SPACES, _STOPS = b" \t\n\r", b".,"
# In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
_NON_WHITESPACE_BYTES = bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
_WORD_STARTS = {
    bytes([space, byte]) for space in _SPACES for byte in _NON_WHITESPACE_BYTES
}

# Lookup tables for ``bytes.translate``. ANDing the flags of two adjacent bytes sets bit 0 at a word
# start, and bit 1 where a full stop or comma follows a letter.
_FIRST_BYTE_FLAGS = bytes(
    (byte in _SPACES) + 2 * bytes([byte]).isalpha() for byte in range(256)
)
_SECOND_BYTE_FLAGS = bytes(
    (byte in _NON_WHITESPACE_BYTES) + 2 * (byte in _STOPS) for byte in range(256)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files."
        )
    return str(Path(folder, name))


def _supports_presplitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


class Encoder:
    """Caching encoder that matches ``tokenizers`` output with ``add_special_tokens=False``."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _supports_presplitting(json.loads(definition))
        added = self._tokenizer.get_added_tokens_decoder()
        # Whitespace before an added token isn't split, since the regex never sees that token.
        lead_bytes = {token.content.encode()[0] for token in added.values()}
        self._as_second = bytes(
            bits * (b not in lead_bytes) for b, bits in enumerate(_SECOND_BYTE_FLAGS)
        )
        self._word_starts = {
            start
            for start in _WORD_STARTS
            if self._may_cut and start[1] not in lead_bytes
        }
        self._known: dict[bytes, bytes] = {}
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        # A byte-level vocabulary represents each byte as one character.
        self._byte_counts = np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in ids]
        )
        self._byte_counts[list(added)] = [
            len(token.content.encode()) for token in added.values()
        ]
        self.spellings = self._tokenizer.decode_batch([[token_id] for token_id in ids])

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 ``texts`` and each text's token offset."""
        data = b"".join(texts)
        text_offsets = offsets([len(text) for text in texts])
        is_boundary = self._safe_cuts(data)
        # Don't treat a text's trailing whitespace as the start of the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        fragments = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        ).dictionary_encode()
        encoded = self._ids_of(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, id_offsets, ids = (
            pa.array(encoded, pa.large_binary()).take(fragments.indices).buffers()
        )
        id_offsets = np.frombuffer(id_offsets, np.int64, len(bounds))
        text_offsets = (
            id_offsets[np.searchsorted(bounds, text_offsets)] // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_ID_DTYPE, text_offsets[-1]), text_offsets

    def _safe_cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of safe split points.

        These are the last whitespace byte before a word, and a full stop or comma after a letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and data:
            flags = np.frombuffer(data.translate(_FIRST_BYTE_FLAGS), np.uint8)
            pair_flags = (
                flags[:-1]
                & np.frombuffer(data.translate(self._as_second), np.uint8)[1:]
            )
            np.equal(pair_flags, 1, out=is_boundary[:-2])
            is_boundary[1:-1] |= pair_flags == 2
        return is_boundary

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        # Evict the newest entries first, since frequent words tend to be cached early.
        if len(self._known) > _MAX_CACHED_FRAGMENTS:
            while len(self._known) > 0.75 * _MAX_CACHED_FRAGMENTS:
                self._known.popitem()
        encoded = list(map(self._known.get, fragments))
        words, non_words = [], []
        for i, ids in enumerate(encoded):
            if ids is None:
                (words if fragments[i][:2] in self._word_starts else non_words).append(
                    i
                )
        for indices, encode in (
            (words, self._encode_together),
            (non_words, self._encode_singly),
        ):
            for i, ids in zip(indices, encode([fragments[i] for i in indices])):
                encoded[i] = ids
                if len(fragments[i]) <= _MAX_CACHED_FRAGMENT_BYTES:
                    self._known[fragments[i]] = ids
        return encoded

    def _plain_ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _encode_singly(self, fragments: list[bytes]) -> Iterator[bytes]:
        return (self._plain_ids(fragment).tobytes() for fragment in fragments)

    def _encode_together(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in concatenated batches, then split the ids by each word's byte length.

        This is safe because a word's tokens don't depend on the text that precedes it.
        """
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._plain_ids(b"".join(batch))
            bounds = np.searchsorted(
                offsets(self._byte_counts[ids]), offsets(list(map(len, batch)))
            )
            packed, bounds = ids.tobytes(), (bounds * ids.itemsize).tolist()
            yield from (packed[start:end] for start, end in pairwise(bounds))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so that its cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
