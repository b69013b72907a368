"""Tokenise text columns and split documents into pieces that fit the sequence length."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from depotflow.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from depotflow.llm.texts import to_binary_array, flatten_bytes

_BREAK, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition and end-of-document token id, serialised to the executors with the job."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
        )

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        max_id = max(
            _get_encoder(self.definition).tokenizer.get_vocab_size() - 1, self.end_id
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with ``end_id`` appended to each text.

        Nulls are treated as empty strings.
        """
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class CachingEncoder:
    """Produces the same ids as the underlying tokenizer, caching them per word.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so a text can be split
    wherever its regex is guaranteed to produce a boundary. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = 64 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._kinds = _build_byte_class_table(json.loads(definition))
        self._cache_bytes = cache_bytes
        token_ids = range(self.tokenizer.get_vocab_size())
        self._token_bytes = np.array(
            [len(self.tokenizer.id_to_token(token_id) or "") for token_id in token_ids]
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_classes[:-1] == _BREAK) & (
            byte_classes[1:] & _SOLID != 0
        )
        # Don't treat a text's trailing whitespace as preceding the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER != 0) & (
            byte_classes[1:] & _STOP != 0
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._look_up(chunks.dictionary.to_numpy(False).tolist()).take(
                chunks.indices
            )
        )
        return (
            ids.view(np.uint32),
            offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _look_up(self, chunks: list[bytes]) -> pa.Array:
        if self._known_bytes > self._cache_bytes:
            # Evict the newer half of the cache, since the most frequent words tend to be seen first.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = _estimate_cache_size(self._known)
        misses = set(chunks).difference(self._known)
        byte_classes = self._kinds
        words = [
            chunk
            for chunk in misses
            if len(chunk) > 1
            and byte_classes[chunk[0]] == _BREAK
            and byte_classes[chunk[1]] & _SOLID
        ]
        for pending, encode in (
            (words, self._encode_joined),
            (list(misses.difference(words)), self._encode_each),
        ):
            for start in range(0, len(pending), 256):
                self._known.update(
                    zip(
                        pending[start : start + 256],
                        encode(pending[start : start + 256]),
                    )
                )
        self._known_bytes += _estimate_cache_size(misses)
        return pa.array(list(map(self._known.__getitem__, chunks)), pa.large_binary())

    def _encode_each(self, chunks: list[bytes]) -> list[bytes]:
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_joined(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one concatenated text, which costs half as much as encoding them separately.

        Each word starts at a pre-tokenizer boundary, so it cannot affect its neighbours.
        """
        ids = np.frombuffer(self._encode_each([b"".join(words)])[0], np.uint32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        word_offsets = lengths_to_offsets(list(map(len, words)))
        if token_offsets[-1] != word_offsets[-1]:
            return self._encode_each(words)
        return (
            to_binary_array(ids, np.searchsorted(token_offsets, word_offsets))
            .to_numpy(False)
            .tolist()
        )


def _estimate_cache_size(chunks: Collection[bytes]) -> int:
    return 120 * len(chunks) + 3 * sum(map(len, chunks))


def _build_byte_class_table(definition: dict) -> bytes:
    """Build the byte-to-class lookup table used to find safe split points.

    Text is split before a space or newline (``_BREAK``) that precedes a non-whitespace byte (``_SOLID``),
    and between a letter (``_LETTER``) and punctuation (``_STOP``). If splitting is unsafe for the
    tokenizer, the table is all zeros.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer.get("add_prefix_space")
    )
    special_tokens = [token["content"].encode() for token in added_tokens]
    whitespace_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    whitespace_sensitive |= any(token.split() != [token] for token in special_tokens)
    if definition.get("normalizer") or not is_splittable or whitespace_sensitive:
        return bytes(256)
    byte_classes = np.where(np.arange(256) > 32, _SOLID, 0).astype(np.uint8)
    byte_classes[list(b" \n")] = _BREAK
    byte_classes[list(string.ascii_letters.encode())] |= _LETTER
    byte_classes[list(set(b".,;:!?") - set(b"".join(special_tokens)))] |= _STOP
    byte_classes[
        [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
    ] = 0
    return byte_classes.tobytes()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return CachingEncoder(definition)


def cut(
    doc_lengths: np.ndarray, capacity: int, short_first: bool
) -> tuple[np.ndarray, ...]:
    """Split documents into pieces and return each piece's document index, piece index, start and length.

    Every piece has ``capacity`` tokens except the remainder, which comes first in its document if
    ``short_first`` is set and last otherwise.
    """
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = lengths_to_run_ids(piece_counts)
    pieces = concat_ranges(0, piece_counts)
    starts = pieces * capacity - (-doc_lengths % capacity)[doc_indices] * short_first
    starts, ends = np.maximum(starts, 0), np.minimum(
        starts + capacity, doc_lengths[doc_indices]
    )
    return doc_indices, pieces, starts, ends - starts
