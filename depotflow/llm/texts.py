"""Process Arrow text columns as flat byte buffers and word spans, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depotflow.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
)

WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Matches a term delimited by NON_ALPHANUMERIC_BYTES: a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``column`` to bound task memory. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slices_by_size(sizes + 1, max_bytes):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the bytes of each span as a binary array. Spans may overlap."""
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts delimited by ``offsets`` with the given spans removed.

    Spans must be sorted, must not overlap and must not cross a text boundary.
    """
    kept_segments = extract_substrings(
        data, np.append(0, ends), np.append(starts, len(data))
    )
    bytes_removed = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(flatten_bytes(kept_segments)[0], offsets - bytes_removed)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``j`` contains the words from ``offsets[j]`` up to ``offsets[j + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES, lower: bool = False
    ) -> Words:
        """Split texts on runs of the ASCII ``separators``. ``lower`` lowercases ASCII letters only."""
        data, text_offsets = flatten_bytes(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            np.frombuffer(raw, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        windows = sliding_uint64(self.data)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
            return mix64(
                mix64(windows[starts] << excess_bits)
                + remaining.astype(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_blocks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, extra_blocks)
            block_offsets = 8 * concat_ranges(1, extra_blocks)
            tail_hashes = hash_blocks(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(extra_blocks)[:-1]
            )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )


def dictionary_encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct ASCII-lowercased terms, the term index of each word and the word count of each text."""
    words = Words.of(texts, NON_ALPHANUMERIC_BYTES, lower=True)
    encoded = words.strings().dictionary_encode()
    return (
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy().astype(np.int64),
        words.counts,
    )
