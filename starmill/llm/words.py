"""Split a batch of texts into words and hash them, without creating a Python object per word."""

import numpy as np
import pyarrow as pa

from starmill.llm.arrays import (
    counts_to_offsets,
    array_from_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
    pad_with_spaces,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_EXCEPT_LETTERS_AND_DIGITS = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words:
    """A flat sequence of the words in a batch of texts, with ASCII letters lowercased. Null texts have no words.

    `separators` must be ASCII characters and include the space. Text `i` has `counts[i]` words,
    starting at index `bounds[i]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, text_bounds = flatten_bytes(pad_with_spaces(texts))
        self._bytes = data.tobytes().lower()
        in_word = np.frombuffer(
            self._bytes.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = transitions[::2] + 1
        self._ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self._starts, text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return slice_hashes(self._bytes, self._starts, self._ends - self._starts)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a string array."""
        sizes = self._ends[indices] - self._starts[indices]
        data = np.frombuffer(self._bytes, np.uint8)[
            concat_ranges(self._starts[indices], sizes)
        ]
        return array_from_offsets(data, counts_to_offsets(sizes), pa.string())


def slice_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice of `data`, computed over all its bytes in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")

    hashes = (
        mix64(read_chunks(starts, sizes)) + sizes.view(np.uint64) * _HASH_MULTIPLIER
    )
    long_slices = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_slices] - 1) // 8
    slice_indices = np.repeat(long_slices, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = read_chunks(
        starts[slice_indices] + chunk_offsets, sizes[slice_indices] - chunk_offsets
    )
    np.add.at(
        hashes, slice_indices, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
    )
    return hashes


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each word n-gram, indexed by the position of its first word."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for shift in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + num_ngrams]
    return mix64(hashes)
