"""Shingle sets, MinHash signatures, and sequential Bayesian pruning of candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starmill.llm.arrays import (
    Batches,
    rows_to_binary,
    counts_to_offsets,
    mix64,
    concat_ranges,
    split_text_batches,
)
from starmill.llm.words import WHITE_SPACE, Words, ngram_hashes

Counts = TypeVar("Counts", np.ndarray, Column)

# A signature stores one byte for each of NUM_HASHES MinHash values, compared HASHES_PER_BATCH at a time.
NUM_HASHES = 256
HASHES_PER_BATCH = 32

TEXT_BYTES_PER_BATCH = 2**19

SKETCH_SCHEMA = "id long, size long, digest binary, signature binary"
SHINGLE_SCHEMA = "size long, shingle long"

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if the Jaccard index of their word shingle sets is at least `threshold`.

    `miss_probability` bounds two false-negative risks: that a pair at the threshold shares no LSH band,
    and that a pair pruned after a batch of signature comparisons is actually similar.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 3e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        if not (1 - self.threshold) ** NUM_HASHES < self.miss_probability < 1:
            raise ValueError(
                f"{NUM_HASHES} hashes cannot give this miss probability at this threshold."
            )

    @property
    def band_width(self) -> int:
        """The largest band width that satisfies `miss_probability`. Wider bands produce fewer candidates."""
        widths = np.arange(1, NUM_HASHES + 1)
        return int(
            widths[
                (1 - self.threshold**widths) ** (NUM_HASHES // widths)
                <= self.miss_probability
            ].max()
        )

    @property
    def bands(self) -> int:
        return NUM_HASHES // self.band_width

    def reached_by(self, intersection: Counts, union: Counts) -> Counts:
        """Return whether `intersection / union` meets the threshold, using integer arithmetic so ties pass."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator

    def matches_needed(self) -> list[int]:
        """Return the minimum cumulative number of matching bytes a pair needs after each batch to avoid pruning.

        Assumes a uniform prior on similarity. Two bytes always match if they come from the same shingle,
        and otherwise collide with probability 1/256.
        """
        bin_edges = np.linspace(0, 1, 2001)
        midpoints = (bin_edges[:-1] + bin_edges[1:]) / 2
        is_similar = bin_edges[1:] >= self.threshold
        match_prob = midpoints + (1 - midpoints) / 256
        min_matches = []
        for num_compared in range(HASHES_PER_BATCH, NUM_HASHES + 1, HASHES_PER_BATCH):
            matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            weight = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = weight[:, is_similar].sum(axis=1) / weight.sum(axis=1)
            min_matches.append(
                min(int((posterior < self.miss_probability).sum()), num_compared)
            )
        return min_matches


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    Words are split on ASCII whitespace. A text with fewer than `shingle_words` words has a single
    shingle containing all of them; a text with no words has no shingles.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(texts, WHITE_SPACE)
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], shingle_words - 1), 0
        )
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        hashes = ngram_hashes(padded, shingle_words)[
            concat_ranges(
                counts_to_offsets(words.counts + shingle_words - 1)[:-1], counts
            )
        ]
        bounds = counts_to_offsets(counts)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[bounds] = True
        distinct_indices = np.flatnonzero(is_new[:-1])
        self.hashes = hashes[distinct_indices]
        self._bounds = np.searchsorted(distinct_indices, bounds)
        self.sizes = np.diff(self._bounds)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set, used to identify identical sets."""
        return np.stack(
            [self._each(np.add, self.hashes), self._each(np.add, mix64(~self.hashes))],
            axis=1,
        )

    def signatures(self) -> np.ndarray:
        """Return the MinHash signatures, one row of `NUM_HASHES` bytes per set."""
        values = self.hashes.astype(np.uint32) | 1
        min_hashes = np.stack(
            [
                self._each(np.minimum, values * multiplier)
                for multiplier in _MULTIPLIERS
            ],
            axis=1,
        )
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8)

    def shared(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `index` with each set in `other_indices`. All must be non-empty."""
        hashes = self.hashes[self._bounds[index] : self._bounds[index + 1]]
        other_hashes = self.hashes[
            concat_ranges(self._bounds[other_indices], self.sizes[other_indices])
        ]
        is_shared = (
            hashes.take(np.searchsorted(hashes, other_hashes), mode="clip")
            == other_hashes
        )
        return np.add.reduceat(
            is_shared, counts_to_offsets(self.sizes[other_indices])[:-1], dtype=np.int64
        )

    def _each(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.sizes), values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = reducer.reduceat(values, self._bounds[:-1][non_empty])
        return result


def sketch_texts(batches: Batches, shingle_words: int) -> Iterator[pa.RecordBatch]:
    """Convert batches of (id, text) rows to batches with `SKETCH_SCHEMA`."""
    for batch in split_text_batches(batches, TEXT_BYTES_PER_BATCH):
        for start in range(0, len(batch), 2048):
            rows = batch[start : start + 2048]
            sets = ShingleSets(rows["text"], shingle_words)
            digests = rows_to_binary(sets.digests())
            signatures = rows_to_binary(sets.signatures())
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "size": sets.sizes,
                    "digest": digests,
                    "signature": signatures,
                }
            )


def list_shingles(batches: Batches, shingle_words: int) -> Iterator[pa.RecordBatch]:
    """Explode each text into one row per distinct shingle, replacing `text` with the `SHINGLE_SCHEMA` columns."""
    for batch in split_text_batches(batches, TEXT_BYTES_PER_BATCH):
        sets = ShingleSets(batch["text"], shingle_words)
        with_size = batch.drop_columns("text").append_column(
            "size", pa.array(sets.sizes)
        )
        exploded = with_size.take(np.repeat(np.arange(len(batch)), sets.sizes))
        yield exploded.append_column("shingle", pa.array(sets.hashes.view(np.int64)))


def filter_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, matches_needed: list[int]
) -> np.ndarray:
    """Filter a (2, n) array of index pairs to those with enough matches after every batch. Most fail the first."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for batch, min_matches in zip(
        np.hsplit(signatures, NUM_HASHES // HASHES_PER_BATCH), matches_needed
    ):
        matches += (batch[pairs[0]] == batch[pairs[1]]).sum(axis=1)
        pairs = pairs[:, matches >= min_matches]
        matches = matches[matches >= min_matches]
    return pairs


def first_shared_band(
    signatures: np.ndarray, pairs: np.ndarray, band_width: int
) -> np.ndarray:
    """Return the index of each pair's first matching band. Assumes each pair matches in at least one."""
    num_bands = NUM_HASHES // band_width
    is_equal = signatures[pairs[0]] == signatures[pairs[1]]
    return (
        is_equal[:, : num_bands * band_width]
        .reshape(-1, num_bands, band_width)
        .all(axis=2)
        .argmax(axis=1)
    )
