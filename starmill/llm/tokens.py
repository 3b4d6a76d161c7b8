"""Batch tokenization with a word-level cache, so that each distinct word is tokenized only once."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmill.llm.arrays import (
    counts_to_offsets,
    array_from_offsets,
    flatten_bytes,
    slices_by_weight,
    concat_ranges,
    text_sizes,
)
from starmill.llm.words import slice_hashes

# The cache is cleared when its words exceed this size.
MEMORY_BYTES = 8 * 2**20

# The tokenizer uses about 100 bytes of memory per token, so the input to each call is kept small. It is
# fastest on texts of about WORDS_PER_TEXT words.
BYTES_PER_CALL = 2**17
WORDS_PER_TEXT = 128


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A byte-level tokenizer starts a new token wherever whitespace follows non-whitespace, so a text's
    ids are the concatenated ids of its words, each including its leading whitespace. Other tokenizers
    bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_white_space(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        if not self._by_word:
            return self._tokenize(texts)
        if self._words.nbytes > MEMORY_BYTES:
            self._forget()
        data, text_bounds = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = is_boundary[_word_end_offsets(data)] = True
        word_bounds = np.flatnonzero(is_boundary)
        cache_indices = self._look_up(
            array_from_offsets(data, word_bounds, pa.string())
        )
        # Otherwise Arrow's memory pool retains the freed hash tables while NumPy allocates its own arrays.
        pa.default_memory_pool().release_unused()
        counts = self._counts[cache_indices]
        ids = self._ids[
            concat_ranges(counts_to_offsets(self._counts)[cache_indices], counts)
        ]
        return ids, np.diff(
            counts_to_offsets(counts)[np.searchsorted(word_bounds, text_bounds)]
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any that are missing."""
        dict_encoded = words.dictionary_encode()
        data, bounds = flatten_bytes(dict_encoded.dictionary)
        hashes = slice_hashes(data.tobytes(), bounds[:-1], np.diff(bounds))
        order = np.argsort(hashes)
        distinct_words = dict_encoded.dictionary.take(order)
        hashes = hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        cache_indices = self._places.take(slots, mode="clip")
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), distinct_words)
        )

        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        ids, counts = self._tokenize_words(distinct_words.take(misses))
        self._ids, self._counts = np.concatenate([self._ids, ids]), np.append(
            self._counts, counts.astype(np.int32)
        )
        return cache_indices[np.argsort(order)][dict_encoded.indices.to_numpy()]

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words joined at pre-tokenizer boundaries, recovering per-word counts from token byte lengths."""
        data, bounds = flatten_bytes(words)
        is_boundary = ~np.isin(bounds, _word_end_offsets(data))
        is_boundary[::WORDS_PER_TEXT] = True
        ids, _ = self._tokenize(
            array_from_offsets(data, bounds[is_boundary], pa.string())
        )
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), bounds)
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for batch_slice in slices_by_weight(text_sizes(texts), BYTES_PER_CALL):
            batch = texts[batch_slice].fill_null("").to_pylist()
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _forget(self) -> None:
        """Reset the cache to just the empty word. `_places` holds the cache index for each of the sorted `_hashes`."""
        self._words, self._ids, self._counts = (
            pa.array([""]),
            np.empty(0, np.uint32),
            np.zeros(1, np.int32),
        )
        self._hashes, self._places = np.zeros(1, np.uint64), np.zeros(1, np.int32)


def _splits_before_white_space(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or {" ", "\n"} & set(token.content)
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _word_end_offsets(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that follow a character known not to be whitespace."""
    ends = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
    two_byte_lead = data.take(ends - 2, mode="clip")
    three_byte_lead = data.take(ends - 3, mode="clip")
    return ends[
        (two_byte_lead != 0xC2) & ((three_byte_lead < 0xE1) | (three_byte_lead > 0xE3))
    ]
