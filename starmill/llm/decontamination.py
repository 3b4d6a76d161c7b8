"""Benchmark decontamination: detect overlap between training documents and a benchmark using winnowing.

Winnowing selects the minimum k-gram hash in each sliding window of words as a fingerprint (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). Two texts that share a window select the same k-gram from it, so joining
on fingerprints and extending each hit word by word finds every shared window. There are no false
positives, because the actual words are compared.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_set,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from starmill.llm.arrays import (
    Batches,
    to_list_array,
    concat_ranges,
    split_text_batches,
)
from starmill.llm.bloom import WORDS_PER_BLOCK, BlockedBloomFilter
from starmill.llm.tables import sparse_join, use_small_batches
from starmill.llm.words import ASCII_EXCEPT_LETTERS_AND_DIGITS, Words, ngram_hashes
from starmill.sources.scratch import materialize

# k-gram length in words. Larger values reduce chance matches; smaller values produce fewer fingerprints.
GRAM_WORDS = 6

TEXT_BYTES_PER_BATCH = 2**18

# Each fingerprint stores its k-gram and the context words a window could cover on either side, nearest first.
_FINGERPRINT_SCHEMA = """n_words long, fingerprints array<struct<
    window: long, hash: long, position: long, gram: string, before: array<string>, after: array<string>>>"""


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with `keep_cols`, n_words, n_hit, spans and item_ids.

    Text is tokenized on non-alphanumeric ASCII characters, and ASCII letters match case-insensitively. A
    window is `window_words` consecutive words of a benchmark item (item_id, text), or the whole item if it
    is shorter. `spans` holds the ranges covered by matching windows (start and end as zero-based word
    offsets), `n_hit` the number of words in those ranges, and `item_ids` the sorted ids of the matched items.

    Documents are scanned once and not shuffled. A bounded-size Bloom filter discards fingerprints that
    cannot be in the benchmark. The rest are matched with a join, so the benchmark can be of any size.

    Null and empty texts have no words and never match. Each row is evaluated independently on its full text,
    even if its id is null or duplicated. Items that share an id are listed once; items with a null id count
    toward `n_hit` but are not listed. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    use_small_batches(documents.sparkSession)
    items_df = _compute_fingerprints(benchmark, ["item_id"], window_words)
    benchmark_fingerprints = materialize(
        items_df.selectExpr("key.item_id", "inline(fingerprints)")
        .drop("position")
        .distinct()
    )
    windows = benchmark_fingerprints.agg(collect_set("window")).first()[0]
    bloom_matrix = _bloom_to_matrix(
        BlockedBloomFilter.of(benchmark_fingerprints, col("hash"))
    )

    docs_df = _compute_fingerprints(
        documents, keep_cols, window_words, windows, bloom_matrix
    )
    docs_df = materialize(docs_df.withColumn("row", monotonically_increasing_id()))
    hits_df = _merge_hit_spans(
        _extend_hits(
            docs_df.selectExpr("row", "inline(fingerprints)"), benchmark_fingerprints
        )
    )
    return docs_df.join(hits_df, "row", "left").selectExpr(
        "key.*",
        "n_words",
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0L) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents for which `benchmark_overlap` finds a match, preserving all columns."""
    text_hash = xxhash64(documents["text"])
    overlap_df = benchmark_overlap(
        documents, benchmark, window_words, ["doc_id", text_hash.alias("text_hash")]
    )
    contaminated_df = materialize(
        overlap_df.filter("n_hit > 0").select("doc_id", "text_hash").distinct()
    )
    join_condition = documents["doc_id"].eqNullSafe(contaminated_df["doc_id"]) & (
        text_hash == contaminated_df["text_hash"]
    )
    return sparse_join(documents, contaminated_df, "doc_id", "anti", join_condition)


def winnow(
    word_hashes: np.ndarray, words_remaining: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams with the minimum hash in at least one window.

    `words_remaining` counts the words from each word to the end of its text, so that windows never span texts.
    """
    gram_size = min(GRAM_WORDS, window)
    hashes = ngram_hashes(word_hashes, gram_size)
    num_windows = max(len(word_hashes) - window + 1, 0)
    shifts = [
        slice(shift, shift + num_windows) for shift in range(window - gram_size + 1)
    ]
    min_hashes = reduce(np.minimum, (hashes[shift] for shift in shifts))
    is_full_window = words_remaining[:num_windows] >= window
    is_selected = np.zeros(len(hashes), bool)
    for shift in shifts:
        is_selected[shift] |= (hashes[shift] == min_hashes) & is_full_window
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions].view(np.int64)


def _extend_hits(
    doc_fingerprints: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Return (row, item_id, start, end) for fingerprint matches that extend to at least a full window."""

    def count_matching_words(side: str) -> Column:
        matches = zip_with(
            f"found.{side}",
            f"known.{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return array_position(array_append(matches, False), False) - 1

    start = col("position") - count_matching_words("before")
    end = (
        col("position")
        + least("window", lit(GRAM_WORDS))
        + count_matching_words("after")
    )
    hits_df = doc_fingerprints.alias("found").join(
        benchmark_fingerprints.alias("known"), ["hash", "window", "gram"]
    )
    return hits_df.filter(end - start >= col("window")).select(
        "row", "item_id", start.alias("start"), end.alias("end")
    )


def _merge_hit_spans(hits_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits and return (row, item_ids, spans).

    Starts and ends are sorted independently; a new span begins wherever a start exceeds the previous end.
    """
    aggregated_df = hits_df.groupBy("row").agg(
        expr("sort_array(collect_set(item_id)) AS item_ids"),
        expr("collect_set(struct(start, end)) AS hits"),
    )
    bounds_df = aggregated_df.selectExpr(
        "*", "sort_array(hits.start) AS starts", "sort_array(hits.end) AS ends"
    )
    spans_expr = """zip_with(
        filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)),
        filter(ends, (end, i) -> coalesce(get(starts, i + 1) > end, true)),
        (start, end) -> named_struct('start', start, 'end', end)
    ) AS spans"""
    return bounds_df.selectExpr("row", "item_ids", spans_expr)


def _compute_fingerprints(
    texts_df: DataFrame,
    keep_cols: Sequence[Column | str],
    window_words: int,
    windows: list[int] | None = None,
    sieve: np.ndarray | None = None,
) -> DataFrame:
    """Return (key, n_words, fingerprints) for each text.

    Documents are winnowed for every benchmark window size in `windows` and prefiltered with the Bloom filter
    matrix `sieve`. If `windows` is None, each text uses the smaller of `window_words` and its own word count.
    """
    keyed_df = texts_df.select(struct(*keep_cols).alias("key"), "text")
    schema = StructType(
        [keyed_df.schema["key"], *StructType.fromDDL(_FINGERPRINT_SCHEMA)]
    )
    return keyed_df.mapInArrow(
        partial(_winnow_texts, window_words=window_words, windows=windows, sieve=sieve),
        schema,
    )


def _winnow_texts(
    batches: Batches,
    window_words: int,
    windows: list[int] | None,
    sieve: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, TEXT_BYTES_PER_BATCH):
        words = Words(batch["text"], ASCII_EXCEPT_LETTERS_AND_DIGITS)
        word_hashes = words.hashes()
        text_indices = np.repeat(np.arange(len(batch)), words.counts)
        words_remaining = words.bounds[1:][text_indices] - np.arange(len(text_indices))
        text_windows = np.clip(words.counts, 1, window_words)
        candidates = [np.empty((3, 0), np.int64)]
        for window in np.unique(text_windows) if windows is None else windows:
            positions, hashes = winnow(word_hashes, words_remaining, window)
            selected = (
                text_windows[text_indices[positions]] == window
                if windows is None
                else _probe_bloom_filter(sieve, hashes)
            )
            candidates.append(
                np.stack(
                    np.broadcast_arrays(positions[selected], window, hashes[selected])
                )
            )
        candidates = np.hstack(candidates)
        positions, window_sizes, hashes = candidates[
            :, np.argsort(candidates[0], kind="stable")
        ]
        fingerprints = _build_fingerprint_structs(
            words, text_indices[positions], positions, window_sizes, hashes
        )
        fingerprints_per_text = to_list_array(
            fingerprints, np.bincount(text_indices[positions], minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": words.counts,
                "fingerprints": fingerprints_per_text,
            }
        )


def _build_fingerprint_structs(
    words: Words,
    text_indices: np.ndarray,
    positions: np.ndarray,
    windows: np.ndarray,
    hashes: np.ndarray,
) -> pa.StructArray:
    gram_sizes = np.minimum(windows, GRAM_WORDS)
    word_offsets = positions - words.bounds[text_indices]
    num_before = np.minimum(windows - gram_sizes, word_offsets)
    num_after = np.minimum(
        windows - gram_sizes, words.counts[text_indices] - word_offsets - gram_sizes
    )
    fields = {
        "window": windows,
        "hash": hashes,
        "position": word_offsets,
        "gram": pc.binary_join(
            to_list_array(words.take(concat_ranges(positions, gram_sizes)), gram_sizes),
            " ",
        ),
        "before": to_list_array(
            words.take(np.repeat(positions, num_before) - concat_ranges(1, num_before)),
            num_before,
        ),
        "after": to_list_array(
            words.take(concat_ranges(positions + gram_sizes, num_after)), num_after
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _bloom_to_matrix(bloom: BlockedBloomFilter) -> np.ndarray:
    """Collect the Bloom filter into a dense (word, block) matrix that tasks can probe locally."""
    blocks = bloom.blocks.toArrow()
    matrix = np.zeros((WORDS_PER_BLOCK, bloom.size), np.int64)
    matrix[:, blocks["block"].to_numpy()] = (
        pc.list_flatten(blocks["words"]).to_numpy().reshape(-1, WORDS_PER_BLOCK).T
    )
    return matrix


def _probe_bloom_filter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    candidates = np.arange(len(hashes))
    blocks = hashes % sieve.shape[1]
    for word_index, bits in enumerate(sieve):
        candidates = candidates[
            (bits[blocks[candidates]] >> (hashes[candidates] >> 6 * word_index & 63))
            & 1
            == 1
        ]
    return candidates
