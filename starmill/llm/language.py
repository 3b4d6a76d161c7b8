"""Language identification for whole texts and for spans within mixed-language texts.

Each word's script determines its candidate languages, which are scored with naive Bayes over character
n-grams. Viterbi decoding then finds the best label sequence for the words, applying a penalty for
each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from starmill.llm.arrays import (
    Batches,
    counts_to_offsets,
    to_list_array,
    slices_by_weight,
    concat_ranges,
    run_bounds,
    split_text_batches,
    text_sizes,
)
from starmill.llm.scripts import NUM_FEATURES, NUM_SCRIPTS, Letters, character_table
from starmill.llm.tables import use_small_batches

UNDETERMINED = "und"

# The model takes 1 MB per language and is shipped to every task.
MAX_LANGUAGES = 256

# Minimum fraction of a language's letters that must be in a script for it to be a candidate for that script.
MIN_SCRIPT_FRACTION = 0.02

# Scores are log-likelihoods relative to the word's best language. Clipping limits the impact of outliers like names.
MIN_WORD_SCORE = -8.0
_EXCLUDED_SCORE = -1000.0

# Scoring uses small batches that fit in the CPU cache; Viterbi decoding uses large batches.
SCORED_BYTES = 2**17
LABELLED_BYTES_TIMES_LANGUAGES = 2**24

_COUNTING_TASKS = 16

_PREDICTION_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams (`weights`) and mask of supported scripts (`uses`)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses: np.ndarray
    characters: np.ndarray

    def word_scores(self, letters: Letters) -> np.ndarray:
        """Return a (language, word) score matrix. Words in an unknown script score equally for all languages."""
        features = letters.features()
        word_offsets = counts_to_offsets(letters.length)[:-1]
        scores = np.stack(
            [
                np.add.reduceat(weights.take(features).mean(axis=0), word_offsets)
                for weights in self.weights
            ]
        )
        is_candidate = self.uses.take(letters.script, axis=1)
        best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        return np.where(
            is_candidate,
            np.maximum(scores - best_scores, MIN_WORD_SCORE),
            _EXCLUDED_SCORE,
        ) * is_candidate.any(axis=0)


def train_language_model(
    training_df: DataFrame, texts_per_language: int = 5000
) -> LanguageModel:
    """Train a model on the text and lang columns, skipping rows where either is null.

    Languages with more than `texts_per_language` distinct texts are downsampled to roughly that many by
    text hash. Sampled texts are deduplicated and used without truncation.
    """
    use_small_batches(training_df.sparkSession)
    examples_df = training_df.select(
        col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    hashes_df = examples_df.select("lang", xxhash64("text")).distinct()
    text_counts = dict(
        hashes_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = lit(list(text_counts)).cast("array<string>")
    sample_fractions = lit(
        [texts_per_language / count for count in text_counts.values()]
    ).cast("array<double>")
    sample_df = (
        examples_df.select(
            (array_position(languages, col("lang")) - 1).cast("int").alias("language"),
            "text",
        )
        .filter(
            pmod(xxhash64("text"), 2**48) / 2**48 < get(sample_fractions, "language")
        )
        .distinct()
        .select("language", make_valid_utf8("text").alias("text"))
    )
    count_features = partial(
        _count_features, languages=len(text_counts), characters=character_table()
    )
    partial_counts_df = sample_df.coalesce(_COUNTING_TASKS).mapInArrow(
        count_features, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(text_counts), NUM_FEATURES + NUM_SCRIPTS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return _estimate_model(list(text_counts), counts)


def identify_language(
    text: Column, model: LanguageModel, switch_penalty: float = 10.0
) -> Column:
    """Return a struct column of lang, score and spans, computed over the full text.

    Each span (start, end, lang) runs from its first letter to its last, in zero-based code point offsets.
    `lang` is the language with the most letters, weighting each span by its probability. `score` is that
    language's fraction of all letters: near 1 for clean text, lower for mixed or ambiguous text, and 0 for
    an unknown script. Ties are broken by language name. Returns "und", 0 and no spans if the text is null
    or has no letters, or if the model is empty.
    """

    def predict(texts: pa.Array) -> pa.Array:
        chunks = slices_by_weight(
            text_sizes(texts), LABELLED_BYTES_TIMES_LANGUAGES // len(model.languages)
        )
        return pa.concat_arrays(
            [_predict(texts[chunk], model, switch_penalty) for chunk in chunks]
        )

    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    return arrow_udf(predict, _PREDICTION_SCHEMA)(make_valid_utf8(text))


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Drop documents whose language score is below `min_score`, preserving all columns."""
    use_small_batches(documents.sparkSession)
    return documents.filter(identify_language(col("text"), model)["score"] >= min_score)


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best state (row) for each column of `scores`, a concatenation of sequences of the given `lengths`.

    Sequences are sorted longest first and decoded as a batch, so each time step operates on one contiguous slice.
    """
    length_order = np.argsort(-lengths, kind="stable")
    active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = counts_to_offsets(active_counts)
    packed_order = counts_to_offsets(lengths)[
        length_order[concat_ranges(0, active_counts)]
    ] + np.repeat(np.arange(len(active_counts)), active_counts)
    steps = list(zip(step_offsets[:-1].tolist(), active_counts.tolist()))

    path_scores = scores.take(packed_order, axis=1)
    step_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, count in steps:
        prev_scores = step_scores[:, :count]
        step_scores = path_scores[:, start : start + count]
        step_scores += np.maximum(prev_scores, -switch_penalty)
        step_scores -= step_scores.max(axis=0)

    best_states = path_scores.argmax(axis=0).astype(np.uint8)
    backpointers = np.where(
        path_scores >= -switch_penalty,
        np.arange(len(scores), dtype=np.uint8)[:, None],
        best_states,
    )
    columns = np.arange(len(best_states))
    for (start, _), (next_start, count) in reversed(list(zip(steps, steps[1:]))):
        best_states[start : start + count] = backpointers[
            best_states[next_start : next_start + count], columns[start : start + count]
        ]
    path = np.empty_like(best_states)
    path[packed_order] = best_states
    return path


def _count_features(
    batches: Batches, languages: int, characters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero cells of a flattened count matrix.

    The matrix has one row per language: n-gram counts followed by letter counts per script.
    """
    counts = np.zeros(languages * (NUM_FEATURES + NUM_SCRIPTS), np.int64)
    for batch in split_text_batches(batches, SCORED_BYTES):
        letters = Letters(batch["text"], characters)
        row_offsets = batch["language"].to_numpy()[letters.text_of] * (
            NUM_FEATURES + NUM_SCRIPTS
        )
        np.add.at(
            counts,
            (np.repeat(row_offsets, letters.length) + letters.features()).ravel(),
            1,
        )
        np.add.at(counts, row_offsets + NUM_FEATURES + letters.script, letters.length)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _estimate_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Fit the model, smoothing toward the cross-language mean so unseen n-grams don't favor low-resource languages."""
    observed_indices = np.flatnonzero(counts.any(axis=1))
    ngram_counts, script_counts = np.hsplit(counts[observed_indices], [NUM_FEATURES])
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    weights = np.log(
        frequencies
        + 0.01
        * (frequencies.sum(axis=0) / max(len(observed_indices), 1) + 1 / NUM_FEATURES)
    )
    script_mask = script_counts >= MIN_SCRIPT_FRACTION * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        tuple(languages[index] for index in observed_indices),
        weights,
        script_mask,
        character_table(),
    )


def _predict(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    scored_chunks = []
    for chunk in slices_by_weight(text_sizes(texts), SCORED_BYTES):
        letters = Letters(texts[chunk], model.characters)
        scored_chunks.append(
            (
                model.word_scores(letters),
                letters.word_counts,
                letters.start,
                letters.length,
                letters.script,
            )
        )
    scores, word_counts, starts, lengths, scripts = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*scored_chunks)
    )
    path = viterbi(scores, word_counts, switch_penalty)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    span_bounds = run_bounds(text_indices, path)
    first_word = span_bounds[:-1]
    last_word = span_bounds[1:] - 1
    span_scores = np.add.reduceat(scores, first_word, axis=1, dtype=np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    span_probs = likelihoods[
        path[first_word], np.arange(len(first_word))
    ] / likelihoods.sum(axis=0)
    weighted_counts = np.zeros((len(texts), len(model.languages)))
    known_letter_counts = np.add.reduceat(
        lengths * model.uses.any(axis=0)[scripts], first_word
    )
    np.add.at(
        weighted_counts,
        (text_indices[first_word], path[first_word]),
        span_probs * known_letter_counts,
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    spans = pa.record_batch(
        {
            "start": starts[first_word],
            "end": starts[last_word] + lengths[last_word],
            "lang": labels.take(path[first_word]),
        }
    )
    prediction = {
        "lang": labels.take(
            np.where(
                word_counts > 0, weighted_counts.argmax(axis=1), len(model.languages)
            )
        ),
        "score": weighted_counts.max(axis=1)
        / np.maximum(np.bincount(text_indices, lengths, len(texts)), 1),
        "spans": to_list_array(
            spans.to_struct_array(),
            np.bincount(text_indices[first_word], minlength=len(texts)),
        ),
    }
    return pa.record_batch(prediction).to_struct_array()
