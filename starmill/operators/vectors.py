"""Build one row per text, with its normalized TF-IDF vector and the signatures used for similarity search.

Spark collects each text's n-grams. The arithmetic is vectorized over Arrow batches in NumPy, which is
several times as fast as Spark's interpreted array functions.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The sketch hashes n-grams into 256 buckets, stored as four 64-bit words per bit plane. `has` marks the
# occupied buckets, and `ones` and `twos` encode a lower bound on each bucket's squared weight, in units.
SKETCH_WORDS = range(4)
SKETCH_BITS = [
    f"{plane}_{word}" for plane in ("has", "ones", "twos") for word in SKETCH_WORDS
]
SKETCH = {"unit": "double", **dict.fromkeys(SKETCH_BITS, "long")}

# One sketch unit is this fraction of the text's mean squared weight per n-gram.
UNIT_SHARE = 0.6

# A quantized vector (`outline`) uses three bytes per n-gram: a hash bucket and the weight, rounded up to a step.
_QUANTIZED_DTYPE = np.dtype([("slot", "<u2"), ("steps", "u1")])
_QUANTIZATION_STEPS = 255


class NgramBatch:
    """The n-grams of a batch of texts as flat arrays, sorted from rare to common within each text."""

    def __init__(self, ngram_lists: pa.ListArray):
        self.text_count, self.id, self.hash, score = (
            field.to_numpy() for field in ngram_lists.flatten().flatten()
        )
        self.sizes = ngram_lists.value_lengths().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(ngram_lists)), self.sizes)
        self.mass = score**2 / np.add.reduceat(score**2, self.starts)[self.owner]

    def prefix_keys(self, min_sq_weight: float) -> pa.ListArray:
        """Return each text's shared n-grams whose suffix squared weight (`rest`) exceeds `min_sq_weight`."""
        prefix_sums = np.cumsum(self.mass) - self.mass
        suffix_mass = 1 - (prefix_sums - prefix_sums[self.starts][self.owner])
        mask = (suffix_mass > min_sq_weight) & (self.text_count > 1)
        keys = pa.StructArray.from_arrays(
            [self.id, suffix_mass, self.text_count], ["key", "rest", "texts"]
        ).filter(mask)
        return pa.ListArray.from_arrays(
            _offsets(np.bincount(self.owner[mask], minlength=len(self.sizes))), keys
        )

    def band_keys(self, bands: int, band_size: int) -> pa.ListArray:
        """Return one LSH key per band, combining `band_size` MinHash samples weighted by squared n-gram weight."""
        keys = np.zeros((len(self.sizes), bands), np.uint64)
        hashes, inverse = np.unique(self.hash.view(np.uint64), return_inverse=True)
        for sample_idx in range(bands * band_size):
            random_values = _splitmix64(hashes + np.uint64(sample_idx))
            exp_variates = -np.log((random_values + 0.5) / 2.0**64)[inverse] / self.mass
            min_indices = np.flatnonzero(
                exp_variates
                == np.minimum.reduceat(exp_variates, self.starts)[self.owner]
            )
            keys[self.owner[min_indices], sample_idx // band_size] += random_values[
                inverse[min_indices]
            ]
        return pa.ListArray.from_arrays(
            _offsets(np.full(len(keys), bands)), keys.view(np.int64).ravel()
        )

    def weights(self) -> pa.MapArray:
        return pa.MapArray.from_arrays(
            _offsets(self.sizes), self.id, np.sqrt(self.mass)
        )

    def outlines(self) -> pa.Array:
        """Return each text's quantized vector, packed as bytes for `cosine_upper_bound`."""
        entries = np.empty(len(self.mass), _QUANTIZED_DTYPE)
        entries["slot"] = (self.hash >> 16) & 0xFFFF
        entries["steps"] = np.minimum(
            np.ceil(np.sqrt(self.mass) * _QUANTIZATION_STEPS), _QUANTIZATION_STEPS
        )
        entries = entries[np.lexsort((entries["slot"], self.owner))]
        buffers = [
            None,
            pa.py_buffer(_offsets(self.sizes * _QUANTIZED_DTYPE.itemsize)),
            pa.py_buffer(entries.tobytes()),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.sizes), buffers)

    def sketch(self) -> list[np.ndarray]:
        """Return one array for each `SKETCH` column."""
        unit = UNIT_SHARE / self.sizes
        units = np.minimum(self.mass // unit[self.owner], 3)
        buckets = self.hash % (64 * len(SKETCH_WORDS))
        planes = np.zeros((len(self.sizes), 3, 64 * len(SKETCH_WORDS)), bool)
        for plane, is_set in enumerate([units >= 0, units % 2 == 1, units >= 2]):
            planes[self.owner[is_set], plane, buckets[is_set]] = True
        return [
            unit,
            *np.packbits(planes)
            .view(np.int64)
            .reshape(len(self.sizes), len(SKETCH_BITS))
            .T,
        ]


def text_vectors(
    terms: DataFrame, key_fn: Callable[[NgramBatch], pa.ListArray], key_type: str
) -> DataFrame:
    """Aggregate `compute_tfidf` output into text, weights (by n-gram ID), outline, keys and the `SKETCH` columns."""
    field_types = {
        "weights": "map<long, double>",
        "outline": "binary",
        "keys": f"array<{key_type}>",
        **SKETCH,
    }

    def vectorize_batch(ngram_lists: pa.Array) -> pa.Array:
        batch = NgramBatch(ngram_lists)
        columns = [batch.weights(), batch.outlines(), key_fn(batch), *batch.sketch()]
        return pa.StructArray.from_arrays(columns, list(field_types))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())
    sorted_ngrams = expr(
        "sort_array(collect_list(struct(text_count, gram_id, xxhash64(gram), score))) AS grams"
    )
    vector = arrow_udf(vectorize_batch, schema)("grams").alias("vector")
    return (
        terms.groupBy("text")
        .agg(sorted_ngrams)
        .select("text", vector)
        .select("text", "vector.*")
    )


def cosine_upper_bound(one: str, other: str) -> Column:
    """Compute an upper bound on cosine similarity, usually a tight one, from two quantized vector columns."""
    return arrow_udf(_quantized_dot_products, "double")(one, other)


def _quantized_dot_products(one: pa.Array, other: pa.Array) -> pa.Array:
    (indices, weights), (other_indices, other_weights) = _unpack_quantized(
        one
    ), _unpack_quantized(other)
    cumsum = np.concatenate([[0], np.cumsum(other_weights)])
    matched = (
        cumsum[np.searchsorted(other_indices, indices, "right")]
        - cumsum[np.searchsorted(other_indices, indices)]
    )
    return pa.array(
        np.bincount(indices >> 16, weights * matched, len(one)) / _QUANTIZATION_STEPS**2
    )


def _unpack_quantized(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's combined (row, bucket) index, in ascending order, and its quantized weight."""
    packed = vectors.to_pylist()
    entries = np.frombuffer(b"".join(packed), _QUANTIZED_DTYPE)
    row_ids = np.repeat(
        np.arange(len(packed)),
        np.fromiter(map(len, packed), np.int64) // _QUANTIZED_DTYPE.itemsize,
    )
    return row_ids << 16 | entries["slot"], entries["steps"].astype(np.int64)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator (Steele, Lea and Flood, OOPSLA 2014)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values
