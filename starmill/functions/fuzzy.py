"""Fuzzy name matching with a similarity score that ignores word order."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    length,
    sort_array,
    split,
    try_divide,
)

from starmill.functions import ColumnOrName

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def token_sort_score(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the percentage (0 to 100) of both token-sorted strings covered by their longest common subsequence.

    Returns null if either string is null or both are empty.
    """
    left = _sorted_words(left)
    right = _sorted_words(right)
    lcs_length = arrow_udf(common_subsequence_lengths, "int")(left, right)
    return try_divide(lcs_length * 200.0, length(left) + length(right))


def common_subsequence_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the longest common subsequence (LCS) length of each pair. Spark has no built-in for this.

    The dynamic programming table is filled row by row, vectorized across pairs. Pairs are bucketed by
    length in powers of two, so that one long name does not widen the table for all the others.
    """
    left = left.fill_null("")
    right = right.fill_null("")
    max_lengths = np.maximum(pc.utf8_length(left), pc.utf8_length(right))
    buckets = np.frexp(max_lengths)[1]
    lcs_lengths = np.zeros(len(left), np.int32)
    for bucket in np.unique(buckets[max_lengths > 0]):
        indices = np.flatnonzero(buckets == bucket)
        width = int(max_lengths[indices].max())
        left_codes = _code_points(left.take(indices), width, -1)
        right_codes = _code_points(right.take(indices), width, -2)
        dp_row = np.zeros((width + 1, len(indices)), np.int32)
        for left_chars in left_codes:
            dp_row[1:] = np.maximum.accumulate(
                np.maximum(dp_row[1:], dp_row[:-1] + (right_codes == left_chars))
            )
        lcs_lengths[indices] = dp_row[-1]
    return pa.array(lcs_lengths)


def _sorted_words(text: ColumnOrName) -> Column:
    return array_join(sort_array(split(text, " ")), " ")


def _code_points(texts: pa.Array, width: int, pad_value: int) -> np.ndarray:
    """Return a padded matrix of code points with one row per position and one column per string."""
    codes = (
        texts.to_numpy(zero_copy_only=False)
        .astype(f"U{width}")
        .view(np.int32)
        .reshape(-1, width)
        .T
    )
    return np.where(
        np.arange(width)[:, None] < pc.utf8_length(texts).to_numpy(), codes, pad_value
    ).copy("C")
