"""Similarity self-join: find text pairs above a TF-IDF cosine threshold without comparing all pairs.

Each text gets a few blocking keys, a join on those keys generates candidate pairs, and the cosine is
computed only for candidates that a cheap upper bound cannot prune. Exact and approximate search differ
in their blocking keys.

The bound comes from the texts' sketches. Weight in hash buckets that the other text leaves empty cannot
contribute, and by Cauchy-Schwarz the cosine is at most the product of the norms of the remaining
components. The bound is part of the join condition, so pairs that fail it are never emitted.
At a low threshold it prunes too little, so the same task also applies a tighter bound computed from
the quantized vectors (the `outline` column).
"""

from dataclasses import dataclass, replace
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit

from starmill.operators.graph import sort_key_sql
from starmill.operators.joins import balanced_join, look_up, narrow_join
from starmill.operators.rows import deduplicate_by_key
from starmill.operators.vectors import (
    SKETCH,
    SKETCH_WORDS,
    cosine_upper_bound,
    text_vectors,
)
from starmill.sources.scratch import materialize

# Round cosines to this many decimals before comparing, so summation order cannot affect the result.
DECIMALS = 12

# Each key's join is salted into square tiles with this many texts per side, spreading a hot key across tasks.
# Once a key has one tile per core the tiles grow instead, since more of them would only replicate more rows.
TEXTS_PER_TILE = 2_000

# A key with more texts than this is hot: it may contain a cluster whose pairs are expensive to enumerate.
CROWD_SIZE = 500

# Below this threshold, most candidates that pass the sketch filter are false positives.
LOW_THRESHOLD = 0.75

# Relax bounds by this much, so floating-point error cannot prune a valid pair.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityIndex:
    """An inverted index for finding pairs of similar texts.

    `postings` has one row per text and blocking key, with the text's sketch, the approximate number of
    texts with that key (`texts`), and the most squared weight the text can contribute to a pair whose
    first shared key is this one (`rest`).
    """

    vectors: DataFrame
    postings: DataFrame
    threshold: float

    def pairs(self) -> DataFrame:
        """Return similar pairs as (earlier, later, cosine), with the two texts ordered by `sort_key_sql`."""
        postings = self.postings.selectExpr("*", "texts AS starts")
        return self._meet(
            self._leading(postings),
            postings,
            "a.rest > b.rest OR (a.rest = b.rest AND a.text < b.text)",
        )

    def pairs_from(self, texts: DataFrame) -> DataFrame:
        """Return the similar pairs whose earlier text is in `texts`."""
        probes = self.postings.join(texts, "text", "semi")
        return self._meet_all(
            probes, f"{sort_key_sql('a.text')} < {sort_key_sql('b.text')}"
        )

    def pairs_between(self, texts: DataFrame, other_texts: DataFrame) -> DataFrame:
        """Return the similar pairs between `texts` and `other_texts`, which must be disjoint."""
        probes, targets = (
            self.postings.join(side, "text", "semi") for side in (texts, other_texts)
        )
        return replace(self, postings=targets)._meet_all(probes, "true")

    def pairs_across(self, groups: DataFrame) -> DataFrame:
        """Return at least the similar pairs that are not within a single group of `groups` (text, group).

        Such a pair has a text outside the largest group of its join key, so only those texts probe the index.
        """
        grouped = self.postings.join(groups.toDF("text", "own_group"), "text", "left")
        group_sizes = (
            grouped.filter("own_group IS NOT NULL").groupBy("key", "own_group").count()
        )
        largest_groups = materialize(
            deduplicate_by_key(group_sizes, ["key"], [desc("count")]).drop("count")
        )
        enriched = look_up(
            grouped, "key", largest_groups, into="largest_group", default=lit(None)
        )
        return self._meet_all(
            enriched.filter("(own_group = largest_group) IS NOT TRUE"),
            "a.text != b.text",
        )

    def crowds(self) -> DataFrame:
        """Return (text, key) for texts with a hot key, choosing the most frequent key to keep clusters together."""
        hot_keys = _find_hot_keys(self._leading(self.postings))
        hot_postings = balanced_join(
            self.postings.select("key", "text"), hot_keys, "key", "inner"
        )
        return hot_postings.groupBy("text").agg(
            expr("max(struct(count, key)).key AS key")
        )

    def _leading(self, postings: DataFrame) -> DataFrame:
        """Keep postings whose `rest` exceeds the threshold; every similar pair has one at its first shared key."""
        return postings.filter(col("rest") > self.threshold - _TOLERANCE)

    def _meet_all(self, probes: DataFrame, condition: str) -> DataFrame:
        """Match `probes` against all postings. Counting them per key avoids replicating hot keys with few probes."""
        probe_counts = materialize(
            probes.groupBy("key").agg(expr("count(*) AS starts"))
        )
        left, right = (
            narrow_join(side, probe_counts, "key", "inner")
            for side in (probes, self.postings)
        )
        return self._meet(left, right, condition)

    def _meet(self, left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        """Return the similar pairs of a left text `a` and a right text `b` that share a key and satisfy `condition`.

        `starts` and `texts` hold each key's approximate posting count on the left and right, respectively.
        """
        max_splits = ceil(sqrt(left.sparkSession.sparkContext.defaultParallelism))
        n_rows, n_cols = (
            f"int(least(ceil({count} / {TEXTS_PER_TILE}), {max_splits}))"
            for count in ("starts", "texts")
        )
        salt = "pmod(hash(text), {})".format
        all_salts = "explode(sequence(0, {} - 1))".format
        left = left.selectExpr(
            "*", f"{salt(n_rows)} AS tile_row", f"{all_salts(n_cols)} AS tile_column"
        ).alias("a")
        right = right.selectExpr(
            "*", f"{all_salts(n_rows)} AS tile_row", f"{salt(n_cols)} AS tile_column"
        ).alias("b")
        min_sq_weight = _min_squared_weight(self.threshold)
        conditions = [
            *[f"a.{name} = b.{name}" for name in ("key", "tile_row", "tile_column")],
            f"a.rest * b.rest > {min_sq_weight}D",
            f"{_overlap_bound_sql('a', 'b')} * {_overlap_bound_sql('b', 'a')} > {min_sq_weight}D",
            f"({condition})",
        ]
        # Force a sort-merge join: the planner does not see that the postings are far larger than their source table.
        joined = left.join(right.hint("shuffle_merge"), expr(" AND ".join(conditions)))
        if self.threshold < LOW_THRESHOLD:
            # Wrap the bound in a generator so that it is not pushed into the join condition.
            bound = explode(array(cosine_upper_bound("a.outline", "b.outline"))).alias(
                "bound"
            )
            joined = joined.select("a.text", "b.text", bound).filter(
                col("bound") > self.threshold - _TOLERANCE
            )
        sort_keys = f"{sort_key_sql('a.text')}, {sort_key_sql('b.text')}"
        return self._verified(
            joined.selectExpr(
                f"least({sort_keys}).text AS earlier",
                f"greatest({sort_keys}).text AS later",
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compute the exact cosine of each candidate pair and keep those above the threshold.

        A pair's n-grams are exploded and summed within one task, so the exploded rows are never shuffled.
        Both joins reuse one shuffle of the vectors. A plain `explode` would add a filter to one and prevent that.
        """
        pairs = materialize(candidates.distinct())
        for side in ("earlier", "later"):
            weights = self.vectors.selectExpr(
                f"text AS {side}", f"weights AS {side}_weights"
            )
            pairs = balanced_join(pairs, weights, side, "inner")
        return (
            pairs.selectExpr(
                "earlier",
                "later",
                "later_weights",
                "explode_outer(earlier_weights) AS (gram_id, weight)",
            )
            .groupBy("earlier", "later")
            .agg(expr("sum(weight * try_element_at(later_weights, gram_id)) AS cosine"))
            .filter(F.round("cosine", DECIMALS) > self.threshold)
        )


def exact_search(terms: DataFrame, threshold: float) -> SimilarityIndex:
    """Build an exact index of `compute_tfidf` output by prefix filtering (Bayardo, Ma and Srikant, WWW 2007).

    Sort the n-grams from rare to common, and let `rest` be the squared weight of a text's suffix starting
    at an n-gram. At the first n-gram two texts share, their squared cosine is at most the product of their
    `rest` values. Both must therefore exceed the squared threshold, which holds only for a text's few
    rarest n-grams.
    """
    min_sq_weight = _min_squared_weight(threshold)
    key_type = "struct<key long, rest double, texts long>"
    vectors = materialize(
        text_vectors(terms, lambda batch: batch.prefix_keys(min_sq_weight), key_type)
    )
    return SimilarityIndex(
        vectors,
        vectors.selectExpr("text", "outline", *SKETCH, "inline(keys)"),
        threshold,
    )


def approximate_search(
    terms: DataFrame, threshold: float, bands: int = 16, band_size: int = 3
) -> SimilarityIndex:
    """Build a deterministic LSH index of `compute_tfidf` output that finds most pairs, with no false positives.

    N-grams are sampled from each text by squared weight, such that similar texts tend to get the same
    samples (Moulton and Jiang, "Maximally consistent sampling", ICDM 2018). Each key is a band of several
    samples. In a corpus so large that no n-gram is rare, far fewer texts share a band than share an n-gram.
    The defaults give about 99% recall at a cosine of 0.8, and higher recall for more similar pairs.
    """
    vectors = materialize(
        text_vectors(terms, lambda batch: batch.band_keys(bands, band_size), "long")
    )
    postings = vectors.selectExpr(
        "text", "outline", *SKETCH, "explode(keys) AS key", "1D AS rest"
    )
    return SimilarityIndex(
        vectors,
        look_up(postings, "key", _find_hot_keys(postings), "texts", default=lit(1)),
        threshold,
    )


def _min_squared_weight(threshold: float) -> float:
    return threshold**2 - _TOLERANCE


def _find_hot_keys(postings: DataFrame) -> DataFrame:
    return materialize(
        postings.groupBy("key").count().filter(col("count") > CROWD_SIZE)
    )


def _overlap_bound_sql(alias: str, other_alias: str) -> str:
    """Return SQL for an upper bound on the squared weight of `alias` in n-grams shared with `other_alias`."""
    unmatched_units = " + ".join(
        f"{multiplier} * bit_count({alias}.{plane}_{word} & ~{other_alias}.has_{word})"
        for plane, multiplier in (("ones", 1), ("twos", 2))
        for word in SKETCH_WORDS
    )
    return f"(1 - {alias}.unit * ({unmatched_units}))"
