"""TF-IDF vectors over character n-grams, in long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
)

from starmill.functions import ColumnOrName
from starmill.operators.joins import narrow_join
from starmill.sources.scratch import materialize

NGRAM_SIZES = (2, 3, 4)
TEXTS_PER_TASK = 25_000


def character_ngrams(text: ColumnOrName, sizes: Sequence[int] = NGRAM_SIZES) -> Column:
    """Extract the character n-grams of each lowercased, space-padded word. All `sizes` must be at least 2.

    These are the substrings of the padded text that have no interior spaces. Duplicates are kept.
    """
    padded = concat(lit(" "), lower(text), lit(" "))
    return concat(
        *[
            regexp_extract_all(padded, lit(f"(?s)(?!  )(?=(.[^ ]{{{size - 2}}}.))."))
            for size in sizes
        ]
    )


def compute_tfidf(texts: DataFrame, sizes: Sequence[int] = NGRAM_SIZES) -> DataFrame:
    """Compute the TF-IDF `score` of each n-gram in each distinct value of the `text` column.

    Columns: text, gram, gram_id, term_count (term frequency), text_count (document frequency), score.
    The IDF is smoothed as if one extra text contained every n-gram. Texts are repartitioned before
    they are exploded into n-grams, and no group holds more than the n-grams of one text.
    """
    texts = materialize(texts.select("text").filter("text IS NOT NULL").distinct())
    num_texts = texts.count()
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism, num_texts // TEXTS_PER_TASK
    )
    ngrams = texts.repartition(num_partitions, "text").select(
        "text", character_ngrams("text", sizes).alias("grams")
    )
    vocabulary = materialize(
        ngrams.selectExpr("explode(array_distinct(grams)) AS gram")
        .groupBy("gram")
        .agg(expr("count(*) AS text_count"))
        .withColumn("gram_id", monotonically_increasing_id())
    )
    term_counts = (
        ngrams.selectExpr("text", "explode_outer(grams) AS gram")
        .groupBy("text", "gram")
        .count()
    )
    return narrow_join(term_counts, vocabulary, "gram", "inner").selectExpr(
        "text",
        "gram",
        "gram_id",
        "count AS term_count",
        "text_count",
        f"count * (ln({1 + num_texts} / (1 + text_count)) + 1) AS score",
    )


def l2_normalize(terms: DataFrame) -> DataFrame:
    """Add `weight` to `compute_tfidf` output: the score, scaled so that each text's vector has unit L2 norm."""
    return terms.selectExpr(
        "*", "score / sqrt(sum(score * score) OVER (PARTITION BY text)) AS weight"
    )
