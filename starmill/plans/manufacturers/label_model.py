"""Predict curated labels for manufacturer names from already labelled examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr

from starmill.operators.joins import balanced_join
from starmill.operators.rows import deduplicate_by_key
from starmill.operators.similarity import exact_search
from starmill.operators.tfidf import compute_tfidf
from starmill.plans.manufacturers.names import base_name, known_name
from starmill.sources.scratch import materialize

# Looser than the threshold of the automatic mapping, because each prediction is reviewed manually.
NEIGHBOUR_THRESHOLD = 0.7

MIN_NAMES_TO_HOLD_OUT = 3


def select_holdout_set(examples: DataFrame) -> DataFrame:
    """Return the holdout set (mfr_raw, mfr_clean): the name that sorts last for each label with enough examples."""
    labels = examples.groupBy("mfr_clean").agg(
        expr("max(mfr_raw) AS mfr_raw"), expr("count(*) AS names")
    )
    return materialize(
        labels.filter(f"names >= {MIN_NAMES_TO_HOLD_OUT}").select(
            "mfr_raw", "mfr_clean"
        )
    )


def predict_labels(
    training: DataFrame, names: DataFrame, threshold: float = NEIGHBOUR_THRESHOLD
) -> DataFrame:
    """Add `predicted_label` and `confidence` to `names`; both are null where no match meets the threshold.

    This is a nearest-neighbour model. Every name is reduced to a stem: its known manufacturer, or else
    its base name. Each stem gets the most frequent label of its training names, and a name takes the
    label of its own stem, falling back to the most similar one. Confidence is the cosine similarity of
    the stems, times the fraction of the matched stem's training names that have the label.
    """
    examples = materialize(_with_stem(training))
    query_names = materialize(_with_stem(names))
    votes = examples.filter("stem != ''").groupBy("stem", "mfr_clean").count()
    labels = materialize(
        votes.groupBy(col("stem").alias("neighbour")).agg(
            expr("min(struct(-count, mfr_clean)).mfr_clean AS predicted_label"),
            expr("max(count) / sum(count) AS share"),
        )
    )
    stems = examples.selectExpr("stem AS text").union(query_names.select("stem"))
    labelled = labels.selectExpr("neighbour AS text")
    unlabelled = materialize(query_names.selectExpr("stem AS text").distinct()).join(
        labelled, "text", "anti"
    )
    pairs = exact_search(compute_tfidf(stems), threshold).pairs_between(
        unlabelled, labelled
    )
    neighbours = pairs.selectExpr(
        "stack(2, earlier, later, later, earlier) AS (stem, neighbour)", "cosine"
    ).union(labels.selectExpr("neighbour", "neighbour", "1D"))
    candidates = balanced_join(
        materialize(neighbours), labels, "neighbour", "inner"
    ).selectExpr(
        "stem", "predicted_label", "least(cosine, 1) * share AS confidence", "cosine"
    )
    best_matches = deduplicate_by_key(
        candidates, ["stem"], [desc(F.round("cosine", 9))]
    ).drop("cosine")
    return balanced_join(query_names, materialize(best_matches), "stem", "left").drop(
        "stem"
    )


def evaluate_holdout(predictions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row with the number of holdout names and the fractions labelled correctly and incorrectly."""
    return holdout.join(predictions, "mfr_raw").selectExpr(
        "count(*) AS held_out_names",
        "try_divide(count_if(predicted_label = mfr_clean), count(*)) AS right_share",
        "try_divide(count_if(predicted_label != mfr_clean), count(*)) AS wrong_share",
    )


def _with_stem(names: DataFrame) -> DataFrame:
    return names.withColumn("stem", coalesce(known_name(), base_name()))
