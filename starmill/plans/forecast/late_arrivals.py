"""Predict late arrivals with a logistic regression on features known at scheduling time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.plans.dimensions.calendar import flight_date
from starmill.plans.fact.rows import BUSINESS_KEY, LATE_MINUTES, add_flight_keys
from starmill.plans.reports.terms import ARRIVED
from starmill.sources.scratch import materialize

# Delays build up over the day, and vary by carrier and origin airport.
FEATURES = ["scheduled_hour", "airline_code", "origin_airport_code"]

NUM_HASHED_FEATURES = 2**15
MAX_ITERATIONS = 25

# L2 regularisation shrinks coefficients towards zero, so airports with few flights do not get extreme values.
PRIOR_STRENGTH = 5.0


def get_labelled_arrivals(flights: DataFrame) -> DataFrame:
    """Return the business key, flight_date, features and `is_late` label of arrived flights with a valid date."""
    arrivals = (
        add_flight_keys(flights.filter(ARRIVED))
        .withColumn("flight_date", flight_date())
        .dropna(subset="flight_date")
    )
    is_late = f"int(arrival_delay >= {LATE_MINUTES}) AS is_late"
    return arrivals.selectExpr(BUSINESS_KEY, "flight_date", *FEATURES, is_late)


def train_model(arrivals: DataFrame) -> PipelineModel:
    """Fit the model. Features are hashed, so unseen values and nulls can be scored too.

    Flights with the same features and label are aggregated into one weighted row, so the cost of an
    optimiser iteration does not depend on the number of flights. One late and one on-time flight with
    null features are added, which keeps the fit defined when the training data lacks either class.
    """
    prior = arrivals.sparkSession.range(0, 2, 1, 1).selectExpr("int(id) AS is_late")
    weighted_rows = (
        arrivals.unionByName(prior, allowMissingColumns=True)
        .groupBy(*FEATURES, "is_late")
        .count()
    )
    weighted_rows = materialize(weighted_rows)
    flight_count = weighted_rows.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        labelCol="is_late",
        weightCol="count",
        regParam=PRIOR_STRENGTH / flight_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_rows)


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add the predicted `probability` of a late arrival to rows that have the feature columns."""
    return model.transform(flights).select(
        *flights.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_forecast(scored: DataFrame) -> DataFrame:
    """Return one row of metrics: flights, late_share, mean_probability, brier_score and area_under_roc."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="is_late"
    ).evaluate(scored)
    return scored.selectExpr(
        "count(*) AS flights",
        "avg(is_late) AS late_share",
        "avg(probability) AS mean_probability",
        "avg(pow(probability - is_late, 2)) AS brier_score",
        f"if(min(is_late) < max(is_late), double('{auc}'), NULL) AS area_under_roc",
    )
