"""Train the late-arrival model on earlier flights and score the later ones."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmill.plans.fact.rows import BUSINESS_KEY
from starmill.plans.forecast.late_arrivals import (
    evaluate_forecast,
    get_labelled_arrivals,
    score,
    train_model,
)
from starmill.plans.star import Star
from starmill.sources.warehouse import Warehouse


def late_arrival_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    score_from: str = "2024-07-01",
) -> DataFrame:
    """Return the late-arrival probability and actual outcome of each flight dated `score_from` or later.

    The scores are stored as `mart.late_arrival_scores`. Each run appends a row to `audit.late_arrival_models`
    with the evaluation metrics and the location of the saved model.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    arrivals = get_labelled_arrivals(Star.from_folder(spark, source_dir)["stg_flights"])
    in_training_period = col("flight_date") < score_from
    model = train_model(arrivals.filter(in_training_period))
    model_path = f"{warehouse.folder.location}/_models/late_arrival/{uuid4().hex}"
    model.save(model_path)
    scored = score(model, arrivals.filter(~in_training_period)).select(
        BUSINESS_KEY, "is_late", "probability"
    )
    scored = warehouse.store("mart.late_arrival_scores", scored)
    metrics = evaluate_forecast(scored).withColumn("location", lit(model_path))
    warehouse.table("audit.late_arrival_models").append(metrics)
    return scored
