"""Reports by airline and carrier type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from starmill.functions.labels import UNKNOWN
from starmill.functions.numbers import TOTAL_MINUTES_TYPE, exact_mean, safe_divide
from starmill.operators.joins import look_up
from starmill.operators.rows import ascending, top_n_per_key
from starmill.plans.dimensions.codes import classify_airlines
from starmill.plans.fact.rows import DELAY_CAUSES, LATE_MINUTES, blank_measures
from starmill.plans.reports.terms import ARRIVED_LATE


def compute_monthly_punctuality(
    flights_df: DataFrame, airlines_df: DataFrame
) -> DataFrame:
    """Aggregate flights, cancellations, diversions, on-time share and mean arrival delay by airline and month."""
    group_cols = ["airline_code", "year", "month"]
    monthly_df = (
        blank_measures(flights_df)
        .groupBy(group_cols)
        .agg(
            expr("count(*) AS flights"),
            expr("count_if(is_cancelled = 1) AS cancelled"),
            expr("count_if(is_diverted = 1) AS diverted"),
            expr("count(arrival_delay) AS arrived"),
            expr(f"avg(int(arrival_delay < {LATE_MINUTES})) AS on_time_share"),
            exact_mean("arrival_delay").alias("mean_arrival_delay"),
        )
    )
    labeled_df = with_airline_label(monthly_df, airlines_df, "airline_name")
    return labeled_df.select(
        *group_cols, "airline_name", *monthly_df.drop(*group_cols).columns
    )


def compute_delay_cause_shares(
    flights_df: DataFrame, airlines_df: DataFrame
) -> DataFrame:
    """Sum delay minutes of late arrivals by carrier type and cause, with each cause's share per carrier type."""
    stack_args = ", ".join(
        f"'{cause.removesuffix('_delay')}', {cause}" for cause in DELAY_CAUSES
    )
    by_airline_df = (
        flights_df.filter(ARRIVED_LATE)
        .selectExpr(
            "airline_code",
            f"stack({len(DELAY_CAUSES)}, {stack_args}) AS (cause, minutes)",
        )
        .groupBy("airline_code", "cause")
        .agg(expr("sum(minutes) AS minutes"), expr("count_if(minutes > 0) AS flights"))
    )
    totals_df = (
        with_airline_label(by_airline_df, airlines_df, "carrier_type")
        .groupBy("carrier_type", "cause")
        .agg(
            expr(f"CAST(coalesce(sum(minutes), 0) AS {TOTAL_MINUTES_TYPE}) AS minutes"),
            expr("sum(flights) AS flights"),
        )
    )
    return totals_df.withColumn(
        "share",
        safe_divide(
            "minutes", F.sum("minutes").over(Window.partitionBy("carrier_type"))
        ),
    )


def rank_routes_by_delay(flights_df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` routes per airline by total delay minutes of late arrivals."""
    route_cols = ["origin_airport_code", "dest_airport_code"]
    routes_df = (
        flights_df.filter(ARRIVED_LATE)
        .dropna(subset=["airline_code", *route_cols])
        .groupBy("airline_code", *route_cols)
        .agg(
            expr("count(*) AS late_flights"), expr("sum(arrival_delay) AS late_minutes")
        )
    )
    ranked_df = top_n_per_key(
        routes_df,
        ["airline_code"],
        [desc("late_minutes"), *ascending(*route_cols)],
        limit,
    )
    return ranked_df.select(
        "airline_code", "position", *route_cols, "late_flights", "late_minutes"
    )


def with_airline_label(
    df: DataFrame, airlines_df: DataFrame, label_col: str
) -> DataFrame:
    """Add `airline_name` or `carrier_type` by looking up `airline_code`, defaulting to 'Unknown'."""
    lookup_df = classify_airlines(airlines_df).select("airline_code", label_col)
    return look_up(df, "airline_code", lookup_df, into=label_col, default=lit(UNKNOWN))
