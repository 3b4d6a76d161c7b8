"""Reports by aircraft category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmill.functions.labels import UNKNOWN
from starmill.functions.numbers import safe_divide
from starmill.operators.rows import deduplicate_by_key
from starmill.plans.fact.rows import blank_measures

FLEET_CLASSES = ["manufacturer", "year_built_category", "seat_count_category"]


def compute_fleet_metrics(flights_df: DataFrame, aircraft_df: DataFrame) -> DataFrame:
    """Aggregate aircraft, flights, seat miles and mean arrival delay by manufacturer, age and seat count category.

    Tail numbers missing from the dimension are counted together as its single unknown member.
    """
    by_tail_df = (
        blank_measures(flights_df)
        .groupBy("tail_number")
        .agg(
            expr("count(*) AS flights"),
            expr("count(arrival_delay) AS arrived"),
            expr("sum(arrival_delay) AS minutes"),
            expr(
                "sum(distance) FILTER (WHERE arrival_delay IS NOT NULL AND distance > 0) AS miles"
            ),
        )
    )
    enriched_df = by_tail_df.join(
        deduplicate_by_key(aircraft_df, ["tail_number"]), "tail_number", "left"
    )
    return (
        enriched_df.fillna(UNKNOWN, FLEET_CLASSES)
        .groupBy(FLEET_CLASSES)
        .agg(
            expr("count(aircraft_sk) + int(any(aircraft_sk IS NULL)) AS aircraft"),
            expr("sum(flights) AS flights"),
            expr(
                "coalesce(sum(seat_count * miles) FILTER (WHERE seat_count > 0), 0) AS seat_miles"
            ),
            safe_divide(F.sum("minutes"), F.sum("arrived")).alias("mean_arrival_delay"),
        )
    )
