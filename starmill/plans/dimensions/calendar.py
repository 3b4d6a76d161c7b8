"""The date and time-of-day dimensions, built from the values that appear in flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, month, when

from starmill.functions import ColumnOrName, built_once
from starmill.functions.dates import real_date
from starmill.functions.keys import date_key, time_key
from starmill.functions.labels import classify

# Months per season and hours per time of day. Other values default to autumn and night, respectively.
SEASONS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
TIMES_OF_DAY = {
    "Morning": range(5, 12),
    "Afternoon": range(12, 17),
    "Evening": range(17, 21),
}
AUTUMN = "Autumn"
NIGHT = "Night"


@built_once
def flight_date() -> Column:
    """Return the date of a staged flight, or null if it is incomplete or invalid."""
    return real_date("year", "month", "day")


@built_once
def season(date: ColumnOrName) -> Column:
    """Return the season of a date, or null if the date is null."""
    return when(isnotnull(date), classify(month(date), SEASONS, AUTUMN))


@built_once
def time_category(hour: ColumnOrName) -> Column:
    """Return the time-of-day category, or null if the hour is null. Out-of-range hours count as night."""
    return when(isnotnull(hour), classify(hour, TIMES_OF_DAY, NIGHT))


def date_dimension(flights: DataFrame) -> DataFrame:
    """Build the date dimension from valid flight dates.

    A date appears once for each weekday that it was reported with, so that the uniqueness check on
    `date_sk` catches source data that contradicts the calendar.
    """
    dates = (
        flights.select("year", "month", "day", "day_of_week")
        .distinct()
        .withColumn("date", flight_date())
    )
    return dates.filter("date IS NOT NULL").select(
        date_key("year", "month", "day").alias("date_sk"),
        "year",
        expr("date_format(date, 'MMMM') AS month_name"),
        "day",
        expr("quarter(date) AS quarter"),
        expr("date_format(date, 'EEEE') AS day_name"),
        expr("int(weekday(date) >= 5) AS is_weekend"),
        season("date").alias("season"),
    )


def impossible_dates(flights: DataFrame) -> DataFrame:
    """Return (year, month, day, problem, flights) for incomplete or invalid dates, which the dimension excludes.

    For pre-aggregated input, the `reports` column gives the number of flights per row.
    """
    problem = expr(
        "if(year IS NULL OR month IS NULL OR day IS NULL, 'incomplete', 'impossible') AS problem"
    )
    invalid_rows = flights.filter(flight_date().isNull())
    flight_count = F.sum("reports") if "reports" in flights.columns else count("*")
    return invalid_rows.groupBy("year", "month", "day", problem).agg(
        flight_count.alias("flights")
    )


def time_dimension(flights: DataFrame) -> DataFrame:
    """Build the time dimension from scheduled departure times, including out-of-range values."""
    times = (
        flights.selectExpr("scheduled_hour AS hour", "scheduled_minute AS minute")
        .dropna()
        .distinct()
    )
    return times.select(
        time_key("hour", "minute").alias("time_sk"),
        "*",
        time_category("hour").alias("time_category"),
    )
