from datetime import date
from decimal import Decimal
from math import inf, nan

from pyspark.sql.functions import array

from starmill.functions import dates, numbers
from tests.support.compare import evaluate


def test_to_minutes_rounds_half_away_from_zero_and_nulls_invalid_values(spark):
    valid_cases = {
        0.125: "0.13",
        -0.125: "-0.13",
        2.675: "2.68",
        7.0: "7",
        99999999.0: "99999999",
    }
    assert evaluate(spark, numbers.to_minutes, valid_cases, "value double") == list(
        map(Decimal, valid_cases.values())
    )
    invalid_values = [None, nan, inf, 1e8, 99999999.999, -1e30]
    assert set(evaluate(spark, numbers.to_minutes, invalid_values, "value double")) == {
        None
    }


def test_to_flag_maps_nonzero_values_to_one(spark):
    assert evaluate(spark, numbers.to_flag, [0, 1, 2, -1, None], "value int") == [
        0,
        1,
        1,
        1,
        None,
    ]


def test_real_date_returns_null_for_invalid_dates(spark):
    valid_dates = [(2024, 2, 29), (1, 1, 1), (9999, 12, 31), (1582, 10, 10)]
    invalid_dates = [
        (2023, 2, 29),
        (1900, 2, 29),
        (2024, 13, 1),
        (2024, 4, 31),
        (2024, 1, 0),
        (0, 1, 1),
        (10000, 1, 1),
        (None, 1, 1),
    ]
    expected = [date(*parts) for parts in valid_dates] + [None] * len(invalid_dates)
    assert (
        evaluate(
            spark,
            dates.real_date,
            valid_dates + invalid_dates,
            "year int, month int, day int",
        )
        == expected
    )


def test_parse_date_requires_exact_format_match(spark):
    cases = {
        "2015-01-02": date(2015, 1, 2),
        "01/02/2015": date(2015, 1, 2),
        "2015-1-2": None,
        "2015-02-30": None,
        "soon": None,
    }
    actual = evaluate(
        spark, lambda text: dates.parse_date(text, ["yyyy-MM-dd", "MM/dd/yyyy"]), cases
    )
    assert actual == list(cases.values())


def test_split_hhmm_uses_last_four_digits(spark):
    cases = {
        5.0: [0, 5],
        815.9: [8, 15],
        2400.0: [24, 0],
        10730.0: [7, 30],
        -1.0: [None] * 2,
        nan: [None] * 2,
    }
    cases |= {
        -0.5: [None] * 2,
        -0.0: [0, 0],
        0.5: [0, 0],
        3000000730.0: [7, 30],
        inf: [None] * 2,
    }
    actual = evaluate(
        spark, lambda time: array(*dates.split_hhmm(time)), cases, "value double"
    )
    assert actual == list(cases.values())
