from pyspark.sql.functions import expr

from starmill.plans.audits.repairs import infer_airport_codes
from starmill.plans.star import Star


def test_corrupted_airport_codes_are_recovered(spark, sample_dir):
    star = Star.from_folder(spark, sample_dir)
    known_codes_df = star["dim_airport"].selectExpr(
        "airport_code AS origin_airport_code"
    )
    # Deliberately corrupt one month's codes so that the correct airport is known.
    corrupted_code = expr(
        "if(month = 5, '?' || origin_airport_code, origin_airport_code)"
    )
    flights_df = (
        star["stg_flights"]
        .join(known_codes_df, "origin_airport_code", "semi")
        .withColumn("origin_airport_code", corrupted_code)
    )

    proposals = (
        infer_airport_codes(flights_df, star["dim_airport"])
        .filter("code LIKE '?%' AND votes > 0")
        .collect()
    )

    assert len(proposals) >= 20
    assert sum(row.code == f"?{row.likely_code}" for row in proposals) >= 0.95 * len(
        proposals
    )
