"""Test that approximate aggregates stay within their error bounds and the forecast beats chance on holdout flights."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.ml import PipelineModel

from starmill.plans.forecast.late_arrivals import FEATURES, score
from starmill.plans.forecast.queries import late_arrival_model
from starmill.plans.reports.queries import approx_active_fleet, approx_delay_percentiles
from tests.support.compare import run_sql_definition


def load_reports(source_dir):
    return run_sql_definition("keyed_reports", source_dir).to_pylist()


def count_holdout_arrivals(source_dir):
    return Counter(
        (report["flight_business_key"], int(report["arrival_delay"] >= 15))
        for report in load_reports(source_dir)
        if report["has_arrived"]
        and report["flight_date"]
        and report["flight_date"] >= date(2024, 7, 1)
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, source_dir
):
    delays = defaultdict(list)
    for report in load_reports(source_dir):
        if report["has_arrived"]:
            delays[report["dest_airport_code"]].append(float(report["arrival_delay"]))
    estimates = approx_delay_percentiles(spark, source_dir).collect()
    assert Counter(row.dest_airport_code for row in estimates) == Counter(delays.keys())
    for airport, flight_count, *quantiles in estimates:
        values = sorted(delays[airport])
        assert flight_count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * flight_count) <= 0.005 * flight_count + 1
                for rank in ranks
            )


def test_fleet_sizes_are_within_five_percent(spark, source_dir):
    tail_numbers = defaultdict(list)
    for report in load_reports(source_dir):
        if None not in (
            report["flight_date"],
            report["origin_airport_code"],
            report["tail_number"],
        ):
            for period in (report["flight_date"].isoformat()[:7], "ALL"):
                tail_numbers[report["origin_airport_code"], period].append(
                    report["tail_number"]
                )
    estimates = approx_active_fleet(spark, source_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(tail_numbers)
    for airport, period, flight_count, approx_fleet_size in estimates:
        exact_fleet_size = len(set(tail_numbers[airport, period]))
        assert flight_count == len(tail_numbers[airport, period])
        assert abs(approx_fleet_size - exact_fleet_size) <= max(
            0.05 * exact_fleet_size, 2
        )


def test_forecast_is_calibrated_and_meets_minimum_holdout_auc(
    spark, sample_dir, warehouse
):
    scored_pdf = late_arrival_model(
        spark, sample_dir, warehouse.folder.location
    ).toPandas()
    assert Counter(
        zip(scored_pdf.flight_business_key, scored_pdf.is_late)
    ) == count_holdout_arrivals(sample_dir)
    is_late = scored_pdf.is_late == 1
    auc = (scored_pdf.probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert auc >= 0.6
    assert scored_pdf.probability.mean() == pytest.approx(is_late.mean(), abs=0.05)

    audit_row = warehouse.read("audit.late_arrival_models").first()
    assert audit_row.area_under_roc == pytest.approx(auc, abs=0.002)
    null_features_df = spark.createDataFrame(
        [(None,) * len(FEATURES)], ", ".join(f"{name} string" for name in FEATURES)
    )
    assert (
        0
        < score(PipelineModel.load(audit_row.location), null_features_df)
        .first()
        .probability
        < 1
    )


def test_forecast_scores_all_edge_case_flights(spark, awkward_dir):
    scored_rows = late_arrival_model(spark, awkward_dir).collect()
    assert Counter(row[:2] for row in scored_rows) == count_holdout_arrivals(
        awkward_dir
    )
    assert all(0 <= row.probability <= 1 for row in scored_rows)
