"""Streaming ingestion of flights into the staging and fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starmill.operators.tuning import with_codegen_barrier
from starmill.plans.fact.loads import append_first_deliveries, open_fact
from starmill.plans.fact.rows import Lookups
from starmill.plans.staging.flights import stage_flights
from starmill.sources.csv_files import with_file_names, without_headers
from starmill.sources.csv_records import REJECTION_COLUMNS, parse_lines
from starmill.sources.layouts import FLIGHTS, CsvLayout
from starmill.sources.warehouse import Batch
from starmill.streaming.runner import Streams

STAGED_FLIGHTS = "stg.stg_flights"
REJECTED_LINES = "quarantine.raw_flights"


def ingest_flight_files(
    lines: DataFrame, streams: Streams, layout: CsvLayout = FLIGHTS
) -> None:
    """Append cleaned rows from incoming flight files to staging and quarantine invalid lines.

    Each table tracks its committed batches, so it is safe to restart after a failure between the two appends.
    """

    def parse_and_clean(file_lines: DataFrame) -> DataFrame:
        reports = parse_lines(
            with_file_names(without_headers(file_lines, layout)), layout
        )
        return stage_flights(with_codegen_barrier(reports))

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        staging = streams.warehouse.table(STAGED_FLIGHTS)
        quarantine = streams.warehouse.table(REJECTED_LINES)
        if staging.has_taken(batch):
            return
        valid_draft, rejected_df = staging.sort_out(
            parse_and_clean(batch_df), isnotnull("reason"), staged_df.columns
        )
        if not quarantine.has_taken(batch):
            quarantine.append(
                rejected_df.select("file_name", *REJECTION_COLUMNS), batch
            )
        staging.append(valid_draft, batch)

    staged_df = parse_and_clean(lines).drop(*REJECTION_COLUMNS)
    streams.warehouse.table(STAGED_FLIGHTS).create_like(staged_df)
    streams.start(STAGED_FLIGHTS, lines, ingest_batch)


def stream_to_fact(reports: DataFrame, lookups: Lookups, streams: Streams) -> None:
    """Append incoming raw reports to the fact table, skipping flights loaded by an earlier delivery.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    Each batch is instead deduplicated against the fact table, reading only the months it contains.
    """

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        fact = open_fact(streams.warehouse)
        if not fact.has_taken(batch):
            append_first_deliveries(fact, stage_flights(batch_df), lookups, batch)

    streams.start("core.fact_flights", reports, append_batch)
