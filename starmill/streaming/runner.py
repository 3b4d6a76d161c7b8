"""Run streaming queries that write to warehouse tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starmill.operators.tuning import compact_partitions
from starmill.sources.csv_files import read_lines
from starmill.sources.scratch import materialize, scratch_scope
from starmill.sources.tables import SCHEMAS
from starmill.sources.warehouse import Batch, Warehouse


def watch_reports(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw flight reports from the Parquet files under `landing_dir`, oldest file first."""
    reader = _create_stream_reader(spark, files_per_batch).schema(
        SCHEMAS["raw_flights"]
    )
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def watch_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the CSV files under `landing_dir`, oldest file first."""
    return read_lines(spark, landing_dir, _create_stream_reader(spark, files_per_batch))


@dataclass
class Streams:
    """Runs streaming queries, storing their checkpoints in the warehouse alongside the target tables.

    If `every` is set, e.g. '5 minutes', queries poll for new files at that interval until stopped.
    Otherwise they process the available data and terminate, resuming from the checkpoint on the next run.
    """

    warehouse: Warehouse
    every: str | None = None
    running: list[StreamingQuery] = field(default_factory=list)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, Batch], None],
    ) -> None:
        """Pass each micro-batch of new or updated rows to `batch_handler`. A restart may replay the last batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # The query ID is tied to the checkpoint, so batches from a fresh checkpoint are not mistaken for replays.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(spark):
                batch_handler(batch_df, Batch(f"{name} {query_id}", batch_id))

        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse.folder.location}/_streams/{name}",
            )
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        self.running.append(writer.start())

    def append_to(self, table_name: str, stream_df: DataFrame) -> None:
        """Append each micro-batch of a stream to a table exactly once."""

        def append_batch(batch_df: DataFrame, batch: Batch) -> None:
            table = self.warehouse.table(table_name)
            if not table.has_taken(batch):
                table.append(batch_df, batch)

        self.start(table_name, stream_df, append_batch)

    def add_up(
        self,
        table_name: str,
        stream_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        keys: list[str],
        partition_by: str | None = None,
    ) -> None:
        """Aggregate each micro-batch and add the result to the stored totals by key, exactly once.

        All state lives in the table, so data can arrive arbitrarily late and memory does not grow over time.
        Only the partitions affected by a batch are read and rewritten.
        """

        def merge_totals(batch_df: DataFrame, batch: Batch) -> None:
            table = self.warehouse.table(table_name, partition_by)
            if table.has_taken(batch):
                return
            batch_totals, partitions = aggregate(batch_df), None
            if partition_by:
                batch_totals = materialize(batch_totals)
                partitions = table.partitions_of(batch_totals)
            sum_exprs = [
                F.sum(name).cast(dtype).alias(name)
                for name, dtype in batch_totals.dtypes
                if name not in keys
            ]
            stored_totals = table.create_like(batch_totals).read(partitions)
            table.replace_partitions(
                batch_totals.unionByName(stored_totals).groupBy(keys).agg(*sum_exprs),
                batch,
            )

        self.start(table_name, stream_df, merge_totals)

    def keep_current(
        self, table_name: str, aggregated_df: DataFrame, keys: list[str]
    ) -> None:
        """Upsert a streaming aggregation into a table. Replays carry the same totals, so writes are idempotent."""

        def upsert_batch(updates_df: DataFrame, _: Batch) -> None:
            updates_df = materialize(updates_df)
            table = self.warehouse.table(table_name).create_like(updates_df)
            table.replace(
                compact_partitions(
                    updates_df.unionByName(table.read().join(updates_df, keys, "anti"))
                )
            )

        self.start(table_name, aggregated_df, upsert_batch)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while self.running:
                for query in list(self.running):
                    if query.awaitTermination(timeout=1):
                        self.running.remove(query)
        finally:
            while self.running:
                self.running.pop().stop()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader with an effectively unlimited `maxFileAge`.

    By default, Spark ignores new files last modified more than a week before the latest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
