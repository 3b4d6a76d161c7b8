from pathlib import Path

import pytest

from starmill.sources.catalog import register_views
from starmill.sources.scratch import materialize, scratch_scope
from starmill.sources.warehouse import Batch, ConcurrentWriteError
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("change", ["replace", "append", "replace_partitions"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, change):
    table = warehouse.table("core.numbers", partition_by="id % 2").replace(
        spark.range(2)
    )
    failing_df = spark.range(10, 20, 1, 4).filter(
        "id < 19 OR raise_error('stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        getattr(table, change)(failing_df)
    assert collect_sorted_rows(warehouse.read("core.numbers")) == [(0,), (1,)]


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, warehouse):
    before_df = warehouse.store("core.numbers", spark.range(2))
    after_df = warehouse.store("core.numbers", before_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    (superseded_location,) = warehouse.table("core.numbers").superseded_locations()
    assert all(superseded_location in file for file in before_df.inputFiles())


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    stale_writer = warehouse.table("core.numbers")
    other_writer = warehouse.table("core.numbers")
    other_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(5))
    assert collect_sorted_rows(warehouse.read("core.numbers")) == [(0,)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = (
        warehouse.table("core.numbers")
        .append(spark.range(1))
        .append(spark.range(1).selectExpr("id", "'new' AS note"))
    )
    assert collect_sorted_rows(table.read()) == [(0, None), (0, "new")]
    with pytest.raises(ValueError, match="id is bigint"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_partition_pruning_handles_nulls_and_special_characters(spark, warehouse):
    df = spark.createDataFrame([("a/b",), ("50%",), (None,), ("x",)], "name string")
    table = warehouse.table("core.names", partition_by="name").replace(df)
    edge_case_df = df.filter("name IS DISTINCT FROM 'x'")
    assert collect_sorted_rows(
        table.read(table.partitions_of(edge_case_df))
    ) == collect_sorted_rows(edge_case_df)
    assert table.read([]).isEmpty()


def test_committed_batches_and_latest_version_are_persisted(spark, warehouse):
    table = warehouse.table("core.numbers")
    draft = table.draft(spark.range(1))
    for batch_id in range(11):
        table.append(draft, Batch("stream", batch_id))
    reopened = warehouse.table("core.numbers")
    assert reopened.version.number == 11
    committed = [
        reopened.has_taken(Batch(*batch))
        for batch in [("stream", 10), ("stream", 11), ("other", 0)]
    ]
    assert committed == [True, False, False]


def test_tables_are_registered_as_sql_views(spark, warehouse):
    warehouse.store("core.numbers", spark.range(3))
    warehouse.store("quarantine.numbers", spark.range(1))
    warehouse.table("core.unfinished").draft(spark.range(1))
    assert register_views(warehouse) == ["numbers", "quarantine_numbers"]
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM numbers EXCEPT SELECT * FROM quarantine_numbers")
    ) == [(1,), (2,)]


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
