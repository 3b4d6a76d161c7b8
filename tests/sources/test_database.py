import pytest
from starmill.sources.database import Database, IncompleteCopyError, ColumnWidth
from tests.support.compare import collect_sorted_rows


def test_row_count_mismatch_retries_write_up_to_limit(spark, database, monkeypatch):
    counts = iter([4, 2, 4, 4, 4])
    monkeypatch.setattr(Database, "count", lambda *_: next(counts))
    assert database.replace("numbers", spark.range(2)) == 2
    assert collect_sorted_rows(database.read("numbers")) == [(0,), (1,)]
    with pytest.raises(IncompleteCopyError):
        database.replace("numbers", spark.range(2))


def test_rejects_unsafe_schema_name(database):
    with pytest.raises(ValueError):
        database.ensure_schema("raw; DROP TABLE x")


@pytest.mark.parametrize(
    "text", ["if(id < 9, 'a', raise_error('stopped'))", "'too wide'"]
)
def test_failed_export_leaves_all_tables_unchanged(spark, database, text):
    old_df = spark.range(1).selectExpr("'old' AS text")
    new_df = spark.range(0, 10, 1, 2).selectExpr(f"{text} AS text")
    database.replace_all({"one": old_df, "two": old_df}, {})
    with pytest.raises(Exception, match="stopped|truncation"):
        database.replace_all(
            {"one": old_df.limit(0), "two": new_df}, {"two": {"text": ColumnWidth(1)}}
        )
    assert (
        collect_sorted_rows(database.read("one"))
        == collect_sorted_rows(database.read("two"))
        == [("old",)]
    )
    assert database.count("sys.systables WHERE tabletype = 'T'") == 2
