import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that loads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("starmill.llm.tables.BROADCAST_ROWS", -1)
