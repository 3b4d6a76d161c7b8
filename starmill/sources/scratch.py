"""Scratch space for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.storage import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also helps with join inputs: the
    planner sees the actual size and broadcasts only if it is under the session's broadcast threshold.
    Otherwise both sides are plain shuffles, so AQE can split skewed partitions, which it cannot do
    when one side is the direct output of an aggregation.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, exits."""
    return f"{(_scope.get() or _get_session_folder(spark)).location}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit; intended for long-running jobs."""
    folder = _create_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.file_system.delete(folder.path, True)


@cache
def _get_session_folder(spark: SparkSession) -> Folder:
    folder = _create_folder(spark)
    folder.file_system.deleteOnExit(folder.path)
    return folder


def _create_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, f"{_get_checkpoint_root(spark)}/starmill-{uuid4().hex}")
    folder.file_system.mkdirs(folder.path)
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
    return sc.getCheckpointDir()
