"""Read WARC archives in parallel splits, without an index, by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it only
reports candidates, each with the offset at which the next record would begin. The real records are
those reachable through this chain from the start of the file. Pointer jumping finds them in a
logarithmic number of steps, using arrays within each split and joins across splits.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmill.llm.arrays import Batches, slices_by_weight
from starmill.llm.warc_records import FileRange, decode_records
from starmill.llm.warc_writer import file_system_of
from starmill.sources.scratch import materialize

SPLIT_BYTES = 16 * 2**20
BYTES_PER_BATCH = 4 * 2**20

_CANDIDATE_SCHEMA = "path string, start long, end long, offsets array<long>, successors array<long>, exits array<long>"
_RECORD_SCHEMA = "path string, offset long, fields map<string, string>, http_head string, payload binary"


def read_warc(
    spark: SparkSession,
    location: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the WARC files at `location` into one row per record: path, offset, fields, http_head and payload.

    `fields` maps lowercase WARC header names to values, keeping the first value of a repeated field.
    `payload` is the record's content block, excluding any `http_head`. Files ending in .gz are treated
    as compressed. If the record chain breaks before the end of a file, the read fails when `strict` is
    true; otherwise the rest of that file is skipped. Empty files and directories yield no records.
    """
    files_df = spark.read.format("binaryFile").load(location).filter("length > 0")
    starts_df = files_df.selectExpr(
        "path", "length", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
    )
    splits_df = starts_df.selectExpr(
        "path", "start", f"least(start + {split_bytes}, length) AS end"
    )
    num_partitions, last_start = splits_df.selectExpr(
        "greatest(count(*), 1)", "coalesce(max(start), 0)"
    ).first()
    candidates_df = materialize(
        splits_df.repartition(num_partitions).mapInArrow(
            _find_candidates, _CANDIDATE_SCHEMA
        )
    )

    entries_df = _find_entry_offsets(
        candidates_df, longest_chain=last_start // split_bytes
    )
    reachable_df = candidates_df.join(
        entries_df.withColumn("start", expr(f"entry - entry % {split_bytes}")),
        ["path", "start"],
    )
    return (
        reachable_df.filter("entry < end")
        .repartition(num_partitions)
        .mapInArrow(partial(_read_chains, strict=strict), _RECORD_SCHEMA)
    )


def _find_entry_offsets(candidates_df: DataFrame, longest_chain: int) -> DataFrame:
    """Return (path, entry) for each offset at which the chain from a file's start enters a split or ends.

    A hop links a candidate to the offset where its chain exits the split. Only candidates at the start of
    a file or at the target of a hop are needed, about one per split. Each iteration follows the hops from
    all offsets reached so far, then doubles the hop length.
    """
    reachable_df = candidates_df.filter("start = 0").selectExpr(
        "path", "start AS entry"
    )
    targets_df = reachable_df.union(
        candidates_df.selectExpr("path", "explode(array_distinct(exits))")
    )
    hops_df = candidates_df.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (entry, target)"
    )
    hops_df = hops_df.join(targets_df, ["path", "entry"], "semi")
    for _ in range(longest_chain.bit_length()):
        hops_df = materialize(hops_df)
        reachable_df = materialize(
            reachable_df.union(
                hops_df.join(reachable_df, ["path", "entry"]).select("path", "target")
            )
        )
        hops_df = hops_df.join(
            hops_df.toDF("path", "target", "beyond"), ["path", "target"]
        )
        hops_df = hops_df.selectExpr("path", "entry", "beyond AS target")
    return reachable_df


def _next_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if the successor is not a candidate in the split."""
    indices = np.searchsorted(offsets, successors)
    return np.where(
        np.append(offsets, -1)[indices] == successors, indices, np.arange(len(offsets))
    )


def _find_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            file_system, path = file_system_of(split["path"])
            with file_system.open_input_file(path) as file:
                candidates = list(
                    FileRange(file, split["start"], split["end"]).candidates(
                        path.endswith(".gz")
                    )
                )
            offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
            tail_indices = _next_indices(offsets, successors)
            for _ in range(len(offsets).bit_length()):
                tail_indices = tail_indices[tail_indices]
            chains = {
                "offsets": offsets,
                "successors": successors,
                "exits": successors[tail_indices],
            }
            yield pa.RecordBatch.from_pylist([split | chains])


def _read_chains(batches: Batches, strict: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            offsets, successors = np.array(
                [split["offsets"], split["successors"]], np.int64
            )
            is_reachable = offsets == split["entry"]
            pointers = _next_indices(offsets, successors)
            for _ in range(len(offsets).bit_length()):
                is_reachable[pointers[is_reachable]] = True
                pointers = pointers[pointers]
            if (
                strict
                and (chain_end := successors[is_reachable].max(initial=split["entry"]))
                < split["end"]
            ):
                raise ValueError(
                    f"{split['path']} has no valid WARC record at offset {chain_end}."
                )
            yield from _read_records(
                split["path"], offsets[is_reachable], successors[is_reachable]
            )


def _read_records(
    location: str, offsets: np.ndarray, successors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    file_system, path = file_system_of(location)
    types = (
        pa.string(),
        pa.int64(),
        pa.map_(pa.string(), pa.string()),
        pa.string(),
        pa.binary(),
    )
    with file_system.open_input_file(path) as file:
        for batch_slice in slices_by_weight(successors - offsets, BYTES_PER_BATCH):
            starts, ends = (
                offsets[batch_slice].tolist(),
                successors[batch_slice].tolist(),
            )
            data = file.read_at(ends[-1] - starts[0], starts[0])
            rows = [
                (location, start, *record)
                for start, end in zip(starts, ends)
                for record in decode_records(
                    data[start - starts[0] : end - starts[0]], path.endswith(".gz")
                )
            ]
            columns = [
                pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)
            ]
            yield pa.record_batch(
                columns, ["path", "offset", "fields", "http_head", "payload"]
            )
