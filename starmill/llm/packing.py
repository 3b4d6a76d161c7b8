"""Pack documents into training sequences of several context sizes.

Implements hierarchical balance packing (Yao et al., 2025): short documents use short context windows, where
attention is cheap, and the sequences in each step have similar cost to balance the load across workers.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from pathlib import Path
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from starmill.llm.arrays import (
    Batches,
    counts_to_offsets,
    array_from_offsets,
    concat_ranges,
    split_text_batches,
)
from starmill.llm.tables import use_small_batches
from starmill.llm.tokens import Encoder

TEXT_BYTES_PER_BATCH = 4 * 2**20

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context_size long, step_id long, token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    `tiers` lists the context sizes in ascending order. Each step has `step_size` sequences, one per worker.
    When no chunk fits, a gap of up to `max_gap` tokens is left as padding; a larger gap is filled by splitting
    a chunk. Documents are packed in pools of about `pool_tokens` tokens, which bounds memory use per task.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    step_size: int = 8
    max_gap: int = 0
    pool_tokens: int = 2_000_000
    seed: int = 0

    def __post_init__(self):
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
            or self.step_size < 1
        ):
            raise ValueError(
                "Tiers must be positive and ascending, and a step needs a sequence."
            )


class Chunk(NamedTuple):
    length: int
    document: int
    start: int


class Step(NamedTuple):
    context_size: int
    sequences: tuple[list[Chunk], ...]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents (doc_id, text), returning one row per chunk with its position and token ids.

    `end_id` is appended to each document's tokens and included in `doc_tokens`. A chunk holds `length` tokens
    beginning at `start`, stored in `token_ids` as little-endian unsigned 32-bit integers. It is placed at
    `offset` in sequence `sequence_id`, which holds up to `context_size` tokens and belongs to step `step_id`.
    Sequence and step ids are unique but not consecutive.

    Each partition is packed independently with no shuffle, so mix sources first if they are partitioned
    separately. Rows are sorted to keep task retries deterministic. With `max_gap=0`, at most one sequence
    per pool is not full. Each tier may have one incomplete step per pool.

    A null or empty text produces only `end_id`. Texts are never truncated. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    use_small_batches(documents.sparkSession)
    definition = Path(tokenizer_file).read_text("utf-8")
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )
    pack = partial(
        _pack_partition, definition=definition, end_id=end_id, packing=packing
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(pack, _CHUNK_SCHEMA)


def plan_steps(lengths: list[int], packing: PackingConfig) -> list[Step]:
    """Assign documents, identified by their index in `lengths`, to steps and shuffle the steps across tiers.

    A chunk belongs to the smallest tier that can hold it. Tiers are packed from largest to smallest,
    so gaps can be filled with chunks from any smaller tier.
    """
    max_context_size = packing.tiers[-1]
    pending = sorted(
        Chunk(min(max_context_size, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_context_size)
    )
    steps = []
    for lower_tier_size, context_size in reversed(
        list(zip((0, *packing.tiers), packing.tiers))
    ):
        sequences = []
        while pending and pending[-1].length > lower_tier_size:
            sequences.append(_fill_window(pending, context_size, packing.max_gap))
        sequences.sort(key=attention_cost, reverse=True)
        steps += [
            Step(context_size, group) for group in batched(sequences, packing.step_size)
        ]
    Random(packing.seed).shuffle(steps)
    return steps


def attention_cost(sequence: list[Chunk]) -> int:
    """Return the sum of squared chunk lengths, since attention is quadratic and does not cross chunks."""
    return sum(chunk.length**2 for chunk in sequence)


def _fill_window(pending: list[Chunk], capacity: int, max_gap: int) -> list[Chunk]:
    """Greedily pop the longest chunks that fit from sorted `pending`, then split the shortest if the gap exceeds `max_gap`."""
    window = []
    while num_fitting := bisect_left(pending, (capacity + 1,)):
        window.append(pending.pop(num_fitting - 1))
        capacity -= window[-1].length
    if pending and capacity > max_gap:
        length, doc_index, start = pending.pop(0)
        window.append(Chunk(capacity, doc_index, start))
        insort(pending, Chunk(length - capacity, doc_index, start + capacity))
    return window


def _pack_partition(
    batches: Batches, definition: str, end_id: int, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    first_id = TaskContext.get().partitionId() << 32
    step_ids = count(first_id)
    sequence_ids = count(first_id)
    for pool in _iter_token_pools(
        batches, Encoder(definition), end_id, packing.pool_tokens
    ):
        doc_ids, pool_token_ids, lengths = zip(*pool)
        doc_ids = pa.concat_arrays(doc_ids)
        pool_token_ids = np.concatenate(pool_token_ids)
        lengths = np.concatenate(lengths)
        doc_offsets = counts_to_offsets(lengths)
        for steps in batched(plan_steps(lengths.tolist(), packing), 32):
            placements = np.array(
                list(_places(steps, step_ids, sequence_ids)), np.int64
            )
            length, doc_index, start, sequence_id, offset, context_size, step_id = (
                placements.T
            )
            token_ids = pool_token_ids[
                concat_ranges(doc_offsets[doc_index] + start, length)
            ].astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": lengths[doc_index],
                    "sequence_id": sequence_id,
                    "offset": offset,
                    "context_size": context_size,
                    "step_id": step_id,
                    "token_ids": array_from_offsets(
                        token_ids, 4 * counts_to_offsets(length), pa.binary()
                    ),
                }
            )


def _iter_token_pools(
    batches: Batches, encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[list[tuple]]:
    """Tokenize batches and yield lists of (document ids, token ids, lengths) totalling about `pool_tokens` tokens."""
    pool, num_tokens = [], 0
    for batch in split_text_batches(
        batches, min(TEXT_BYTES_PER_BATCH, 2 * pool_tokens)
    ):
        token_ids, lengths = encoder.encode(batch["text"])
        pool.append(
            (
                pa.concat_arrays([batch["doc_id"]]),
                np.insert(token_ids, np.cumsum(lengths), end_id),
                lengths + 1,
            )
        )
        num_tokens += len(token_ids) + len(lengths)
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _places(
    steps: tuple[Step, ...], step_ids: Iterator[int], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for step, step_id in zip(steps, step_ids):
        for sequence, sequence_id in zip(step.sequences, sequence_ids):
            offset = 0
            for chunk in sequence:
                yield *chunk, sequence_id, offset, step.context_size, step_id
                offset += chunk.length
