import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm.packing import (
    PackingConfig,
    attention_cost,
    pack_documents,
    plan_steps,
)
from starmill.llm.queries import END_ID, default_tokenizer_file, packed_pieces
from starmill.llm.tokens import Encoder
from tests.llm.support import physical_plan

FRAGMENTS = [
    *" \n\t\r'a1.éàß😀\x00\x1c\x85\xa0   　",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = (
        Path(default_tokenizer_file()).with_name(request.param).read_text("utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_sizes(pieces):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit the context window."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == token_counts[piece.sequence_id]
            and piece.offset + piece.length <= piece.context_size
        )
        token_counts[piece.sequence_id] += piece.length
    return list(token_counts.values())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_word_cache_eviction_does_not_change_encoding(both_encoders, monkeypatch):
    encoder, tokenizer = both_encoders
    monkeypatch.setattr("starmill.llm.tokens.MEMORY_BYTES", 10)
    for text in ("one two three", "three four one"):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_token_ids(
            tokenizer, text
        )


def test_long_windows_are_filled_from_shorter_tiers():
    steps = plan_steps([13, 3, 6, 2, 4], PackingConfig(tiers=(4, 8, 16)))
    windows = {
        step.context_size: [
            [piece.length for piece in pieces] for pieces in step.sequences
        ]
        for step in steps
    }
    assert windows == {16: [[13, 3]], 8: [[6, 2]], 4: [[4]]}


def test_steps_are_balanced_and_few_short_documents_are_split():
    rng = Random(2)
    lengths = [1 + int(rng.lognormvariate(6, 1)) for _ in range(5000)]
    steps = plan_steps(lengths, PackingConfig())
    costs = [list(map(attention_cost, step.sequences)) for step in steps]
    assert sum(map(sum, costs)) > 0.98 * sum(
        max(step_costs) * len(step_costs) for step_costs in costs
    )
    assert {step.context_size for step in steps} == {512, 1024, 2048}
    assert sum(len(step.sequences) < 8 for step in steps) <= 3
    piece_counts = Counter(
        piece.document
        for step in steps
        for sequence in step.sequences
        for piece in sequence
    )
    assert sum(
        count > 1 and lengths[document] <= 2048
        for document, count in piece_counts.items()
    ) < 0.15 * len(lengths)


def test_preserves_all_tokens_of_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "word " * 30_000),
        (4, "x" * 5000),
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "7 AS length", "'a' AS offset"
    )
    pieces = pack_documents(
        documents.coalesce(2),
        default_tokenizer_file(),
        9,
        PackingConfig(pool_tokens=500),
    ).collect()
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        actual[piece.doc_id] += enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    for doc_id, text in rows:
        expected[doc_id] += enumerate([*encode_token_ids(tokenizer, text), 9])
    assert {key: sorted(actual[key]) for key in actual} == {
        key: sorted(expected[key]) for key in expected
    }
    assert sequence_sizes(pieces)
    assert (
        pack_documents(documents.limit(0), default_tokenizer_file(), 9).collect() == []
    )


def test_packs_sample_losslessly_with_little_padding_and_no_shuffle(
    spark, sample_dir, sample, tokenizer
):
    result = packed_pieces(spark, sample_dir)
    assert "Exchange" not in physical_plan(result)
    pieces, tokens_seen = result.collect(), Counter()
    token_ids = {
        row["doc_id"]: np.array(
            [*encode_token_ids(tokenizer, row["text"]), END_ID], "<u4"
        )
        for row in sample("documents")
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            tokens_seen[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        tokens_seen[piece.doc_id] += piece.length
    assert tokens_seen == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert sum(size not in (512, 1024, 2048) for size in sequence_sizes(pieces)) <= 1
