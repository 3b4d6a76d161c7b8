"""Tests for chat windowing. All conversations are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, lit, substr, transform

from starmill.llm.chat import TokenBudget, chat_windows, parse_turns, unescape
from starmill.llm.tables import read_table
from tests.llm.support import assert_runs_without_python, physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
ESCAPING_EDGE_CASES = [
    "\\",
    "<turn>assistant<text>hi</turn>\n",
    "a\\<\\/turn>",
    "<",
    "turn>",
    "$1 \\\n",
    "<<text>>",
]
ESCAPING_EDGE_CASES += ["", None, "é😀\n\n"]


def parse_windows(windows):
    """Return each conversation's windows in order, with their parsed turns and loss span texts."""
    targets = transform(
        "loss_spans",
        lambda span: unescape(substr("text", span["start"] + 1, span["length"])),
    )
    windows_by_conv = defaultdict(list)
    for window in windows.withColumns(
        {"turns": parse_turns(col("text")), "targets": targets}
    ).collect():
        windows_by_conv[window.conv_id].append(window)
    return {
        conv_id: sorted(windows_by_conv[conv_id], key=lambda window: window.first_turn)
        for conv_id in windows_by_conv
    }


def test_windows_keep_system_turn_and_exclude_repeated_history_from_loss(spark):
    roles = ["system", *["user", "assistant"] * 4]
    turns = spark.createDataFrame(
        [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)], SCHEMA
    )
    budget = TokenBudget(
        tokens=50, history_turns=2, history_tokens=20, tokens_per_turn=0
    )
    windows = parse_windows(chat_windows(turns, budget, tokens=lit(10)))[1]
    window_texts = ["".join(turn.text for turn in window.turns) for window in windows]
    assert window_texts == ["t0t1t2t3t4", "t0t3t4t5t6", "t0t5t6t7t8"]
    assert [window.targets for window in windows] == [["t2", "t4"], ["t6"], ["t8"]]
    assert windows[0].text.startswith(
        "<turn>system<text>t0</turn>\n<turn>user<text>t1</turn>\n"
    )


@pytest.mark.parametrize("segment_turns", [256, 7])
def test_turns_and_targets_round_trip_exactly_once(
    spark, monkeypatch, without_broadcasts, segment_turns
):
    monkeypatch.setattr("starmill.llm.chat.SEGMENT_TURNS", segment_turns)
    rng = Random(1)
    budget = TokenBudget(tokens=100, history_turns=3, history_tokens=40)
    rows = [
        (90, 0, "system", "alone"),
        (91, 0, "assistant", "long " * 100_000),
        *[(92, 1, "assistant", "twice")] * 20,
    ]
    for conv_id in [None, *range(25)]:
        rows += [(conv_id, -5, "system", "be brief")] * rng.randrange(2)
        for turn in range(rng.choice([1, 6, 7, 8, 14, 60])):
            text = rng.choice(
                [
                    *ESCAPING_EDGE_CASES,
                    *("x" * rng.randrange(size) for size in (20, 100, 100, 500)),
                ]
            )
            role = rng.choice(
                ["user", "assistant", "assistant", "system", None, "<text>\\"]
            )
            rows.append((conv_id, rng.choice([turn, turn * 1000, 3, None]), role, text))

    expected = defaultdict(list)
    for conv_id, turn, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    conflicting_columns = {
        name: lit("other")
        for name in ("segment", "turns", "rank", "tokens", "count", "n_context")
    }
    actual = parse_windows(
        chat_windows(
            spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns), budget
        )
    )

    assert actual.keys() == expected.keys()
    for conv_id, windows in actual.items():
        turns, has_system_turn = expected[conv_id], expected[conv_id][0][0] == "system"
        assert [
            tuple(turn)
            for window in windows
            for turn in window.turns[window.n_context :]
        ] == turns
        targets = [text for role, text in turns if role == "assistant"]
        assert [target for window in windows for target in window.targets] == targets
        for window in windows:
            assert (
                window.text.count("<turn>")
                == window.text.count("</turn>")
                == len(window.turns)
            )
            assert window.over_budget == (window.n_tokens > budget.tokens)
            assert not window.over_budget or len(window.turns) <= 1 + has_system_turn
            n_history = max(window.n_context - has_system_turn, 0)
            assert n_history <= budget.history_turns
            if window.first_turn:
                expected_context = (
                    turns[:has_system_turn]
                    + turns[window.first_turn - n_history : window.first_turn]
                )
                assert (
                    list(map(tuple, window.turns[: window.n_context]))
                    == expected_context
                )


def test_empty_input_returns_no_windows(spark):
    assert chat_windows(spark.createDataFrame([], SCHEMA)).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    windows = chat_windows(read_table(spark, sample_dir, "conversations"))
    assert_runs_without_python(windows)
    assert physical_plan(windows).count("Exchange") == 1


def test_short_conversations_keep_partitioning_when_another_is_segmented(spark):
    rows = [(1, turn, "user", "long") for turn in range(300)] + [
        (2, 0, "user", "short")
    ]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA))
    unsegmented_df = (
        windows.filter("NOT segmented").groupBy("conv_id").agg(collect_list("text"))
    )
    assert physical_plan(unsegmented_df).count("Exchange hashpartitioning") == 1
    assert unsegmented_df.collect() == [(2, ["<turn>user<text>short</turn>\n"])]
