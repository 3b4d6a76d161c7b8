"""Format conversations as training windows within a token budget, using built-in functions only.

Each turn is rendered as `<turn>role<text>content</turn>` followed by a newline. Roles and texts are
escaped by doubling backslashes and inserting a backslash after the `<` of any literal marker.
Markers therefore come only from the template, and unescaping restores the original text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from starmill.llm.ranks import compute_cell_stats, rank_in_group
from starmill.llm.tables import broadcast_if_small
from starmill.sources.scratch import materialize

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"

# Maximum new turns per segment. Longer conversations are split, and each segment starts a new window.
SEGMENT_TURNS = 256


@dataclass(frozen=True)
class TokenBudget:
    """Token limit per window, limits on repeated history, and per-turn token overhead for markers and role."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    tokens_per_turn: int = 4

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < SEGMENT_TURNS:
            raise ValueError(
                f"A window needs tokens, and may repeat 0 to {SEGMENT_TURNS - 1} turns."
            )


def chat_windows(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations into formatted training windows, returning one row per window.

    Output columns: conv_id, first_turn, n_context, n_tokens, over_budget, text, loss_spans, segmented.

    `conversations` has the columns conv_id, turn, role and text. `tokens` is the token count of each text;
    where missing, it is estimated at one token per four UTF-8 bytes. Prefix sums of these counts split each
    conversation at turn boundaries, greedily filling every window with new turns. `first_turn` is the
    zero-based index of the first new turn. It is preceded by `n_context` repeated turns: the leading system
    turn, if any, and the most recent history that fits the budget. `loss_spans` (zero-based start and length,
    in code points) cover the texts of the new assistant turns, so each is a training target exactly once.

    Conversations longer than `SEGMENT_TURNS` turns are flagged `segmented` and distributed across tasks. The
    windows of all others stay partitioned by conv_id, so grouping them by it needs no extra shuffle.

    Text is never truncated: an oversized turn gets a window flagged `over_budget`. Null roles and texts are
    treated as empty. Turns are ordered by turn number (nulls last), then by role and text; duplicate rows are
    kept as separate turns. Rows with a null conv_id form one conversation. Other columns are ignored.
    """
    text = coalesce("text", lit(""))
    estimate = ceil(octet_length(text) / 4)
    turn_tokens = (
        estimate if tokens is None else coalesce(tokens.cast("long"), estimate)
    ) + budget.tokens_per_turn
    turns = conversations.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text.alias("text"),
        turn_tokens.alias("tokens"),
    )
    return _render_windows(
        _split_into_windows(
            _segment_conversations(turns, budget.history_turns), budget
        ),
        budget,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, BODY, 1), lit(len(OPEN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, BODY, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|<(?=/?turn>|text>)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _segment_conversations(turns: DataFrame, history_turns: int) -> DataFrame:
    """Group turns into segments with the columns conv_id, segment, segmented, n_carried and turns.

    `turns` is sorted, and its first `n_carried` entries are context copied from earlier segments.
    """
    sorted_turns = expr(
        "sort_array(collect_list(struct(isnull(turn), turn, role, text, tokens))) AS turns"
    )

    def to_single_segment(short_turns: DataFrame) -> DataFrame:
        grouped = short_turns.groupBy("conv_id").agg(sorted_turns)
        return grouped.selectExpr(
            "*", "0L AS segment", "0 AS n_carried", "false AS segmented"
        )

    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > SEGMENT_TURNS)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return to_single_segment(turns)
    long_conv_ids = broadcast_if_small(long_conv_ids.toDF("long_id"))
    is_long = expr("conv_id <=> long_id")

    cell_sql = f"coalesce(turn DIV {SEGMENT_TURNS}, {2**63 - 1}) AS cell"
    long_turns = turns.join(long_conv_ids, is_long, "semi").selectExpr(
        "*", "struct(conv_id) AS group", cell_sql
    )
    ranked = rank_in_group(
        long_turns,
        compute_cell_stats(long_turns),
        asc_nulls_last("turn"),
        "role",
        "text",
        "tokens",
    )
    last_use_sql = f"if(rank = 0 AND role = 'system', group_size - 1, least(rank + {history_turns}, group_size - 1))"
    segment_sql = f"explode(sequence(rank DIV {SEGMENT_TURNS}, {last_use_sql} DIV {SEGMENT_TURNS})) AS segment"
    segments = ranked.selectExpr(
        "conv_id", "rank AS turn", "role", "text", "tokens", segment_sql
    )
    n_carried = expr(f"int(count_if(segment > turn DIV {SEGMENT_TURNS})) AS n_carried")
    segments = (
        segments.groupBy("conv_id", "segment")
        .agg(sorted_turns, n_carried)
        .withColumn("segmented", lit(True))
    )
    return to_single_segment(turns.join(long_conv_ids, is_long, "anti")).unionByName(
        segments
    )


def _split_into_windows(segments: DataFrame, budget: TokenBudget) -> DataFrame:
    """Split segments into windows with the columns conv_id, segmented, first_turn, n_context and turns.

    `pinned` is 1 if the segment starts with the system turn. `sums[i]` is the token count before turn i,
    and `since[i]` is the index of the first history turn for a window starting at turn i.
    """
    pinned_sql = (
        "int(turns[0].role = 'system' AND (segment = 0 OR turns[0].turn = 0)) AS pinned"
    )
    capacity_sql = f"{budget.tokens} - sums[pinned]"
    history_starts_sql = f"""
        transform(turns, (_, i) -> greatest(pinned, array_min(filter(
            sequence(greatest(i - {budget.history_turns}, 0), i),
            j -> j = i OR sums[i] - sums[j] <= {budget.history_tokens} AND sums[i + 1] - sums[j] <= {capacity_sql}
        )))) AS since"""
    window_starts_sql = f"""
        aggregate(sequence(n_carried, size(turns) - 1), array(n_carried), (firsts, i) -> if(
            i > greatest(n_carried, pinned) AND sums[i + 1] - sums[since[element_at(firsts, -1)]] > {capacity_sql},
            array_append(firsts, i),
            firsts
        )) AS firsts"""
    windows_sql = f"""
        inline(transform(firsts, (first, w) -> struct(
            segment * {SEGMENT_TURNS} + first - n_carried AS first_turn,
            pinned + first - since[first] AS n_context,
            concat(
                slice(turns, 1, pinned),
                slice(turns, since[first] + 1, coalesce(get(firsts, w + 1), size(turns)) - since[first])
            ) AS turns
        )))"""
    return (
        segments.select(
            "*", expr(pinned_sql), _prefix_sums(col("turns.tokens")).alias("sums")
        )
        .selectExpr("*", history_starts_sql)
        .selectExpr("*", window_starts_sql)
        .selectExpr("conv_id", "segmented", windows_sql)
    )


def _render_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(OPEN), escape(turn["role"]), lit(BODY))

    def get_loss_span(turn: Column, index: Column) -> Column:
        start = col("offsets")[index] + length(render_header(turn))
        span = struct(
            start.alias("start"),
            (col("offsets")[index + 1] - len(CLOSE) - start).alias("length"),
        )
        return when((turn["role"] == "assistant") & (index >= col("n_context")), span)

    rendered = transform(
        "turns",
        lambda turn: concat(render_header(turn), escape(turn["text"]), lit(CLOSE)),
    )
    n_tokens = expr("aggregate(turns.tokens, 0L, (total, tokens) -> total + tokens)")
    return (
        windows.withColumns({"written": rendered, "n_tokens": n_tokens})
        .withColumn(
            "offsets", _prefix_sums(transform("written", lambda turn: length(turn)))
        )
        .select(
            "conv_id",
            "first_turn",
            "n_context",
            "n_tokens",
            (col("n_tokens") > budget.tokens).alias("over_budget"),
            array_join("written", "").alias("text"),
            array_compact(transform("turns", get_loss_span)).alias("loss_spans"),
            "segmented",
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0."""
    initial = array(lit(0)).cast("array<long>")
    return aggregate(
        values, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )
