"""Split conversations into training windows that fit a model's context length.

A window holds whole turns: the system turn, a short history, and then as many new turns as fit.
Its loss mask covers the text of the new assistant turns, so each response is a target exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from ratemill.llm.chat_template import BEGIN, format_turn, parse_turns, unescape
from ratemill.llm.corpus import null_to_empty
from ratemill.llm.prefix_sums import prefix_sums
from ratemill.llm.tasks import save

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class WindowLimits:
    """Token and turn limits for a training window."""

    tokens: int = 512
    history_turns: int = 2
    history_tokens: int = 256
    # Force a new window after this many turns, to bound how much of a conversation one task holds.
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than segment_turns"
            )


def estimated_tokens(text: Column) -> Column:
    """Estimate one token per four alphanumerics of a word and one per other non-space character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def _running_sums(values: Column) -> Column:
    """Return prefix sums, where element ``i`` is the sum of the first ``i`` values."""
    initial = array(lit(0).cast("long"))
    return aggregate(
        values, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )


def _segment_conversations(turns: DataFrame, limits: WindowLimits) -> DataFrame:
    """Group each conversation's sorted ``turns`` into segments of bounded size.

    Each segment after the first starts with ``n_lent`` context turns copied from earlier segments:
    the conversation's first turn and the candidate history. Row numbers are computed only for
    conversations that need multiple segments.
    """
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).agg(
        count("*").alias("n_turns")
    )
    turn_counts = save(turn_counts.filter(col("n_turns") > limits.segment_turns))
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    unsegmented_df = turns.join(turn_counts, join_condition, "anti").selectExpr(
        "*", "bigint(NULL) AS segment", "false AS is_lent"
    )

    indexed_df = prefix_sums(
        turns.join(turn_counts, join_condition, "semi"),
        ["conv_id", *_TURN_ORDER],
        lit(1),
    )
    indexed_df = indexed_df.select("row.*", "rows_before")
    bounds_df = indexed_df.groupBy(col("conv_id").alias("long_id")).agg(
        F.min("rows_before").alias("first"), F.max("rows_before").alias("last")
    )

    def get_segment(position: Column) -> Column:
        return floor((least(position, "last") - col("first")) / limits.segment_turns)

    position = col("rows_before")
    context_end = when(position == col("first"), col("last")).otherwise(
        position + limits.history_turns
    )
    segmented_df = (
        indexed_df.join(bounds_df, join_condition)
        .withColumn(
            "segment",
            explode(sequence(get_segment(position), get_segment(context_end))),
        )
        .withColumn("is_lent", col("segment") > get_segment(position))
    )
    return (
        unsegmented_df.union(segmented_df.select(unsegmented_df.columns))
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"),
            count_if("is_lent").cast("int").alias("n_lent"),
        )
    )


def _plan_window_spans(
    token_sums: Column, n_system: Column, first_turn: Column, limits: WindowLimits
) -> Column:
    """Greedily pack the turns from ``first_turn`` onward into windows, using token prefix sums.

    A window repeats the turns in ``[history, start)`` and adds the new turns in ``[start, end)``.
    """
    n_turns = size(token_sums) - 1
    token_budget = limits.tokens - 1 - token_sums[n_system]

    def sum_tokens(begin: Column, end: Column) -> Column:
        return get(token_sums, end) - get(token_sums, begin)

    def open_window(start: Column) -> Column:
        def history_fits(history_start: Column) -> Column:
            within_history_limit = (
                sum_tokens(history_start, start) <= limits.history_tokens
            )
            return within_history_limit & (
                sum_tokens(history_start, start + 1) <= token_budget
            )

        candidates = sequence(greatest(n_system, start - limits.history_turns), start)
        history_start = coalesce(array_min(F.filter(candidates, history_fits)), start)
        return struct(history_start.alias("history"), start.alias("start"))

    def add_turn(windows: Column, turn: Column) -> Column:
        fits = sum_tokens(element_at(windows, -1)["history"], turn + 1) <= token_budget
        return when(fits, windows).otherwise(array_append(windows, open_window(turn)))

    def close_windows(windows: Column) -> Column:
        def with_end(window: Column, index: Column) -> Column:
            return window.withField(
                "end", coalesce(get(windows, index + 1)["start"], n_turns)
            )

        return transform(windows, with_end)

    remaining_turns = F.filter(
        sequence(first_turn, n_turns),
        lambda turn: (turn > first_turn) & (turn < n_turns),
    )
    return aggregate(
        remaining_turns, array(open_window(first_turn)), add_turn, close_windows
    )


def _render_turn(turn: Column) -> Column:
    return concat(turn["head"], turn["body"], turn["tail"])


def _loss_spans(turns: Column, offsets: Column, n_repeated: Column) -> Column:
    def get_span(turn: Column, index: Column) -> Column:
        start = len(BEGIN) + offsets[index] + length(turn["head"])
        span = struct(start.alias("start"), (start + length(turn["body"])).alias("end"))
        return when(turn["is_answer"] & (index >= n_repeated), span)

    return array_compact(transform(turns, get_span))


def build_chat_windows(
    conversations: DataFrame,
    limits: WindowLimits = WindowLimits(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Build one row per training window from conversations given as ``conv_id, turn, role, text``.

    ``text`` is the formatted window, and ``text[start:end]`` for each of its ``loss_spans`` is a
    target. Its first ``n_repeated`` turns appeared in an earlier window and are masked from the
    loss. ``first_turn`` counts the turns before its new ones and orders a conversation's windows.
    ``n_tokens`` sums ``count_tokens`` over the formatted turns, plus one for the ``BEGIN`` token.
    Turns are never truncated: an oversized turn gets a window flagged ``over_budget``. A
    conversation of more than ``segment_turns`` turns is partitioned across tasks by ``segment``,
    which is null for all others.

    The system turn is the first turn, if its role is ``system``. Turns are sorted by ``turn``,
    nulls last, then by role and text. Duplicate rows are kept as separate turns. A null role or
    text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns
    are ignored.
    """
    turns = conversations.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def apply_template(turn: Column) -> Column:
        formatted = format_turn(turn["role"], turn["text"])
        return formatted.withField("is_answer", turn["role"] == "assistant")

    token_sums = col("sums")
    n_system = col("n_system")
    n_context = col("n_lent")
    history_start = col("history")
    start = col("start")
    end = col("end")
    turn_tokens = transform("turns", lambda turn: count_tokens(_render_turn(turn)))
    spans = (
        _segment_conversations(turns, limits)
        .withColumn("n_system", (col("turns")[0]["role"] == "system").cast("int"))
        .withColumn("turns", transform("turns", apply_template))
        .withColumn("sums", _running_sums(turn_tokens))
        .select(
            "*",
            inline_outer(
                _plan_window_spans(
                    token_sums, n_system, greatest(n_system, n_context), limits
                )
            ),
        )
    )

    segment = zeroifnull("segment")
    is_first_window = (segment == 0) & (start == n_system)
    turns_before = segment * limits.segment_turns + start - n_context
    window_turns = concat(
        F.slice("turns", 1, n_system),
        F.slice("turns", history_start + 1, end - history_start),
    )
    windows = spans.select(
        "conv_id",
        "segment",
        when(is_first_window, 0).otherwise(turns_before).alias("first_turn"),
        when(is_first_window, 0)
        .otherwise(n_system + start - history_start)
        .alias("n_repeated"),
        (1 + token_sums[n_system] + token_sums[end] - token_sums[history_start]).alias(
            "n_tokens"
        ),
        window_turns.alias("turns"),
    ).withColumn(
        "offsets", _running_sums(transform("turns", lambda t: length(_render_turn(t))))
    )
    return windows.select(
        "conv_id",
        "first_turn",
        concat(lit(BEGIN), array_join(transform("turns", _render_turn), "")).alias(
            "text"
        ),
        _loss_spans(col("turns"), col("offsets"), col("n_repeated")).alias(
            "loss_spans"
        ),
        "n_repeated",
        "n_tokens",
        (col("n_tokens") > limits.tokens).alias("over_budget"),
        "segment",
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add the ``new_turns`` and ``targets`` parsed from each window's text."""

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["end"] - span["start"]))

    new_turns = F.filter(
        parse_turns("text"), lambda _, index: index >= col("n_repeated")
    )
    return windows.withColumns(
        {"new_turns": new_turns, "targets": transform("loss_spans", extract_target)}
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the turns and targets parsed from its windows.

    Comparing them with source digests verifies that nothing was lost, duplicated or left escaped.
    SHA-256 is sequential, so unlike the formatting step this holds a whole conversation in one row.

    Only multi-segment conversations are shuffled again. The others are grouped by the keys that
    their windows are already partitioned by.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def aggregate_windows(predicate: str, *keys: str) -> DataFrame:
        part = struct("first_turn", "new_turns", "targets")
        return (
            parse_windows(windows.filter(predicate))
            .groupBy(*keys)
            .agg(
                sort_array(collect_list(part)).alias("parts"),
                F.sum(length("text")).alias("formatted_chars"),
                count("*").alias("n_windows"),
            )
        )

    unsegmented_df = aggregate_windows("segment IS NULL", "conv_id", "segment").drop(
        "segment"
    )
    aggregated_df = unsegmented_df.union(
        aggregate_windows("segment IS NOT NULL", "conv_id")
    )
    turns = flatten("parts.new_turns")
    target_text = array_join(flatten("parts.targets"), "")
    return aggregated_df.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(transform(turns, serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        length(target_text).cast("long").alias("loss_chars"),
        sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
