"""Convert logged conversations to training text using only built-in DataFrame functions.

A service that logs the full history on every call produces many snapshots of one conversation, each a prefix of the
next. A per-turn rolling hash detects them: a conversation is a snapshot if its final hash matches a non-final hash of
another. Anti-joins keep the maximal conversations, and only those are rendered.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    collect_set,
    concat,
    expr,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from termwise.llm.frames import broadcast_if_small, stored, text_or_empty

UNKNOWN_ROLE = "unknown"
_HASH_COLUMNS = ("hash_high", "hash_low")
_LAST_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations from (``conv_id``, ``turn``, ``role``, ``text``), dropping any that is a prefix of another.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``, the half-open character offsets of the
    trained role's messages, including the end-of-turn marker. Each row covers ``turns_per_part`` turn numbers, so a
    very long conversation is split into parts numbered from 0 rather than truncated or collected in a single task.

    Conversations are compared by their ordered roles and texts, not by turn numbers; duplicates keep the smallest id.
    Null text is treated as empty, a null role becomes ``unknown``, and texts are never truncated. Duplicate rows count
    once. Turns with the same number are ordered by role and text, and null turn numbers sort last. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored. Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1.")
    parts = stored(_group_turns_into_parts(turns, turns_per_part))
    conv_window = Window.partitionBy("conv_id").orderBy("first_turn")
    part_index = parts.select(
        "conv_id",
        "first_turn",
        (row_number().over(conv_window) - 1).alias("part"),
        _aggregate_preceding_parts(F.sum, "n_turns").alias("turns_before"),
        F.sum("n_turns").over(Window.partitionBy("conv_id")).alias("length"),
    )
    prefixes = stored(_prefix_hashes(parts.join(part_index, ["conv_id", "first_turn"])))
    maximal_parts = part_index.join(
        _find_maximal_conversations(prefixes), "conv_id", "left_semi"
    ).select("conv_id", "first_turn", "part")
    return parts.join(
        broadcast_if_small(maximal_parts), ["conv_id", "first_turn"]
    ).select(
        "conv_id",
        "part",
        "n_turns",
        _render_turns(F.col("turns"), template).alias("text"),
        _training_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _group_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each part's sorted turns and the digests used for all comparisons. This is the only shuffle of text."""
    turn_number = coalesce(F.col("turn").cast("long"), lit(_LAST_TURN))
    role = coalesce("role", lit(UNKNOWN_ROLE))
    turn = struct(
        turn_number.alias("number"), role.alias("role"), text_or_empty().alias("text")
    )
    digests = "transform(turns, turn -> unhex(sha2(concat(length(turn.role), ':', turn.role, turn.text), 256)))"
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy(
            "conv_id", (turn_number - turn_number % turns_per_part).alias("first_turn")
        )
        .agg(sort_array(collect_set(turn)).alias("turns"))
        .withColumns({"n_turns": size("turns").cast("long"), "digests": expr(digests)})
    )


def _aggregate_preceding_parts(
    agg_func: Callable[[str], Column], column: str
) -> Column:
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("first_turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(agg_func(column).over(preceding_window), lit(0))


def _prefix_hashes(parts: DataFrame) -> DataFrame:
    """Compute the 128-bit rolling hash after each turn and flag each conversation's final turn with ``is_last``.

    The hash is the cumulative XOR of the turns, each hashed with its position. It can therefore be computed within
    each part independently and then combined with the hash of the preceding parts.
    """
    part_key = ["conv_id", "first_turn"]
    position = F.col("turns_before") + F.col("at")
    turn_hashes = parts.select("*", posexplode("digests").alias("at", "digest")).select(
        *part_key,
        "at",
        (position + 1 == F.col("length")).alias("is_last"),
        *(xxhash64(lit(col), position, "digest").alias(col) for col in _HASH_COLUMNS),
    )
    part_hashes = turn_hashes.groupBy(part_key).agg(
        *(bit_xor(col).alias(col) for col in _HASH_COLUMNS)
    )
    preceding_hashes = part_hashes.select(
        *part_key,
        *(
            _aggregate_preceding_parts(bit_xor, col).alias(f"earlier_{col}")
            for col in _HASH_COLUMNS
        ),
    )
    window = (
        Window.partitionBy(part_key)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_hash = (
        bit_xor(col).over(window).bitwiseXOR(F.col(f"earlier_{col}")).alias(col)
        for col in _HASH_COLUMNS
    )
    return turn_hashes.join(preceding_hashes, part_key).select(
        "conv_id", "is_last", *rolling_hash
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Anti-join full hashes against prefix hashes, deduplicating both sides first so common hashes cause no skew."""
    full_hashes = (
        prefixes.filter("is_last")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    return full_hashes.join(proper_prefixes, list(_HASH_COLUMNS), "left_anti").select(
        "conv_id"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    prefix = lit(template.before_role)
    role_separator = lit(template.after_role)
    suffix = lit(template.end_of_turn + template.separator)
    rendered = transform(
        turns,
        lambda turn: concat(prefix, turn["role"], role_separator, turn["text"], suffix),
    )
    return array_join(rendered, "")


def _training_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute the trained role's spans from cumulative lengths, so markers quoted in a message cannot shift them."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["offset"]
            + length(turn["role"])
            + len(template.before_role + template.after_role)
        )
        end = start + length(turn["text"]) + len(template.end_of_turn)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    initial_value = expr(
        "struct(0L AS offset, cast(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return aggregate(turns, initial_value, accumulate_spans, lambda acc: acc["spans"])
