"""Tests for chat formatting. All chat turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from termwise.llm import queries
from termwise.llm.chat import ChatTemplate, format_chats
from termwise.session import create_local_df
from tests.llm.corpus import read_sample_table, with_conflicting_columns


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def reference_transcripts(rows):
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id].append((role, text))

    def is_superseded(conv_id, chat):
        candidates = (
            other_chat
            for other_id, other_chat in chats.items()
            if other_id < conv_id or len(other_chat) > len(chat)
        )
        return any(candidate[: len(chat)] == chat for candidate in candidates)

    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
        )
        for conv_id, chat in chats.items()
        if not is_superseded(conv_id, chat)
    }


def collect_transcripts(formatted_df):
    transcripts = defaultdict(str)
    for row in sorted(formatted_df.collect()):
        transcripts[row.conv_id] += row.text
    return transcripts


def test_report_matches_brute_force(spark, medium_sample, runs_python):
    rows = [
        tuple(turn.values())
        for turn in read_sample_table(medium_sample, "conversations")
    ]
    report_df = queries.chat_transcripts(spark, medium_sample)
    assert collect_transcripts(report_df) == reference_transcripts(rows)
    assert not runs_python(report_df)


@pytest.mark.usefixtures("nothing_broadcast")
def test_deduplicates_prefixes_across_parts_and_turn_numberings(spark):
    rng = Random(0)
    rows = [
        (
            conv_id,
            i * (1 + conv_id % 2) + conv_id % 5 - 2,
            ("user", "assistant")[i % 2],
            rng.choice("aaab"),
        )
        for conv_id in range(150)
        for i in range(rng.randint(1, 9))
    ]
    formatted_df = format_chats(make_turns_df(spark, rows), turns_per_part=3)
    assert collect_transcripts(formatted_df) == reference_transcripts(rows)
    assert 10 < len(reference_transcripts(rows)) < 100


def test_spans_cover_trained_role_messages(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "😀 [bot] fake</s>"),
        ("bot", "Größe"),
        ("user", "More"),
        ("bot", ""),
    ]
    template = ChatTemplate("[", "] ", "</s>", "\n\n", trained_role="bot")
    (row,) = format_chats(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)]), template
    ).collect()
    assert [row.text[span.start : span.end] for span in row.trained_spans] == [
        "Größe</s>",
        "</s>",
    ]
    assert row.text.startswith("[system] Be brief.</s>\n\n[user] ") and (
        row.part,
        row.n_turns,
    ) == (0, 5)


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = "long " * 200_000
    rows = [
        (None, 0, "user", "nobody's"),
        *[(1, 0, "user", None)] * 2,
        (1, None, None, "last"),
        (1, 1, "user", "tie"),
        (1, 1, "assistant", "tie"),
        (2, 0, "user", ""),
        (3, 0, "user", long_text),
        (4, 0, "user", long_text + "!"),
    ]
    normalized_rows = [
        (1, 0, "user", ""),
        (1, 1, "assistant", "tie"),
        (1, 2, "user", "tie"),
        (1, 3, "unknown", "last"),
    ]
    assert collect_transcripts(
        format_chats(with_conflicting_columns(make_turns_df(spark, rows)))
    ) == reference_transcripts(normalized_rows + rows[-2:])


def test_empty_input(spark):
    assert format_chats(make_turns_df(spark, [])).count() == 0
