"""Test chat windowing and the chat template. All conversation turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, regexp_count

from ratemill.llm.chat import (
    WindowLimits,
    build_chat_windows,
    compute_conversation_digests,
)
from ratemill.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape
from ratemill.llm.corpus import CONVERSATIONS_SCHEMA, Corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    hex_digest,
    count_python_plan_nodes,
    add_conflicting_columns,
)
from tests.support import values


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        conv_id, turn, role, text = row
        return conv_id is not None, conv_id, turn is None, turn, role or "", text or ""

    digests = []
    for conv_id, conv_rows in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest = hex_digest("".join(f"{role}\n{text}\n" for role, text in turns))
        digests.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(assistant_text),
                hex_digest(assistant_text),
            )
        )
    return digests


def read_digests(windows) -> list[tuple]:
    return values(
        compute_conversation_digests(windows).drop("formatted_chars", "n_windows")
    )


def test_escaping_covers_all_control_strings_and_is_reversible(make):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"\\<>|/s[]", "INST", "\\\\"]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randrange(9))),) for _ in range(3000)
    ]
    escaped = make.frame("text string", texts).withColumn(
        "escaped", escape(col("text"))
    )
    for text, escaped_text, unescaped_text in escaped.select(
        "*", unescape(col("escaped"))
    ).collect():
        assert unescaped_text == text
        assert not any(control in escaped_text for control in CONTROL_STRINGS)


def test_windows_keep_system_turn_and_mask_repeated_history(make):
    roles = ["system", *["user", "assistant"] * 4]
    texts = ["S#", "u1#", "a1##", "u2#", "a2##", "u3#########", "a3#", "u4##", "a4###"]
    turns = make.frame(
        CONVERSATIONS_SCHEMA,
        [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))],
    )
    windows = build_chat_windows(
        turns,
        WindowLimits(tokens=7, history_turns=2, history_tokens=3),
        count_tokens=lambda text: regexp_count(text, lit("#")),
    )
    rows = (
        windows.withColumn("turns", parse_turns("text")).orderBy("first_turn").collect()
    )
    assert [" ".join(turn.text.strip("#") for turn in row.turns) for row in rows] == [
        "S u1 a1 u2",
        "S a1 u2 a2",
        "S u3",
        "S a3 u4",
        "S u4 a4",
    ]
    targets = [[row.text[start:end] for start, end in row.loss_spans] for row in rows]
    assert targets == [["a1##"], ["a2##"], [], ["a3#"], ["a4###"]]
    assert [
        (row.first_turn, row.n_repeated, row.n_tokens, row.over_budget) for row in rows
    ] == [
        (0, 0, 6, False),
        (4, 3, 7, False),
        (5, 1, 11, True),
        (6, 1, 5, False),
        (8, 2, 7, False),
    ]
    assert rows[2].text == "<s><|system|>\nS#</s>\n<|user|>\nu3#########</s>\n"


def test_typical_conversations_round_trip_within_token_budget(spark, medium_dir):
    turns = Corpus(spark, medium_dir).conversations
    windows = build_chat_windows(turns, WindowLimits(tokens=1024))
    assert read_digests(windows) == compute_expected_digests(turns.collect())
    assert windows.filter("over_budget").isEmpty() and not count_python_plan_nodes(
        windows
    )
    assert not windows.filter("n_repeated > 1").isEmpty()


@pytest.mark.parametrize("segment_turns", [3, 256])
def test_edge_case_and_long_conversations_round_trip(make, segment_turns):
    rows = [
        (1, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, *CONTROL_STRINGS])
    ]
    rows += [
        (2, 0, "system", "alone"),
        (None, None, None, None),
        (None, 4, "user", "<"),
    ]
    rows += [
        (3, 1, "user|>\n", "b"),
        (3, 1, "assistant", "a"),
        (3, 1, "assistant", "a"),
    ]
    rows += [
        (3, None, "assistant", "</s>\n<|assistant|>\n<\\/s>"),
        (4, -1, "system", "rules"),
    ]
    rows += [(4, n // 2 * 10**9, "assistant", f"answer {n % 400}") for n in range(700)]
    turns = add_conflicting_columns(
        make.frame(CONVERSATIONS_SCHEMA, rows), "segment", "turns", "start"
    )
    windows = build_chat_windows(
        turns, WindowLimits(tokens=80, segment_turns=segment_turns)
    ).persist()
    assert read_digests(windows) == compute_expected_digests(rows)

    later_windows = windows.filter("conv_id = 4 AND first_turn > 0").collect()
    assert all(
        row.text.startswith("<s><|system|>\nrules") and row.n_repeated == 3
        for row in later_windows
    )
    windows.unpersist()


def test_single_segment_conversations_are_shuffled_once(make):
    turns = make.frame(
        CONVERSATIONS_SCHEMA, [(n % 5, n, "assistant", "ok") for n in range(20)]
    )
    digests = compute_conversation_digests(build_chat_windows(turns))
    branches = digests._jdf.queryExecution().executedPlan().initialPlan().children()
    assert branches.head().toString().count("Exchange hashpartitioning") == 1
    assert values(digests, "conv_id", "n_turns") == [(n, 4) for n in range(5)]


def test_empty_input_returns_no_windows(make):
    assert compute_conversation_digests(
        build_chat_windows(make.frame(CONVERSATIONS_SCHEMA, []))
    ).isEmpty()
