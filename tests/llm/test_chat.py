"""Tests for chat windows: exact round trips, token budgets and loss masks. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from packhouse.llm import chat, queries
from packhouse.llm.chat import (
    TokenBudget,
    digest_conversations,
    format_chats,
    extract_targets,
    parse_turns,
)
from packhouse.llm.frames import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_native_plan, generate_text

SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, rows):
    return literal_table(
        spark,
        [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows],
        SCHEMA,
    )


def collect_conversations(windows):
    text = F.col("text")
    parsed = windows.withColumns(
        {
            "turns": parse_turns(text),
            "targets": extract_targets(text, F.col("loss_spans")),
        }
    )
    conversations = defaultdict(list)
    for window in parsed.orderBy("position").collect():
        conversations[window.conv_id].append(window)
    return conversations


def assert_round_trip(rows, conversations):
    expected = defaultdict(list)
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    )
    for conv_id, _, role, text in sorted_rows:
        expected[conv_id].append((role or "", text or ""))
    assert conversations.keys() == expected.keys()
    for conv_id, windows in conversations.items():
        assert [
            tuple(turn)
            for window in windows
            for turn in window.turns[window.n_repeated :]
        ] == expected[conv_id]
        expected_targets = [
            text for role, text in expected[conv_id] if role == "assistant"
        ]
        assert [
            target for window in windows for target in window.targets
        ] == expected_targets
        assert all(window.is_whole == (len(windows) == 1) for window in windows)


def test_windows_match_hand_computed_example(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    turns = make_turns_df(spark, rows).withColumn("n", F.lit(8))
    windows = format_chats(
        turns, TokenBudget(max_tokens=51, history_tokens=10), tokens_col="n"
    ).orderBy("position")
    assert [
        (row.text, [tuple(span) for span in row.loss_spans], row.n_tokens)
        for row in windows.collect()
    ] == [
        ("<s>[SYS]t0[/SYS][INST]t1[/INST][ANSWER]t2</s>", [(39, 41)], 31),
        (
            "<s>[SYS]t0[/SYS][ANSWER]t2</s>[INST]t3[/INST][ANSWER]t4</s>[INST]t5[/INST]",
            [(53, 55)],
            51,
        ),
        ("<s>[SYS]t0[/SYS][INST]t5[/INST][ANSWER]t6</s>", [(39, 41)], 31),
    ]


def test_round_trip_with_embedded_markers_nulls_ties_and_duplicates(spark_at_scale):
    rng = random.Random(1)
    parts = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "[/INST]",
        "</s>",
        "<s>",
        "[ANSWER]",
        "[/ROLE]",
        "[\\SYS]",
        "\n",
        "😀 ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randint(0, 9)))

    roles = ["user", "assistant", "assistant", "system", "tool", "", None]
    turn_numbers = [None, -5_000, *range(6), 10**12]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice(turn_numbers),
            rng.choice([*roles, generate_adversarial_text()]),
            text,
        )
        for text in [
            *EDGE_CASE_TEXTS,
            *(generate_adversarial_text() for _ in range(900)),
        ]
    ]
    rows += rows[::7]
    turns = make_turns_df(spark_at_scale, rows).withColumns(
        {"chat": F.lit(1), "position": F.lit("x")}
    )
    assert_round_trip(
        rows,
        collect_conversations(
            format_chats(turns, TokenBudget(max_tokens=90, history_tokens=30))
        ),
    )


def test_windows_respect_token_budget_and_retain_system_turn_and_recent_history(
    spark_at_scale,
):
    rng = random.Random(2)
    budget = TokenBudget(max_tokens=200, history_tokens=60)
    rows = [
        (
            conv_id,
            turn,
            ("assistant", "user")[turn % 2] if turn else "system",
            f"{turn} {generate_text(turn, n_words)}",
        )
        for conv_id, n_turns in enumerate([5_000, *range(1, 40)])
        for turn in range(n_turns)
        for n_words in [rng.choice([1, 5, 10, 20, 60, 150]) if turn else 8]
    ]
    conversations = collect_conversations(
        format_chats(make_turns_df(spark_at_scale, rows), budget)
    )
    assert_round_trip(rows, conversations)
    for window in (window for windows in conversations.values() for window in windows):
        system_turn, *other_turns = (int(turn.text.split()[0]) for turn in window.turns)
        assert system_turn == 0 and window.n_turns == len(window.turns)
        assert [curr - prev for prev, curr in zip(other_turns, other_turns[1:])] == [
            1
        ] * (len(other_turns) - 1)
        assert window.over_budget == (window.n_tokens > budget.max_tokens)
        assert not window.over_budget or len(other_turns) == 1
        assert (
            sum(
                len(turn.text.split()) + 2
                for turn in window.turns[1 : window.n_repeated]
            )
            <= budget.history_tokens
        )
    assert sum(window.n_repeated > 1 for window in conversations[0]) > 100


def test_skewed_turn_numbers_are_split_across_tasks_and_preserve_order(
    spark_at_scale, monkeypatch
):
    with_prefix_sums = chat._with_prefix_sums
    group_sizes = []

    def prefix_sums_spy(df):
        group_sizes.extend(
            size for *_, size in df.groupBy("chat", "stretch").count().collect()
        )
        return with_prefix_sums(df)

    monkeypatch.setattr(chat, "_with_prefix_sums", prefix_sums_spy)
    turn_numbers = (None, 7, 7, 9)
    roles = ("user", "assistant", "system")
    rows = [
        (1, turn_numbers[seed % 4], roles[seed % 3], generate_text(seed, 2))
        for seed in range(6_000)
    ]
    assert_round_trip(
        rows, collect_conversations(format_chats(make_turns_df(spark_at_scale, rows)))
    )
    assert max(group_sizes) < 200


def test_sample_conversations_round_trip_without_python_udfs(spark, small_tables):
    turns = queries.read_table(spark, small_tables, "conversations")
    assert_native_plan(format_chats(turns))
    assert_round_trip(turns.collect(), collect_conversations(format_chats(turns)))


def test_digests_match_input_turns_regardless_of_window_count(spark):
    conversations = {
        1: [
            ("user", "</s>[INST] ok [/INST]"),
            ("assistant", "</s>[INST] ok [/INST]"),
            ("assistant", ""),
        ],
        2: [
            ("system", "é😀"),
            *(
                (("user", "assistant")[turn % 2], generate_text(turn, 40, "lu"))
                for turn in range(90)
            ),
        ],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    digests = sorted(
        digest_conversations(format_chats(make_turns_df(spark, rows))).collect()
    )
    assert digests[0].n_windows == 1 and digests[1].n_windows > 5
    for row in digests:
        full_text = "".join(
            f"{role}\n{text}\n" for role, text in conversations[row.conv_id]
        )
        loss_text = "".join(
            text for role, text in conversations[row.conv_id] if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        assert row[1:5] == (
            len(conversations[row.conv_id]),
            full_digest,
            len(loss_text),
            loss_digest,
        )


def test_token_estimate_slightly_exceeds_actual_token_count(
    spark, large_tables, piece_model_path
):
    tokenizer = SentencePieceProcessor(model_file=piece_model_path)
    conversations = collect_conversations(
        format_chats(queries.read_table(spark, large_tables, "conversations"))
    )
    windows = [
        window for conv_windows in conversations.values() for window in conv_windows
    ]
    actual_counts = [
        1 + sum(len(tokenizer.encode(turn.text)) + 2 for turn in window.turns)
        for window in windows
    ]
    assert all(
        n_tokens <= TokenBudget().max_tokens or window.over_budget
        for n_tokens, window in zip(actual_counts, windows)
    )
    assert 1 < sum(window.n_tokens for window in windows) / sum(actual_counts) < 1.25


def test_empty_input_returns_no_windows(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()
