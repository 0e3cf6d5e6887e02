"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from itertools import takewhile

import pytest

from mealmile.llm.preferences import ChatTemplate, format_preferences
from tests.building import create_df, read_stored_table, collect_sorted_tuples
from tests.llm.corpora import collect_by_id, get_physical_plan, generate_text

CHATS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, part int, is_chosen int"
)
SHORT_TEMPLATE = ChatTemplate(
    start_marker="<<", after_role=":", end_marker=">>", after_turn=""
)


def create_chats_df(spark, rows):
    return create_df(spark, CHATS_SCHEMA, *((*row, 9, 9) for row in rows))


def render_chat(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_random_pairs_match_reference_rendering(spark, turns_per_part):
    rng = random.Random(1)

    def generate_turns(max_turns):
        roles = ["system", "user", "assistant"]
        texts = ["yes", "😀 é", generate_text(rng, 9)]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prefixes = [
        [("user", "Hello")] + generate_turns(500 if i == 0 else 4) for i in range(150)
    ]
    pairs = [
        (prefix + generate_turns(3), prefix + generate_turns(3)) for prefix in prefixes
    ]
    rows_per_side = (
        [
            (i, n, *turn)
            for i, pair in enumerate(pairs)
            for n, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    chat_dfs = [
        create_chats_df(spark, rng.sample(rows, len(rows))) for rows in rows_per_side
    ]
    result_df = format_preferences(*chat_dfs, turns_per_part=turns_per_part)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows = result_df.orderBy("part").collect()
    for i, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == i]
        common_prefix = [
            turn
            for turn, _ in takewhile(lambda turns: turns[0] == turns[1], zip(*pair))
        ]
        assert "".join(row.prompt for row in parts) == render_chat(common_prefix)
        assert sum(row.prompt_turns for row in parts) == len(common_prefix)
        assert {row.has_preference for row in parts} == {pair[0] != pair[1]}
        for side, chat in zip(("chosen", "rejected"), pair):
            completion = chat[len(common_prefix) :]
            trainable_texts = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert "".join(row[side] for row in parts) == render_chat(completion)
            assert trainable_texts == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_formats_edge_case_rows(strained_spark):
    long_text = "x" * 2_000_000
    shared_rows = [
        (1, 0, None, None),
        (1, None, "system", "s"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    shared_rows += [(None, 0, "user", "no id"), (4, 0, "user", long_text)]
    chosen = [
        *shared_rows,
        shared_rows[2],
        (1, 2, "assistant", ">>"),
        (2, 0, "assistant", "alone"),
    ]
    rejected = [*shared_rows, (1, 2, "assistant", None), (3, 0, "user", "")]
    result_df = format_preferences(
        create_chats_df(strained_spark, chosen),
        create_chats_df(strained_spark, rejected),
        SHORT_TEMPLATE,
    )
    prompt = "<<system:s>><<unknown:>><<user:a>><<user:b>>"
    assert collect_by_id(result_df, "conv_id") == {
        1: (
            1,
            0,
            True,
            4,
            prompt,
            "<<assistant:> >>>",
            "<<assistant:>>",
            [(12, 17)],
            [(12, 14)],
        ),
        2: (2, 0, True, 0, "", "<<assistant:alone>>", "", [(12, 19)], []),
        3: (3, 0, True, 0, "", "", "<<user:>>", [], []),
        4: (4, 0, False, 1, f"<<user:{long_text}>>", "", "", [], []),
    }


def test_turn_missing_from_one_side_ends_prompt_for_all_later_parts(spark):
    full_chat = [(1, turn, "user", "same") for turn in range(6)]
    tied_turns = [(2, 0, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b")]
    chosen = full_chat + tied_turns
    rejected = full_chat[:3] + full_chat[4:] + tied_turns[:2]
    result_df = format_preferences(
        create_chats_df(spark, chosen),
        create_chats_df(spark, rejected),
        turns_per_part=2,
    )
    expected = [(1, 0, 2), (1, 1, 1), (1, 2, 0), (2, 0, 1)]
    assert (
        collect_sorted_tuples(result_df, "conv_id", "part", "prompt_turns") == expected
    )


def test_text_column_is_scanned_and_shuffled_once(spark, data_dir):
    chosen_df = read_stored_table(spark, data_dir, "conversations")
    result_df = format_preferences(chosen_df, chosen_df.where("turn < 3"))
    result_df.collect()
    plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan
    assert len(re.findall(r"FileScan parquet \[[^\]]*text#", plan)) == 2


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            format_preferences(create_chats_df(spark, []), create_chats_df(spark, []))
        )
        == []
    )
