"""Compare preference pair formatting with a pure Python reference. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import groupby, product, takewhile

import pytest

from starloom.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import create_partitioned_df
from tests.support import collect_sorted

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate("<", ">", "|", "\n")


def render(turns) -> str:
    return "".join(f"<{role}>{text}|\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_prompt_completions_and_masks(spark, turns_per_row):
    rng = random.Random(0)

    def generate_turns() -> list[tuple]:
        return rng.choices(
            list(product(["user", "assistant"], ["yes", "😀 no", ""])),
            k=rng.randint(0, 6),
        )

    def create_turns_df(conversations, step: int):
        rows = [
            (n, step * index, *turn)
            for n, turns in enumerate(conversations)
            for index, turn in enumerate(turns)
        ]
        return create_partitioned_df(spark, rows, SCHEMA)

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(80))
    ]
    input_dfs = map(create_turns_df, zip(*pairs), (1, 10))
    formatted_rows = (
        format_preferences(*input_dfs, TEMPLATE, turns_per_row)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert {row.conv_id for row in formatted_rows} == {
        n for n, pair in enumerate(pairs) if any(pair)
    }
    for conv_id, group in groupby(formatted_rows, lambda row: row.conv_id):
        parts, prefix_length = list(group), len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(*pairs[conv_id])))
        )
        assert sum(part.prompt_turns for part in parts) == prefix_length
        assert "".join(part.prompt for part in parts) == render(
            pairs[conv_id][0][:prefix_length]
        )
        for side, turns in zip(("chosen", "rejected"), pairs[conv_id]):
            assert "".join(part[side] for part in parts) == render(
                turns[prefix_length:]
            )
            loss_spans = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text}|"
                for role, text in turns[prefix_length:]
                if role == "assistant"
            ]


def test_handles_null_duplicate_and_unpaired_turns(spark):
    question = (None, 0, None, "q")
    chosen_df = create_partitioned_df(
        spark,
        [question, question, (None, None, "assistant", None), (2, 0, "user", "alone")],
        SCHEMA,
    )
    rejected_df = create_partitioned_df(
        spark, [question, (None, 1, "user", "b"), (None, 1, "user", "a")], SCHEMA
    )
    formatted_df = format_preferences(
        chosen_df.selectExpr("*", "1 AS side", "2 AS part"), rejected_df, TEMPLATE
    )
    assert collect_sorted(formatted_df, "conv_id", "prompt", "chosen", "rejected") == [
        (None, "<>q|\n", "<assistant>|\n", "<user>a|\n<user>b|\n"),
        (2, "", "<user>alone|\n", ""),
    ]


def test_handles_empty_input(spark):
    assert format_preferences(
        create_partitioned_df(spark, [], SCHEMA),
        create_partitioned_df(spark, [], SCHEMA),
    ).isEmpty()
