"""Tests for preference pair formatting. All conversations are synthetic."""

import pytest
from pyspark.sql import functions as F

from adfunnel.llm.preferences import ChatTemplate, format_preferences
from adfunnel.session import create_small_df
from tests.support import explain_plan

SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("<", ":", ">", "|")
TEXT_COLUMNS = ("prompt", "chosen", "rejected")


def make_conversation(
    conv_id: int, texts: list[str], first_turn: int = 0
) -> list[tuple]:
    roles = ["user", "assistant"]
    return [
        (conv_id, first_turn + n, roles[n % 2], text) for n, text in enumerate(texts)
    ]


def collect_formatted_pairs(
    spark, chosen: list[tuple], rejected: list[tuple], *format_args
) -> list[dict]:
    conflicting_columns = dict.fromkeys(["side", "piece", "chosen", "rank"], F.lit(1))
    input_dfs = [
        create_small_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
        for rows in (chosen, rejected)
    ]
    pairs = format_preferences(*input_dfs, *format_args)
    assert "Python" not in explain_plan(pairs) and "Arrow" not in explain_plan(pairs)
    return pairs.orderBy("conv_id", "piece").toArrow().to_pylist()


def extract_loss_spans(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_prompt_is_common_prefix_and_loss_mask_covers_only_assistant_turns(spark):
    chosen = make_conversation(
        1, ["Hi", "Hello", "2+2?", "4 😀<|im_end|>", "Thanks", "Bye"]
    )
    rejected = make_conversation(
        1, ["Hi", "Hello", "2+2?", "5", "Thanks"], first_turn=10
    )
    (row,) = collect_formatted_pairs(spark, chosen[::-1], rejected)
    assert row["prompt"] == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row["rejected"] == (
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert extract_loss_spans(row, "chosen") == [
        "4 😀<|im_end|><|im_end|>",
        "Bye<|im_end|>",
    ]
    assert extract_loss_spans(row, "rejected") == ["5<|im_end|>"]
    assert [row[f"n_{column}_turns"] for column in TEXT_COLUMNS] == [3, 3, 2]


def test_formats_edge_case_pairs(spark):
    long_text = "x" * 500_000
    chosen = (
        2 * make_conversation(1, ["a"])
        + make_conversation(2, ["a", long_text])
        + make_conversation(3, ["a"])
    )
    rejected = [
        *make_conversation(1, ["a"]),
        *make_conversation(2, ["a"]),
        (None, 0, "user", "lost"),
    ]
    chosen += [(4, None, None, "last"), (4, 0, "user", None)]
    rejected += [(4, 0, "assistant", None)]
    assert [
        [row[column] for column in TEXT_COLUMNS]
        for row in collect_formatted_pairs(spark, chosen, rejected, COMPACT_TEMPLATE)
    ] == [
        ["<user:a>|", "", ""],
        ["<user:a>|", f"<assistant:{long_text}>|", ""],
        ["", "<user:a>|", ""],
        ["", "<user:>|<unknown:last>|", "<assistant:>|"],
    ]
    assert collect_formatted_pairs(spark, [], []) == []


def test_messages_with_tied_turn_numbers_are_retained_in_deterministic_order(spark):
    tied_messages = [(1, 0, "user", text) for text in "abcde"]
    (row,) = collect_formatted_pairs(spark, tied_messages, tied_messages[::-1])
    assert row["n_prompt_turns"] == 5


@pytest.mark.parametrize("turns_per_row", [4, 300])
def test_concatenated_chunks_match_unchunked_pairs(spark, turns_per_row):
    texts = [f"text {n}" for n in range(330)]
    prefix_lengths = [0, 4, 9, 301, 330]
    chosen = [row for n in prefix_lengths for row in make_conversation(n, texts)]
    rejected = [
        row
        for n in prefix_lengths
        for row in make_conversation(n, [*texts[:n], "no", *texts[n + 1 :]])
    ]
    chunks = collect_formatted_pairs(
        spark, chosen, rejected, COMPACT_TEMPLATE, turns_per_row
    )
    assert (
        max(row["n_prompt_turns"] + row["n_chosen_turns"] for row in chunks)
        == turns_per_row
    )
    for full_pair in collect_formatted_pairs(spark, chosen, rejected, COMPACT_TEMPLATE):
        pair_chunks = [row for row in chunks if row["conv_id"] == full_pair["conv_id"]]
        assert full_pair["n_prompt_turns"] == full_pair["conv_id"]
        assert all(
            "".join(row[column] for row in pair_chunks) == full_pair[column]
            for column in TEXT_COLUMNS
        )
        assert [
            span for row in pair_chunks for span in extract_loss_spans(row, "chosen")
        ] == extract_loss_spans(full_pair, "chosen")
