import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adfunnel.llm import jobs
from adfunnel.llm.decontamination import drop_contaminated, with_leaks
from adfunnel.llm.kernels.edit_matching import (
    FuzzyMatcher,
    build_character_masks,
    substring_distance,
)
from adfunnel.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_column, documents, generate_text
from tests.support import explain_plan, collect_sorted_rows

# Synthetic benchmark items.
RIVER_QUESTION = "Which river runs through the old town, and where does it end?"
TRAIN_SPEED_QUESTION = "A train leaves at nine and travels 240 km in three hours."
BENCHMARK_ITEMS = [
    (1, RIVER_QUESTION),
    (1, RIVER_QUESTION),
    (2, TRAIN_SPEED_QUESTION),
    (3, None),
    (4, " ?! "),
    (None, "zebra quartz jinx"),
]


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    masks = build_character_masks(f"cab{pattern}ab")
    assert substring_distance(
        masks, 3, 3 + len(pattern), text
    ) == reference_edit_distance(pattern, text)


def test_fuzzy_matcher_finds_all_matches_with_minimum_distance():
    rng = random.Random(0)
    patterns = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(25)]
    max_edits = [len(pattern) // 4 for pattern in patterns]
    matcher = FuzzyMatcher(patterns, max_edits)
    for _ in range(150):
        original = rng.choice(patterns)
        edited = [
            rng.choices([x, "", "a", x + "b"], [12, 1, 1, 1])[0] for x in original
        ]
        text = "".join([*rng.choices("abc", k=rng.randint(0, 9)), *edited])
        distances = enumerate(
            reference_edit_distance(pattern, text) for pattern in patterns
        )
        assert matcher.find(text) == {n: d for n, d in distances if d <= max_edits[n]}


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_detects_edited_benchmark_items_at_any_position(spark, block_chars):
    texts = [
        f"{generate_text(1, 40_000)} {RIVER_QUESTION.upper().replace(' ', ' ***  ')}",
        f"{TRAIN_SPEED_QUESTION.replace('240', '310').replace('nine', 'nin')} {generate_text(2, 50)} {RIVER_QUESTION}",
        RIVER_QUESTION[:35],
        "Zebra, quartz - jinx",
        *EDGE_CASE_TEXTS,
    ]
    benchmark = create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    result = with_leaks(documents(spark, texts), benchmark, block_chars=block_chars)
    actual = [
        [tuple(leak.values()) for leak in leaks]
        for leaks in collect_column(result, "leaks")
    ]
    assert actual == [[(1, 0)], [(1, 0), (2, 3)], [], [(None, 0)]] + [[]] * len(
        EDGE_CASE_TEXTS
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    conflicting_columns = dict.fromkeys(["leaks", "doc", "row"], F.lit(7))
    docs = documents(spark, [None, TRAIN_SPEED_QUESTION, "clean"]).withColumns(
        conflicting_columns
    )
    benchmark = create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    clean_docs = drop_contaminated(docs.union(docs), benchmark)
    assert (
        collect_sorted_rows(clean_docs)
        == [(0, None, 7, 7, 7)] * 2 + [(2, "clean", 7, 7, 7)] * 2
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()


def test_job_flags_verbatim_items_without_shuffle(spark, medium_data):
    items = pq.read_table(f"{medium_data}/benchmark.parquet")["text"].to_pylist()
    texts = (
        pq.read_table(f"{medium_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        any(item.upper() in text for item in items) for text in map(str.upper, texts)
    ]
    result = jobs.benchmark_leaks(spark, medium_data)
    assert "Exchange" not in explain_plan(result)
    assert any(expected) and collect_column(result, "contaminated") == expected
