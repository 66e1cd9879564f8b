import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adfunnel.llm import jobs, jobs_sql, near_duplicates
from adfunnel.llm.components import connected_components
from adfunnel.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from adfunnel.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            roots if low == high else [low if root == high else root for root in roots]
        )
    return roots


def reference_duplicate_groups(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(x[n : n + 5]) for n in range(max(len(x) - 4, bool(x)))}
        for x in word_lists
    ]
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2)
        if first
        and 100 * len(first & second) >= threshold_percent * len(first | second)
    ]
    roots = reference_connected_components(len(texts), edges)
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(n_bands=200)
    text = generate_text(0, 1004)
    texts = pa.array([text, " ".join(text.split()[:704])])
    signatures = map(minhash.signature, minhash.shingle_sets(texts))
    first, second = (np.frombuffer(signature, "<u2") for signature in signatures)
    assert (first == second).mean() == pytest.approx(0.7, abs=0.05)


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(199, n) for n in range(100, 199)],
        (200, 200),
    ]
    edges_df = create_small_df(
        spark, [*edges, *edges[:5], (None, 3)], "src long, dst long"
    )
    expected = [
        (n, root)
        for n, root in enumerate(reference_connected_components(201, edges))
        if n != root
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


@pytest.mark.usefixtures("no_broadcast", "tiny_batches")
def test_groups_near_threshold_match_brute_force_with_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.choice([1, 2, 2, 2, 3]), rng)
        for _ in range(120)
    ]
    texts += [f"{generate_text(2, 80)} {generate_text(n, 25)}" for n in range(10, 40)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    words = [f"w{n}" for n in range(24)]
    texts += [" ".join(words[:length]) for length in (24, 21, 18)]
    texts += [
        *EDGE_CASE_TEXTS,
        "A",
        "Two\twords",
        "two  WORDS\n",
        "É",
        "é",
        generate_text(3, 20_000),
    ] * 2
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts), MinHash(85), block_shingles=20 * 512
    )
    assert collect_sorted_rows(groups) == reference_duplicate_groups(texts, 85)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the row count of the tiles passed to each ``_links`` call."""
    row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return row_counts


def test_large_near_duplicate_group_scales_linearly(spark, tile_rows):
    rng = random.Random(2)
    texts = [apply_random_edits(generate_text(1, 300), 1, rng) for _ in range(600)]
    groups = find_near_duplicate_groups(
        documents(spark, texts), block_shingles=20 * 512
    )
    assert {row[2] for row in collect_sorted_rows(groups)} == {0}
    assert sum(tile_rows) < 5 * len(texts)


def test_shared_boilerplate_scales_linearly_without_missing_duplicates(
    spark, tile_rows
):
    texts = [
        f"{generate_text(1, 150)} {generate_text(seed, 50)}" for seed in range(2, 600)
    ]
    texts += [f"{text} and more" for text in texts[:10]]
    groups = find_near_duplicate_groups(documents(spark, texts), block_shingles=2 * 512)
    assert collect_sorted_rows(groups) == reference_duplicate_groups(texts, 80)
    assert tile_rows[1] < 5 * len(texts)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    blank_rows = [(5, None, 0), (6, "", 0), (7, "", 0)]
    expected = [(None, third, 0), (1, first, 0), (1, second, 0), *blank_rows]
    duplicates = [
        (1, first, 0),
        (None, first, 0),
        (2, f"{first} more", 0),
        (3, second.upper(), 0),
    ]
    docs = create_small_df(
        spark, duplicates + expected, "doc_id long, text string, text_hash int"
    )
    assert sorted(collect_sorted_rows(drop_near_duplicates(docs)), key=str) == sorted(
        expected, key=str
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, jobs_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_table(jobs.near_duplicate_components(spark, medium_data), expected)
