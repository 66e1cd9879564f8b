"""Tests for the top-k search kernel and its Spark operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adfunnel.kernels.arrays import to_list_array
from adfunnel.kernels.top_scores import ItemBlock
from adfunnel.operators import nearest
from adfunnel.plans.recall import approx_top_brands
from adfunnel.plans.shared_sql import ranked_items
from tests.support import explain_plan, run_sql_to_pandas


def make_vectors_with_ties(seed: int, n_queries: int, n_items: int):
    """Generate discrete-valued vectors and per-query exclusion lists.

    The vectors have widely varying norms and include duplicates and zero vectors.
    """
    rng = np.random.default_rng(seed)
    queries = rng.integers(-2, 3, (n_queries, 3)).astype(float)
    items = rng.integers(-2, 3, (n_items, 3)) * rng.choice(
        [0, 0.25, 1, 8], (n_items, 1)
    )
    queries[0] = 0
    item_ids = rng.permutation(n_items) * 2**33 - 7
    exclusions = [
        rng.permutation(item_ids)[: rng.choice([0, 2, n_items])] for _ in queries
    ]
    return queries, item_ids, items, exclusions


def brute_force_top_k(queries, item_ids, items, exclusions, k):
    matches = []
    for scores, excluded_ids in zip(queries @ items.T, exclusions, strict=True):
        order = np.lexsort((item_ids, -scores))
        top_indices = order[~np.isin(item_ids[order], excluded_ids)][:k]
        matches.append(
            [{"item_id": item_ids[i], "score": scores[i]} for i in top_indices]
        )
    return matches


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 999),
    n_queries=st.sampled_from([1, 30, 300]),
    n_items=st.sampled_from([1, 4, 200, 3000]),
    k=st.integers(1, 12),
)
def test_kernel_matches_brute_force(seed, n_queries, n_items, k):
    queries, item_ids, items, exclusions = make_vectors_with_ties(
        seed, n_queries, n_items
    )
    block = ItemBlock(pa.table({"item_id": item_ids, "vec": to_list_array(items)}))
    result = block.best(queries, k, pa.array(exclusions, pa.list_(pa.int64())))
    assert result.to_pylist() == brute_force_top_k(
        queries, item_ids, items, exclusions, k
    )


@pytest.mark.parametrize("max_block_items", [1000, 30])
def test_broadcast_and_blocked_search_match_brute_force(
    spark, monkeypatch, max_block_items
):
    monkeypatch.setattr(nearest, "SHARD_QUERIES", 20)
    queries, item_ids, items, exclusions = make_vectors_with_ties(1, 50, 100)
    exclusion_query_ids = np.arange(50).repeat(
        [len(excluded_ids) for excluded_ids in exclusions]
    )
    input_dfs = [
        spark.createDataFrame(pa.table(columns))
        for columns in (
            {"query_id": np.arange(50), "vec": to_list_array(queries)},
            {"item_id": item_ids, "vec": to_list_array(items)},
            {"query_id": exclusion_query_ids, "item_id": np.concatenate(exclusions)},
        )
    ]
    result = nearest.find_exact_matches(
        *input_dfs[:2], 4, exclude=input_dfs[2], max_block_items=max_block_items
    )
    assert ("CoGroup" in explain_plan(result)) == (max_block_items < len(items))
    matches = result.toArrow().sort_by("query_id")["matches"].to_pylist()
    assert matches == brute_force_top_k(queries, item_ids, items, exclusions, 4)


def test_approx_top_brands_have_exact_scores_and_high_recall(spark, medium_data):
    result = (
        approx_top_brands(spark, medium_data)
        .toPandas()
        .sort_values(["user_id", "brand_rank"])
    )
    exact = run_sql_to_pandas(
        medium_data, f"WITH {ranked_items('brand')} FROM ranked_brand"
    )
    third_best_scores = exact[exact.brand_rank == 3].set_index("user_id").score
    joined = result.merge(exact, on=["user_id", "brand_id"], suffixes=("", "_true"))
    assert list(joined.brand_rank) == [1, 2, 3] * len(third_best_scores)
    assert np.allclose(joined.score, joined.score_true)
    assert (joined.groupby("user_id").brand_rank_true.diff().dropna() > 0).all()
    assert (joined.score >= joined.user_id.map(third_best_scores)).mean() >= 0.9


@pytest.mark.parametrize("equal_lengths", [False, True])
def test_approximate_search_maintains_recall_for_unsampled_queries(
    spark, equal_lengths
):
    rng = np.random.default_rng(0)
    queries, items = rng.normal(size=(6000, 10)), rng.normal(size=(8000, 10))
    if equal_lengths:
        items /= np.linalg.norm(items, axis=1, keepdims=True)
    result = nearest.find_approximate_matches(
        spark.createDataFrame(
            pa.table({"query_id": range(6000), "vec": to_list_array(queries)})
        ),
        spark.createDataFrame(
            pa.table({"item_id": range(8000), "vec": to_list_array(items)})
        ),
        3,
    )
    scores = (
        result.select("query_id", "matches.score")
        .toArrow()
        .sort_by("query_id")["score"]
    )
    third_best_scores = np.array(
        [np.partition(items @ query, -3)[-3] for query in queries]
    )
    assert (
        0.9
        <= (np.stack(scores.to_numpy()) >= third_best_scores[:, None] - 1e-9).mean()
        < 1
    )
