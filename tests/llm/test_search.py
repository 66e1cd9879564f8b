import math

import numpy as np
import pyarrow as pa
import pytest

from adfunnel.llm import jobs, jobs_sql, search
from adfunnel.llm.kernels import max_score
from adfunnel.session import create_small_df
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def to_sparse_table(matrix: np.ndarray, ids: np.ndarray) -> pa.Table:
    terms = [np.flatnonzero(row) for row in matrix]
    list_type = pa.list_(pa.int64())
    weights = [row[row != 0] for row in matrix]
    columns = [ids, pa.array(terms, list_type), pa.array(weights, list_type)]
    return pa.table(columns, ["id", "terms", "weights"])


def brute_force_top_k(
    matrix: np.ndarray, ids: np.ndarray, n_queries: int, k: int
) -> list[tuple]:
    rows = []
    for query_id, scores in zip(ids, matrix[:n_queries] @ matrix.T, strict=False):
        top_indices = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        rows += [
            (query_id, rank, ids[n], scores[n])
            for rank, n in enumerate(top_indices, start=1)
        ]
    return sorted(rows)


def random_vectors(
    n: int, low: int, high: int, density: float
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(n)
    matrix = rng.integers(low, high, (n, 24)) * (rng.random((n, 24)) < density)
    return matrix, rng.permutation(n) - 5


@pytest.mark.parametrize(
    "weights", [(-90, 90, 1.0), (0, 50, 0.2), (-2, 3, 0.1), (-5, 0, 0.01)]
)
def test_search_shard_matches_brute_force(weights):
    matrix, ids = random_vectors(4000, *weights)
    vectors = to_sparse_table(matrix, ids)
    result = max_score.search_shard(vectors[:40], vectors, 5, skip_own_id=True)
    expected = [
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in brute_force_top_k(matrix, ids, 40, 5)
    ]
    assert sorted(zip(*result.to_pydict().values(), strict=True)) == sorted(expected)


def test_non_essential_terms_are_probed_only_for_competitive_documents(monkeypatch):
    matrix = np.column_stack([np.ones(1000, int), 100 * (np.arange(1000) < 3)])
    segment = max_score.Segment(to_sparse_table(matrix, np.arange(1000)))
    probe_sizes = []
    original_probe = segment._probe
    monkeypatch.setattr(
        segment,
        "_probe",
        lambda n, x: probe_sizes.append(len(x)) or original_probe(n, x),
    )
    ids, scores = segment.search(np.array([0, 1]), np.array([1, 1]), threshold=50)
    assert (ids.tolist(), scores.tolist(), probe_sizes) == ([0, 1, 2], [101] * 3, [3])


def test_search_shard_raises_on_potential_score_overflow():
    vectors = to_sparse_table(np.full((2, 2), 2**31), np.arange(2))
    with pytest.raises(OverflowError):
        max_score.search_shard(vectors, vectors, 1, skip_own_id=False)


def test_top_k_across_shards_and_query_blocks_matches_brute_force(spark):
    matrix, ids = random_vectors(300, -3, 4, 0.5)
    matrix[::3] = matrix[0]
    vectors = to_sparse_table(matrix, ids)
    queries = spark.createDataFrame(vectors[:90])
    docs = spark.createDataFrame(vectors)
    result = search.search_top_k(
        queries, docs.union(docs), 4, skip_own_id=True, block_rows=64
    )
    assert collect_sorted_rows(result) == brute_force_top_k(matrix, ids, 90, 4)


def test_search_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf]]
    vectors = [[0.5, -0.001], *invalid_vectors, [], [0.25], [-1.0, 0.0, 9.0]]
    rows = [(n, vector, "clash") for n, vector in [*enumerate(vectors), (None, [1.0])]]
    dense_df = create_small_df(spark, rows, "n long, v array<float>, id string")
    sparse_df = search.quantize_vectors(dense_df, "n", "v")
    result = search.search_top_k(
        sparse_df.filter("id = 0"), sparse_df, 5, skip_own_id=True
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 6, 128 * 64),
        (0, 2, 5, 0),
        (0, 3, 7, -128 * 256),
    ]
    assert search.search_top_k(sparse_df, sparse_df.limit(0), 5).isEmpty()
    assert search.search_top_k(sparse_df.limit(0), sparse_df, 5).isEmpty()


def test_job_matches_reference_sql(spark, small_data):
    expected = run_sql(small_data, jobs_sql.NEAREST_EMBEDDINGS)
    assert_same_table(jobs.nearest_embeddings(spark, small_data), expected)
