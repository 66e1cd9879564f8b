"""Tests for candidate sampling and the stores written by the recall jobs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from adfunnel.domain import CATEGORY, LOG_END
from adfunnel.plans import recall
from adfunnel.plans.recall_quality import recall_hit_rate
from adfunnel.plans.shared_sql import ranked_items
from adfunnel.session import create_small_df
from adfunnel.sources.tables import read_table
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    records_written,
    collect_sorted_rows,
    sum_scan_metric,
    run_sql_to_pandas,
    write_tables,
)


def expected_top_pools(data_dir: str, kind: str):
    """Return each user's top 10 pools with their scores and ads, plus the user's stored ads."""
    ranked_cte = ranked_items(kind, f"{kind}_id IN (SELECT {kind}_id FROM ad_feature)")
    return run_sql_to_pandas(
        data_dir,
        f"""WITH {ranked_cte}
        SELECT user_id, {kind}_rank, {kind}_id, score AS true_score, pool,
               coalesce(held, []) AS held
        FROM ranked_{kind}
        JOIN (SELECT {kind}_id, list(adgroup_id) AS pool FROM ad_feature GROUP BY 1)
            USING ({kind}_id)
        LEFT JOIN (SELECT user_id, list(adgroup_id) AS held FROM recall_sets GROUP BY 1)
            USING (user_id)
        WHERE {kind}_rank <= 10 ORDER BY user_id, {kind}_rank""",
    )


@pytest.fixture(scope="module")
def one_large_pool(tmp_path_factory) -> str:
    """Write a dataset of 300 users who share a top category containing 1300 ads."""
    return write_tables(
        tmp_path_factory.mktemp("pool"),
        user_factors=[(user, [1.0] * 10, None) for user in range(300)],
        cate_factors=[(1, [1.0] * 10), (2, [0.5] * 10)],
        ad_feature=[(ad, 1 if ad < 1300 else 2, 1, 1, 1, 1.0) for ad in range(1310)],
        recall_sets=[],
    )


@pytest.mark.parametrize(
    ("job", "kind"),
    [(recall.ad_recall_by_category, "cate"), (recall.ad_recall_by_brand, "brand")],
)
def test_recall_samples_top_pools_and_merges_into_store(
    spark, medium_data, output, job, kind
):
    sampled_df = job(spark, medium_data, output.folder)
    expected = expected_top_pools(medium_data, kind)
    rows = expected.merge(sampled_df.toPandas())
    assert len(rows) == len(expected) == sampled_df.count()
    for row in rows.itertuples():
        assert list(row.adgroup_ids) == sorted(set(row.adgroup_ids) & set(row.pool))
        assert row.pool_size == len(row.pool)
        assert row.n_new == len(set(row.adgroup_ids) - set(row.held))
    lengths = rows.adgroup_ids.map(len)
    assert (
        rows.n_draws == 500 - (lengths.groupby(rows.user_id).cumsum() - lengths)
    ).all()
    assert (lengths <= rows.n_draws).all()
    expected_total = (
        rows.pool_size * (1 - (1 - 1 / rows.pool_size) ** rows.n_draws)
    ).sum()
    assert abs(lengths.sum() - expected_total) <= 4 * expected_total**0.5

    stored = set(
        run_sql_to_pandas(medium_data, "FROM recall_sets").itertuples(
            index=False, name=None
        )
    )
    candidates = set(
        collect_sorted_rows(sampled_df.select("user_id", F.explode("adgroup_ids")))
    )
    assert collect_sorted_rows(recall.candidate_store(output).read()) == sorted(
        stored | candidates
    )


@pytest.mark.usefixtures("no_broadcast")
def test_seeded_recall_is_deterministic_across_row_order_and_crashes(
    spark, awkward_data, output, tmp_path, stop_before_commit
):
    first_df = recall.ad_recall_by_category(spark, awkward_data, output.folder, seed=1)
    candidates = collect_sorted_rows(recall.candidate_store(output).read())
    reversed_tables = {
        name: rows[::-1] for name, rows in make_edge_case_tables().items()
    }
    reversed_dir = write_tables(tmp_path, **reversed_tables)
    stop_before_commit("recall_sets", 2)
    with pytest.raises(SimulatedCrash):
        recall.ad_recall_by_category(spark, reversed_dir, output.folder, seed=2)
    assert_same_table(
        recall.ad_recall_by_category(spark, reversed_dir, output.folder, seed=1),
        first_df,
    )
    assert collect_sorted_rows(recall.candidate_store(output).read()) == candidates

    recall.ad_recall_by_category(spark, awkward_data, output.folder, seed=2)
    merged = collect_sorted_rows(recall.candidate_store(output).read())
    assert set(candidates) < set(merged) and len(merged) == len(set(merged))


def test_full_quota_takes_whole_pools_until_quota_is_reached(spark, awkward_data):
    expected = expected_top_pools(awkward_data, "cate")
    sizes = expected.pool.map(len)
    expected["n_ads"] = np.minimum(
        sizes, 500 - (sizes.groupby(expected.user_id).cumsum() - sizes)
    )
    expected = expected[expected.n_ads > 0]
    actual = recall.ad_recall_full_quota(spark, awkward_data).toPandas()
    rows = expected.merge(actual)
    assert len(rows) == len(expected) == len(actual)
    assert np.allclose(rows.score, rows.true_score)
    for row in rows.itertuples():
        assert list(row.adgroup_ids) == sorted(set(row.adgroup_ids) & set(row.pool))
        assert len(row.adgroup_ids) == row.n_ads


@pytest.mark.parametrize(
    "job", [recall.ad_recall_by_category, recall.ad_recall_full_quota]
)
def test_ads_are_sampled_uniformly_within_pool(spark, one_large_pool, job):
    samples = job(spark, one_large_pool).where("cate_rank = 1").toPandas().adgroup_ids
    assert samples.map(tuple).nunique() == 300
    counts = np.bincount(np.concatenate(samples), minlength=1300)
    probability = counts.mean() / 300
    assert counts.var() == pytest.approx(300 * probability * (1 - probability), rel=0.2)


def test_top_categories_upsert_replaces_lists_and_keeps_other_users(
    spark, awkward_data, output
):
    existing_df = create_small_df(
        spark, [(7, "[1]"), (424242, "[2]")], "user_id long, cate_ids string"
    )
    recall.top_items_store(output, CATEGORY).upsert(existing_df)
    top_categories = dict(
        collect_sorted_rows(
            recall.top_categories_store(spark, awkward_data, output.folder)
        )
    )
    assert top_categories[424242] == "[2]" and top_categories[7].count(",") == 4
    assert (
        dict(
            collect_sorted_rows(
                recall.top_categories_store(spark, awkward_data, output.folder)
            )
        )
        == top_categories
    )
    report = output.last_report("recall_cate")
    assert (report["n_users"], len(report["preview"])) == (len(top_categories), 10)


def test_candidate_merge_is_idempotent(spark, awkward_data, output):
    first_df = recall.candidate_set_merge(spark, awkward_data, output.folder)
    assert_same_table(
        recall.candidate_set_merge(spark, awkward_data, output.folder), first_df
    )


def test_stored_candidates_are_deduplicated(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        user_factors=[(1, [1.0] * 10, None)],
        cate_factors=[(4, [1.0] * 10)],
        ad_feature=[(8, 4, 1, 1, 1, 1.0), (9, 4, 1, 1, 1, 1.0)],
        recall_sets=[(1, 8), (1, 8)],
        raw_sample=[(1, LOG_END, 8, None, 0, 1)],
    )
    assert (
        recall.ad_recall_by_category(spark, data_dir, output.folder).first().n_new == 1
    )
    assert collect_sorted_rows(recall.candidate_store(output).read()) == [
        (1, 8),
        (1, 9),
    ]
    assert collect_sorted_rows(recall_hit_rate(spark, data_dir)) == [(4, 1, 1, 1, 1.0)]


@pytest.mark.usefixtures("tiny_tasks", "tiny_buckets")
def test_merge_writes_each_candidate_set_once_to_its_bucket(
    spark, one_large_pool, tmp_path, output
):
    data_dirs = f"{write_tables(tmp_path, brand_factors=[])},{one_large_pool}"
    assert (
        recall.candidate_set_merge(spark, data_dirs, output.folder).count() == 300 * 500
    )
    assert records_written(output.folder) == 2 * 300
    user_df = recall.candidate_store(output).read_keys(
        create_small_df(spark, [(7,)], "user_id long")
    )
    assert sum_scan_metric(user_df, "numFiles") == 1
    assert collect_sorted_rows(user_df) == [(7, ad) for ad in range(500)]
