"""Tests for the daily refresh and plain table publishing. All landing lines are synthetic."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from adfunnel.plans.ingest_sql import MERGED_CATALOGUE, TYPED_BEHAVIOR
from adfunnel.plans.publishing import publish_plain_tables
from adfunnel.plans.refresh import daily_refresh_run
from adfunnel.plans.shared_sql import RATING
from adfunnel.sources.keyed import open_table
from adfunnel.sources.tables import read_tables
from tests import by_hand
from tests.support import (
    SimulatedCrash,
    records_written,
    collect_sorted_rows,
    run_sql_to_pandas,
    write_tables,
)

ACTIVE_RATINGS = f"""
WITH delivered AS (FROM ({TYPED_BEHAVIOR}) SEMI JOIN cate_factors USING (cate_id))
SELECT user_id, cate_id AS item_id, {RATING} AS rating
FROM (FROM behavior_log UNION ALL BY NAME FROM delivered)
SEMI JOIN cate_factors USING (cate_id) SEMI JOIN delivered USING (user_id) GROUP BY 1, 2
"""


def test_refresh_ranks_active_user_categories_by_folded_in_factors(
    spark, medium_data, output
):
    rows = daily_refresh_run(spark, medium_data, output.folder).toArrow().to_pandas()
    cate_factors = run_sql_to_pandas(
        medium_data, "SELECT cate_id, vec::DOUBLE[] AS vec FROM cate_factors"
    )
    item_vecs = dict(zip(cate_factors.cate_id, cate_factors.vec, strict=True))
    user_vecs = by_hand.solve_factors(
        run_sql_to_pandas(medium_data, ACTIVE_RATINGS), "user_id", item_vecs
    )
    pools = (
        run_sql_to_pandas(medium_data, MERGED_CATALOGUE)
        .groupby("cate_id")
        .adgroup_id.agg(set)
    )
    assert set(rows.user_id) == user_vecs.keys()
    for user, user_rows in rows.sort_values("cate_rank").groupby("user_id"):
        scores = {
            item: user_vecs[user] @ vec
            for item, vec in item_vecs.items()
            if item in pools
        }
        top_items = sorted(scores, key=lambda item: (-round(scores[item], 6), item))[
            :10
        ]
        assert list(user_rows.cate_id) == top_items and np.allclose(
            user_rows.score, user_rows.cate_id.map(scores)
        )
        assert 0 < user_rows.adgroup_ids.map(len).sum() <= 500
    sampled = set()
    for row in rows.itertuples():
        pool = pools[row.cate_id]
        assert set(row.adgroup_ids) <= pool and row.pool_size == len(pool)
        sampled |= {(row.user_id, ad) for ad in row.adgroup_ids}

    store_names = "recall_sets", "user_factors"
    before, after = (
        read_tables(spark, folder, *store_names)
        for folder in (medium_data, output.folder)
    )
    assert collect_sorted_rows(after[0]) == sorted(
        sampled | set(collect_sorted_rows(before[0]))
    )
    old_factors, new_factors = (
        {user: vectors for user, *vectors in collect_sorted_rows(tables[1])}
        for tables in (before, after)
    )
    assert new_factors.keys() == old_factors.keys() | user_vecs.keys()
    for user, (cate_vec, brand_vec) in new_factors.items():
        assert cate_vec == (
            pytest.approx(user_vecs[user], abs=1e-5)
            if user in user_vecs
            else old_factors[user][0]
        )
        assert brand_vec == old_factors.get(user, [None, None])[1]


def test_deliveries_are_applied_exactly_once_after_crash(
    spark, tmp_path, output, stop_before_commit
):
    data_dir = write_tables(
        tmp_path / "saved",
        behavior_log=[(1, 0, "pv", 4, None), (3, 0, "pv", 4, None)],
        ad_feature=[(8, 4, 1, 1, 1, 1.0)],
        cate_factors=[(4, [1.0] * 10)],
        user_factors=[],
        recall_sets=[],
    )

    def run_refresh(*users: int) -> list[int]:
        lines = [(user, "behavior_log.csv", 2, f"{user},0,pv,4,") for user in users]
        landing_dir = write_tables(tmp_path / str(sum(users)), landing_lines=lines)
        result_df = daily_refresh_run(
            spark, data_dir, output.folder, landing_dir=landing_dir
        )
        return [row[0] for row in collect_sorted_rows(result_df)]

    stop_before_commit("refresh_draws", 1)
    with pytest.raises(SimulatedCrash):
        run_refresh(1)
    assert [run_refresh(2), run_refresh(1, 2)] == [[1, 2], []]
    counts_df = open_table(spark, output.path("refresh_counts")).read()
    assert collect_sorted_rows(counts_df.select("user_id", "pv")) == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(
        open_table(spark, output.path("recall_cate")).read()
    ) == [(1, "[4]"), (2, "[4]")]


def test_published_tables_are_portable_and_fully_replaced_on_overwrite(
    spark, tmp_path, output, stop_before_commit
):
    def write_inputs(*delivery_ids: int) -> str:
        return write_tables(
            tmp_path / "in",
            behavior_log=[(1, -1, "buy", None, 2), (1, None, "pv", None, 2)],
            raw_sample=[],
            landing_lines=[
                (n, "behavior_log.csv", 2, f"{n},86400,buy,3,2") for n in delivery_ids
            ],
        )

    stop_before_commit("logs/behavior_log", 3)
    with pytest.raises(SimulatedCrash):
        publish_plain_tables(spark, write_inputs(5, 6), output.folder)
    publish_plain_tables(spark, write_inputs(5, 6), output.folder)
    with pytest.raises(FileExistsError):
        publish_plain_tables(spark, write_inputs(6, 7), output.folder)
    totals_df = publish_plain_tables(
        spark, write_inputs(6, 7), output.folder, overwrite=True
    )
    assert collect_sorted_rows(totals_df) == [
        ("behavior_log", None, 1, 1, 0),
        ("behavior_log", -1, 1, 1, 1),
        ("behavior_log", 1, 3, 3, 3),
        ("brand_count", None, 4, 4, 4),
        ("cate_count", None, 4, 4, 4),
    ]
    published_dir = Path(output.path("published"))
    assert len(list(published_dir.glob("behavior_log/day_no=1/*.parquet"))) == 1
    counts = duckdb.sql(
        f"FROM '{published_dir}/cate_count/*.csv' WHERE user_id = 1"
    ).fetchall()
    assert counts == [(1, None, 1, None, None, 1)]


def test_new_candidates_are_stored_as_one_list_per_user(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "saved",
        behavior_log=[],
        ad_feature=[(ad, 4, 1, 1, 1, 1.0) for ad in range(20)],
        cate_factors=[(4, [1.0] * 10)],
        user_factors=[],
        recall_sets=[(1, 5)],
        landing_lines=[
            (1, "behavior_log.csv", 1 + user, f"{user},0,pv,4,") for user in (1, 2)
        ],
    )
    daily_refresh_run(spark, data_dir, output.folder)
    store = output.table("recall_sets")
    assert collect_sorted_rows(store.read()) == [
        (user, ad) for user in (1, 2) for ad in range(20)
    ]
    assert records_written(store.path) == 1 + 2


@pytest.mark.usefixtures("no_broadcast")
def test_existing_candidates_are_stored_as_one_list_per_user(spark, tmp_path, output):
    existing_candidates = [(user, ad) for user in (1, 3) for ad in range(100)]
    data_dir = write_tables(
        tmp_path / "saved",
        behavior_log=[],
        ad_feature=[(ad, 4, 1, 1, 1, 1.0) for ad in (99, 100)],
        cate_factors=[(4, [1.0] * 10)],
        user_factors=[],
        recall_sets=existing_candidates * 2,
        landing_lines=[(1, "behavior_log.csv", 2, "1,0,pv,4,")],
    )
    daily_refresh_run(spark, data_dir, output.folder)
    store = output.table("recall_sets")
    assert collect_sorted_rows(store.read()) == sorted([*existing_candidates, (1, 100)])
    assert records_written(store.path) == 2 + 1
