"""Tests for counts, ratings and sketches computed from the behavior log."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adfunnel.domain import BRAND
from adfunnel.kernels.counters import count_frequent, empty_counters
from adfunnel.plans import behavior
from tests.support import (
    SimulatedCrash,
    explain_plan,
    collect_sorted_rows,
    run_sql_to_pandas,
    write_tables,
)


def make_actions(
    user_id: int | None, tag: str | None, count: int, item_id: int | None = 1
) -> list[tuple]:
    return [(user_id, 0, tag, item_id, item_id)] * count


def test_ratings_cap_each_action_count_at_twenty(spark, tmp_path):
    log = [
        row for tag in ("pv", "fav", "cart", "buy") for row in make_actions(1, tag, 21)
    ]
    log += (
        make_actions(2, "pv", 20)
        + make_actions(3, "pv", 19)
        + make_actions(3, "cart", 1)
        + make_actions(4, "PV", 5)
    )
    ratings = behavior.cate_ratings(spark, write_tables(tmp_path, behavior_log=log))
    assert explain_plan(ratings).count("Exchange") == 1
    assert collect_sorted_rows(ratings) == [
        (1, 1, 44.0),
        (2, 1, 4.0),
        (3, 1, 4.4),
        (4, 1, 0.0),
    ]


def test_count_tables_write_csv_with_header_and_require_overwrite_flag(
    spark, tmp_path, output
):
    # Synthetic log that deliberately includes missing values and an unknown tag.
    (tmp_path / "behavior_log.csv").write_text(
        "u,t,b,c,br\n1,5,pv,7,NULL\n1,6,pv,7,\n,6,zzz,,\n"
    )
    expected = [
        ("brand", None, None, None, None, None, None),
        ("brand", 1, None, 2, None, None, None),
        ("cate", None, None, None, None, None, None),
        ("cate", 1, 7, 2, None, None, None),
    ]
    args = (spark, str(tmp_path), output.folder)
    assert collect_sorted_rows(behavior.behavior_count_tables(*args)) == expected
    (csv_path,) = Path(behavior.count_table(output, BRAND).folders()[0]).glob("*.csv")
    assert csv_path.read_text().startswith("user_id,brand_id,pv,fav,cart,buy\n")
    with pytest.raises(FileExistsError):
        behavior.behavior_count_tables(*args)
    assert (
        collect_sorted_rows(behavior.behavior_count_tables(*args, overwrite=True))
        == expected
    )


def test_batches_merge_exactly_once_after_crash(
    spark, tmp_path, output, stop_before_commit
):
    logs_by_batch = {
        1: make_actions(1, "pv", 15)
        + make_actions(None, "buy", 1, None)
        + make_actions(2, "fav", 1),
        2: make_actions(1, "pv", 15)
        + make_actions(None, "buy", 2, None)
        + make_actions(3, None, 1),
    }

    def merge_batch(batch: int) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / f"day{batch}", behavior_log=logs_by_batch[batch]
        )
        return collect_sorted_rows(
            behavior.merge_new_behavior(spark, data_dir, output.folder, batch=batch)
        )

    first_result = merge_batch(1)
    stop_before_commit("cate_totals", 2)
    with pytest.raises(SimulatedCrash):
        merge_batch(2)
    assert merge_batch(1) == first_result
    assert merge_batch(2) == [
        (None, None, None, None, None, 3, 3.0, 2),
        (1, 1, 30, None, None, None, 4.0, 2),
        (2, 1, None, 1, None, None, 0.4, 1),
        (3, 1, None, None, None, None, 0.0, 2),
    ]
    assert merge_batch(2) == merge_batch(1)
    assert output.last_report("cate_totals") == {"batch": 1, "applied": False}


def test_approx_reach_is_close_to_distinct_user_count(spark, medium_data):
    exact = run_sql_to_pandas(
        medium_data,
        """SELECT kind, item_id, coalesce(btag, 'all') AS btag, count(*) AS n_actions,
                  count(DISTINCT user_id) AS true_users
           FROM behavior_log UNPIVOT (item_id FOR kind IN (cate_id AS 'cate', brand_id AS 'brand'))
           WHERE user_id IS NOT NULL AND btag IN ('pv', 'fav', 'cart', 'buy')
           GROUP BY kind, item_id, ROLLUP (btag)""",
    )
    estimated = behavior.approx_item_reach(spark, medium_data).toPandas()
    joined = exact.merge(estimated)
    assert len(joined) == len(exact) == len(estimated)
    assert (
        abs(joined.n_users - joined.true_users)
        <= np.maximum(2, 0.05 * joined.true_users)
    ).all()


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_heavy_hitters_are_within_error_bounds(spark, medium_data, share):
    exact = run_sql_to_pandas(
        medium_data,
        """SELECT kind, entity_id, count(*) AS n, sum(n) OVER (PARTITION BY kind)::BIGINT AS n_total
           FROM behavior_log UNPIVOT (entity_id FOR kind IN
               (user_id AS 'user', cate_id AS 'cate', brand_id AS 'brand'))
           GROUP BY kind, entity_id""",
    )
    estimated = behavior.approx_heavy_keys(spark, medium_data, share=share).toPandas()
    joined = exact.merge(estimated)
    assert len(joined) == len(estimated)
    assert (
        (joined.n >= share * joined.n_total).sum()
        == (exact.n >= share * exact.n_total).sum()
        > 0
    )
    assert (joined.n >= 0.8 * share * joined.n_total).all()
    assert (abs(joined.n - joined.n_actions) <= 0.2 * share * joined.n_total).all()


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(-5, 5), max_size=30), max_size=6), st.integers(1, 6)
)
def test_counters_never_overcount_and_have_bounded_undercount(batches, capacity):
    counters = empty_counters()
    for batch in batches:
        counters = count_frequent(counters, np.array(batch, np.int64), capacity)
    exact = Counter(sum(batches, []))
    estimated = dict(zip(*counters, strict=True))
    assert len(estimated) <= capacity
    for value, count in exact.items():
        assert (
            count - exact.total() / (capacity + 1) <= estimated.get(value, 0) <= count
        )
