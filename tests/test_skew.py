"""Tests for operator correctness and partition balance when a hot key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from adfunnel.operators.as_of import as_of_join
from adfunnel.operators.metrics import compute_click_metrics
from adfunnel.operators.ordering import number_rows, collect_top_n
from adfunnel.operators.samples import with_features
from adfunnel.operators.skew import SALT, Salting, lookup_join, prune_lookup_table
from adfunnel.session import create_small_df
from tests import by_hand
from tests.support import (
    assert_same_table,
    max_partition_rows,
    explain_plan,
    collect_sorted_rows,
)

N_ROWS = 30_000


def make_skewed_df(spark, hot_key: int | None):
    """Return a DataFrame in which a third of the rows are identical and keyed by `hot_key`."""
    is_hot = F.col("id") % 3 == 0
    key = F.when(is_hot, F.lit(hot_key)).otherwise(F.col("id") % 1000).alias("key")
    return spark.range(0, N_ROWS, 1, 24).select(
        key, F.when(~is_hot, F.col("id")).alias("value")
    )


@pytest.mark.parametrize("hot_key", [5, None])
def test_salting_splits_hot_key_with_identical_rows(spark, hot_key):
    fact_df = make_skewed_df(spark, hot_key)
    counts_df = (
        Salting.of(fact_df, ["key"]).scatter(fact_df).groupBy("key", SALT).count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < N_ROWS / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_join_matches_plain_join(spark, how):
    fact_df = make_skewed_df(spark, 5).union(
        create_small_df(spark, [(None, 1)], "key long, value long")
    )
    lookup_df = spark.range(800).selectExpr("id AS key", "-id AS detail")
    joined_df = lookup_join(fact_df, lookup_df, "key", how)
    assert SALT in explain_plan(joined_df)
    assert_same_table(joined_df, fact_df.join(lookup_df, "key", how))


def test_lookup_join_broadcasts_only_small_tables(spark):
    fact_df = make_skewed_df(spark, 5)
    assert "BroadcastHashJoin" in explain_plan(
        lookup_join(fact_df, spark.range(10).toDF("key"), "key", "left")
    )
    assert "Broadcast" not in explain_plan(
        lookup_join(fact_df, spark.range(10**9).toDF("key"), "key", "left")
    )


def test_lookup_table_is_pruned_only_for_small_batches(spark):
    batch_df = create_small_df(spark, [(5,), (5,), (-1,), (None,)], "key long")
    lookup_df = spark.range(2_000_000).selectExpr("id AS key", "-id AS detail")
    assert collect_sorted_rows(prune_lookup_table(batch_df, lookup_df, "key")) == [
        (5, -5)
    ]
    assert prune_lookup_table(lookup_df, lookup_df, "key") is lookup_df


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    fact_df = make_skewed_df(spark, 5)
    with pytest.raises(ValueError, match="full"):
        lookup_join(fact_df, fact_df, "key", "full")
    with pytest.raises(TypeError):
        lookup_join(fact_df, spark.range(3).selectExpr("int(id) AS key"), "key")


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_n_df = collect_top_n(
        make_skewed_df(spark, 5), ["key"], [F.desc("value")], 2, ["value"], "best"
    )
    assert "row_number(), 2, Partial" in explain_plan(top_n_df)
    assert collect_sorted_rows(
        top_n_df.where("key = 5").select("key", "best.value")
    ) == [(5, [29005, 27005])]


def test_rows_are_numbered_across_buckets(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 AS key", "id div 64 AS bucket")
    numbered_df = number_rows(df, ["key"], "bucket", ["id"], "position")
    assert collect_sorted_rows(numbered_df.select("id", "position")) == [
        (n, n // 2) for n in range(1000)
    ]


def test_as_of_join_forward_fills_across_periods(spark):
    events = [(1, time) for time in (-11, -10, 9, 10, 10, 55, 99, None)] + [
        (2, 50),
        (None, 50),
    ]
    changes = [(1, -10, "a"), (1, 10, "b"), (1, 10, "c"), (1, 56, "d")]
    changes += [(1, None, "x"), (None, 0, "y")]
    joined_df = as_of_join(
        create_small_df(spark, events, "key long, time_stamp long"),
        create_small_df(spark, changes, "key long, time_stamp long, value string"),
        "key",
        "value",
        period=10,
    )
    assert collect_sorted_rows(joined_df) == [
        (None, 50, None),
        (1, None, None),
        (1, -11, None),
        (1, -10, "a"),
        (1, 9, "a"),
        (1, 10, "c"),
        (1, 10, "c"),
        (1, 55, "c"),
        (1, 99, "d"),
        (2, 50, None),
    ]


def test_as_of_join_with_a_hot_key(spark):
    events_df = spark.range(N_ROWS).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id AS time_stamp"
    )
    changes_df = spark.range(50 * 30).selectExpr(
        "id % 50 AS key", "id div 50 * 1000 AS time_stamp"
    )
    joined_df = as_of_join(
        events_df, changes_df.withColumn("value", F.col("time_stamp")), "key", "value"
    )
    assert (
        joined_df.count()
        == joined_df.where("value = time_stamp div 1000 * 1000").count()
        == N_ROWS
    )


def test_auc_and_log_loss_match_reference_implementation(spark):
    df = spark.range(3000).selectExpr(
        "least(id % 7, 2) AS key",
        "double(pmod(hash(id), 200) - 100) * if(id % 7 = 1, 1e-9, 1e3) AS logit",
        "1 AS n_rows",
        "int(pmod(hash(id), 200) > pmod(hash(-id), 600)) AS n_clicks",
    )
    groups = dict(list(df.toPandas().groupby("key")))
    metrics = compute_click_metrics(df, ["key"]).collect()
    assert len(metrics) == len(groups)
    for row in metrics:
        group = groups[row.key]
        assert row.auc == pytest.approx(
            by_hand.auc(group.logit, group.n_clicks), abs=1e-12
        )
        assert row.log_loss == pytest.approx(
            by_hand.log_loss(group.logit, group.n_clicks)
        )


@pytest.mark.parametrize("n_rows", [20_000, 80_000])
@pytest.mark.usefixtures("no_broadcast", "tiny_tasks")
def test_lookup_join_partition_size_stays_bounded_as_fact_table_grows(spark, n_rows):
    fact_df = spark.range(n_rows).selectExpr("id % 5000 AS key", "id AS value")
    joined_df = lookup_join(fact_df, spark.range(5000).toDF("key"), "key")
    assert joined_df.count() == n_rows and max_partition_rows(joined_df) < 2000


@pytest.mark.parametrize("n_keys", [1, 50])
@pytest.mark.usefixtures("tiny_tasks")
def test_salted_group_size_stays_bounded_for_large_inputs(spark, n_keys):
    fact_df = spark.range(200_000).selectExpr(f"id % {n_keys} AS key", "id AS value")
    counts_df = (
        Salting.of(fact_df, ["key"]).scatter(fact_df).groupBy("key", SALT).count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 1000


@pytest.mark.usefixtures("no_broadcast", "tiny_tasks")
def test_with_features_joins_without_sorting(spark):
    df = make_skewed_df(spark, 5).selectExpr(
        "key AS adgroup_id", "value % 70 AS user_id"
    )
    ads_df = spark.range(900).selectExpr("id % 800 AS adgroup_id", "float(id) AS price")
    profiles_df = spark.range(60).selectExpr(
        "id AS user_id", "int(id % 7) AS age_level"
    )
    joined_df = with_features(df, ads_df, profiles_df)
    assert "Sort" not in explain_plan(joined_df)
    assert_same_table(
        joined_df, df.join(ads_df, "adgroup_id").join(profiles_df, "user_id")
    )
