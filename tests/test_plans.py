"""Tests for the query plan properties that keep jobs efficient on large inputs."""

import pytest
from pyspark.sql import DataFrameWriter
from adfunnel.plans import click_data, click_quality, recall
from tests.support import explain_plan


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]
    return scan


def test_calibration_pushes_down_time_filter_and_prunes_columns(spark, small_data):
    plan = explain_plan(click_quality.ctr_calibration(spark, small_data), "formatted")
    assert "GreaterThan(time_stamp,1494604786)" in find_table_scan(plan, "raw_sample")
    assert "nonclk" not in find_table_scan(plan, "raw_sample")
    assert "struct<adgroup_id:bigint,price:float>" in find_table_scan(
        plan, "ad_feature"
    )


def test_impression_scoring_avoids_shuffle_when_feature_tables_are_small(
    spark, small_data
):
    assert "hashpartitioning" not in explain_plan(
        click_quality.score_impressions(spark, small_data)
    )


def test_sampled_ads_are_not_shuffled_when_catalog_is_small(spark, small_data):
    plan = explain_plan(recall.ad_recall_full_quota(spark, small_data))
    assert "Exchange" not in plan.partition("MapInArrow")[0]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "job",
    [
        click_data.impression_history_features,
        click_data.impression_price_as_of,
        click_data.sample_outer_join,
        recall.top_unseen_categories,
    ],
)
def test_large_tables_use_only_equi_joins(spark, small_data, job):
    plan = explain_plan(job(spark, small_data))
    for node in ("Broadcast", "CartesianProduct", "SinglePartition", "BatchEvalPython"):
        assert node not in plan


def test_training_set_writes_split_partitions_without_sorting(
    spark, small_data, output, monkeypatch
):
    partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda writer, columns: partition_columns.extend(columns)
        or original_partition_by(writer, columns),
    )
    samples = click_data.ctr_training_set(spark, small_data, output.folder)
    partition_dirs = {path.split("/")[-2] for path in samples.inputFiles()}
    assert (
        partition_dirs == {"data_split=train", "data_split=test"}
        and not partition_columns
    )
    all_train = click_data.ctr_training_set(
        spark, small_data, output.folder, cutoff=2**62
    )
    assert (
        all_train.filter("data_split = 'train'").count()
        == all_train.count()
        == samples.count()
    )
