"""Tests for input tables, versioned tables, keyed stores and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adfunnel.session import create_small_df
from adfunnel.sources import keyed, versioned
from adfunnel.sources.scratch import checkpoint_root, materialize
from adfunnel.sources.tables import validate_table_schemas, read_table
from adfunnel.streaming.runner import read_stream
from tests.support import (
    SimulatedCrash,
    collect_sorted_rows,
    sum_scan_metric,
    count_shuffled_rows,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "key long, value long")


def test_csv_maps_columns_by_position_and_nulls_malformed_fields(spark, tmp_path):
    # Synthetic file with intentionally malformed fields.
    (tmp_path / "ad_feature.csv").write_text(
        "a,b,c,d,e,f\n1,2,NULL,4.5,5000000000,3.5\n2,,3,4,5,abc\n"
    )
    validate_table_schemas(spark, str(tmp_path), "ad_feature")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "ad_feature")) == [
        (1, 2, None, None, 5_000_000_000, 3.5),
        (2, None, 3, 4, 5, None),
    ]


def test_schema_validation_reports_all_errors(spark, tmp_path):
    pq.write_table(pa.table({"user_id": ["7"]}), tmp_path / "recall_sets.parquet")
    (tmp_path / "ad_feature.csv").write_text("a,b\n1,2\n")
    error_pattern = "user_id is string.*adgroup_id is missing.*2 fields instead of 6"
    with pytest.raises(ValueError, match=error_pattern):
        validate_table_schemas(spark, str(tmp_path), "recall_sets", "ad_feature")
    with pytest.raises(FileNotFoundError, match="raw_sample"):
        validate_table_schemas(spark, str(tmp_path), "raw_sample")


def test_int32_ids_are_widened(spark, tmp_path):
    int32_ids = pa.array([7], pa.int32())
    pq.write_table(
        pa.table({"user_id": int32_ids, "adgroup_id": int32_ids}),
        tmp_path / "recall_sets.parquet",
    )
    validate_table_schemas(spark, str(tmp_path), "recall_sets")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "recall_sets")) == [
        (7, 7)
    ]


def test_reads_have_snapshot_isolation(output, pairs):
    table = output.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs((1, 1)))
    snapshot_df = table.read()
    table.replace(pairs((2, 2)))
    table.append(pairs((3, 3)))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(version=1))
        == [(1, 1)]
    )
    assert collect_sorted_rows(table.read()) == [(2, 2), (3, 3)]
    assert (table.version(), len(table.folders()), len(table.obsolete_folders())) == (
        3,
        2,
        1,
    )


def test_batch_appends_are_idempotent_in_any_order(output, pairs):
    table = output.table("t")
    applied = [
        table.append(pairs((batch_id, 0)), batch_id)
        for batch_id in (0, 1, 1, 5, 3, 5, 0)
    ]
    assert applied == [True, True, False, True, True, False, False]
    assert [key for key, _ in collect_sorted_rows(table.read())] == [0, 1, 3, 5]


def test_crash_before_commit_leaves_table_unchanged(output, pairs, stop_before_commit):
    table = output.keyed("t", "key")
    table.upsert(pairs((1, 1)), batch=0)
    stop_before_commit("t", 2)
    with pytest.raises(SimulatedCrash):
        table.upsert(pairs((1, 2)), batch=1)
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert table.upsert(pairs((1, 2)), batch=1)
    assert collect_sorted_rows(table.read()) == [(1, 2)]


def test_append_rejects_schema_mismatch(output, pairs):
    table = output.table("t")
    table.append(pairs((1, 1)))
    with pytest.raises(ValueError, match="holds struct<key:bigint,value:bigint>"):
        table.append(pairs((1, 1)).drop("value"))


def test_upsert_overwrites_and_insert_absent_skips_existing_keys(output, pairs):
    table = output.keyed("t", "key")
    table.upsert(pairs((1, 10), (2, 20), (None, 30)))
    table.upsert(pairs((2, None), (None, 31), (3, 32)))
    table.insert_absent(pairs((1, 0), (3, 0), (None, 0), (4, 40)))
    table.upsert(pairs((3, 33)))
    assert collect_sorted_rows(table.read()) == [
        (None, 31),
        (1, 10),
        (2, None),
        (3, 33),
        (4, 40),
    ]
    assert collect_sorted_rows(table.read_keys(pairs((3, 0), (4, 0), (9, 0)))) == [
        (3, 33),
        (4, 40),
    ]


def test_merge_combines_with_stored_rows_and_patches_are_compacted(
    output, pairs, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PATCHES", 2)
    table = output.keyed("t", "key")
    for batch_id in (0, 1, 2, 2, 3):
        table.merge(
            pairs((None, 1), (batch_id, 1)),
            lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        (None, 4),
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert len(table.manifest().patches) == 1


def test_small_patches_are_compacted_without_rewriting_table(
    spark, output, pairs, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PATCHES", 2)
    table = output.keyed("t", "key")
    table.upsert(spark.range(50_000).selectExpr("id AS key", "id AS value"))
    base_segments = table.manifest().segments
    table.upsert(pairs((0, 7), (1, 7)))
    table.upsert(pairs((1, None)))
    assert (table.manifest().segments, len(table.manifest().patches)) == (
        base_segments,
        1,
    )
    assert collect_sorted_rows(table.read().filter("key < 3")) == [
        (0, 7),
        (1, None),
        (2, 2),
    ]


@pytest.mark.usefixtures("tiny_buckets")
def test_operations_on_few_keys_avoid_full_table_scan(
    spark, output, pairs, written_frames, monkeypatch
):
    table = output.keyed("t", "key")
    table.upsert(
        spark.range(-1, 100_000).selectExpr("nullif(id, -1) AS key", "id AS value")
    )
    n_files = len(table.read().inputFiles())
    table.merge(
        pairs((7, 1)), lambda df: df.groupBy("key").agg(F.sum("value").alias("value"))
    )
    assert n_files > 20 and sum_scan_metric(written_frames["t"], "numFiles") == 1
    table.insert_absent(pairs((8, 0), (None, 0), (-5, 0)))
    assert sum_scan_metric(written_frames["t"]) < 10_000

    keys_df = pairs((7, 0), (8, 0), (None, 0), (-5, 0))
    expected = [(None, -1), (-5, 0), (7, 8), (8, 8)]
    assert collect_sorted_rows(table.read_keys(keys_df)) == expected
    assert table.read_keys(pairs()).isEmpty() and table.read().count() == 100_002
    monkeypatch.setattr(keyed, "MAX_NAMED_KEYS", 2)
    assert collect_sorted_rows(table.read_keys(keys_df)) == expected


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_appended_segments_are_compacted(output, pairs, monkeypatch, partition_by):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 3)
    table = output.table("t", partition_by=partition_by)
    for batch_id in [*range(8), 2]:
        table.append(pairs((batch_id % 2, batch_id)), batch_id, {"last": batch_id})
        assert len(table.folders()) < 3
    assert collect_sorted_rows(table.read().select("value")) == [
        (batch_id,) for batch_id in range(8)
    ]
    assert table.manifest().info == {"last": 7}


def test_read_stream_rejects_job_output_table(spark, output):
    output.publish(
        "recall_sets", create_small_df(spark, [(1, 2)], "user_id long, adgroup_id long")
    )
    assert collect_sorted_rows(read_table(spark, output.folder, "recall_sets")) == [
        (1, 2)
    ]
    with pytest.raises(ValueError, match="arriving files"):
        read_stream(output, output.folder, "recall_sets")


def test_last_report_returns_most_recent(output):
    assert output.last_report("load") == {}
    for n_rows in range(11):
        output.report("load", n_rows=n_rows)
    assert output.last_report("load") == {"n_rows": 10}


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    (file_path,) = materialize(pairs((1, 2)), "pairs").inputFiles()
    assert checkpoint_root(spark).removeprefix("file:") in file_path


def test_checkpoint_dir_is_required_unless_session_is_local():
    def make_fake_session(master: str) -> SimpleNamespace:
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            setCheckpointDir=checkpoint_dirs.append,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
        )
        return SimpleNamespace(sparkContext=context, conf={})

    assert Path(checkpoint_root(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(make_fake_session("yarn"))


def test_incremental_read_filters_old_rows_before_shuffle(spark, output):
    table = output.keyed("counts", "key")
    table.upsert(spark.range(1000).selectExpr("id AS key", "0 AS day"))
    assert collect_sorted_rows(table.read_above("day", 0)) == []
    for day, n_keys in ((1, 500), (2, 3), (3, 2)):
        table.upsert(spark.range(n_keys).selectExpr("id AS key", f"{day} AS day"))
    assert collect_sorted_rows(table.read_above("day", 1)) == [(0, 3), (1, 3), (2, 2)]
    assert count_shuffled_rows(table.read_above("day", 1)) <= 5
