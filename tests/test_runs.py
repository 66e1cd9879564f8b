"""Tests for end-to-end pipeline runs and the CLI."""

import inspect
from pathlib import Path

import numpy as np
import pytest

from adfunnel import cli
from adfunnel.domain import PLACEMENTS
from adfunnel.plans import runs
from adfunnel.plans.ingest import ad_catalog_merge
from adfunnel.plans.recall import ad_recall_by_category
from tests.support import write_tables


def test_pipeline_reruns_when_inputs_or_settings_change(output, tmp_path):
    calls = []

    def stage() -> None:
        calls.append(1)

    def run_pipeline(seed: int) -> int:
        runs.Run(output, str(tmp_path), ["recall_sets"], seed=seed).stages(stage)
        return len(calls)

    write_tables(tmp_path, recall_sets=[(1, 1)])
    assert [run_pipeline(seed=1), run_pipeline(seed=1), run_pipeline(seed=2)] == [
        1,
        1,
        2,
    ]
    write_tables(tmp_path, recall_sets=[(1, 1), (2, 2)])
    assert run_pipeline(seed=2) == 3


def test_pipeline_validates_inputs_before_writing(spark, tmp_path, output):
    write_tables(tmp_path, behavior_log=[(1, 1, "pv", 1, 1)])
    (tmp_path / "ad_feature.csv").write_text("adgroup_id\n1\n")
    with pytest.raises(ValueError, match="ad_feature"):
        runs.offline_recall_run(spark, str(tmp_path), output.folder)
    assert not Path(output.folder).exists()


def test_every_job_is_a_documented_command():
    for name, job in cli.get_jobs().items():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        assert name in cli.build_parser().format_help()


def test_cli_runs_job(spark, awkward_data, tmp_path):
    request_args = ["--user-id", "7", "--pid", PLACEMENTS[1], "--n", "3"]
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "recommend_for_user",
            "--data-dir",
            awkward_data,
            *request_args,
            "--result",
            result_path,
        ]
    )
    assert sorted(spark.read.parquet(result_path).toPandas().ad_rank) == [1, 2, 3]
