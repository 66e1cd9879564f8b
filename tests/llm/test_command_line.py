from adfunnel import cli
from adfunnel.llm.__main__ import COMMANDS, OPTION_HELP


def test_cli_runs_corpus_job(spark, small_data, tmp_path):
    options = [
        "--data-dir",
        small_data,
        "--n-shards",
        "3",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["shard_assignments", *options], COMMANDS, OPTION_HELP)
    assert (
        spark.read.parquet(f"{tmp_path}/result").select("shard").distinct().count() == 3
    )
