"""Tests for streaming job results, restart recovery and late-arriving files."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from adfunnel.domain import DAY, PLACEMENTS
from adfunnel.operators.click_model import ClickModel
from adfunnel.streaming import actions, answering, impressions, loading, results_sql
from adfunnel.streaming.runner import STATE_SETTINGS, read_stream, start_stream
from tests import by_hand
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    write_rows,
    write_tables,
)

PROFILE = (0, 0, 0, 0, None, 0, 0, None)

# Maps each job to its expected-result query and the last table it writes in a micro-batch.
JOBS = {
    actions.stream_ratings: (results_sql.CURRENT_RATINGS, "live_ratings"),
    actions.stream_top_categories: (
        results_sql.TOP_RATED_CATEGORIES,
        "live_top_categories",
    ),
    actions.stream_click_purchases: (results_sql.CLICK_PURCHASES, "click_purchases"),
    impressions.stream_placement_ctr: (results_sql.HOURLY_CLICKS, "placement_ctr"),
    impressions.stream_training_rows: (
        results_sql.DISTINCT_TRAINING_ROWS,
        "incomplete_rows",
    ),
    loading.stream_landing_ingest: (results_sql.LOADED_ROWS, "unknown_lines"),
    loading.stream_feature_store: (
        results_sql.FIRST_AND_LAST_DOCUMENTS,
        "write_history/keyless_writes",
    ),
    answering.serve_request_stream: (results_sql.RESPONSE_LISTS, "stream_rejections"),
}

# Queries for the expected contents of each quarantine table.
QUARANTINE_QUERIES = {
    "incomplete_rows": f"""SELECT DISTINCT user_id, adgroup_id, time_stamp, pid, clk FROM raw_sample
        EXCEPT SELECT user_id, adgroup_id, time_stamp, pid, clk
        FROM ({results_sql.DISTINCT_TRAINING_ROWS})""",
    "unknown_lines": """FROM landing_lines WHERE file_name NOT IN
        ('behavior_log.csv', 'raw_sample.csv', 'ad_feature.csv', 'user_profile.csv')""",
    "write_history/keyless_writes": """SELECT DISTINCT * FROM feature_writes
        WHERE adgroup_id IS NULL AND user_id IS NULL""",
    "stream_rejections": results_sql.REJECTED_REQUESTS,
}

parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


@parametrize_jobs
def test_stream_backfill_matches_batch_result(spark, small_data, output, job):
    expected_sql, table_name = JOBS[job]
    assert_same_table(
        job(spark, small_data, output.folder), run_sql(small_data, expected_sql)
    )
    assert output.table(table_name).version() >= 3
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


@parametrize_jobs
@pytest.mark.usefixtures("no_broadcast")
def test_rows_are_written_exactly_once_after_mid_batch_crash(
    spark, awkward_data, output, stop_before_commit, job
):
    expected_sql, table_name = JOBS[job]
    stop_before_commit(table_name, 2)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        job(spark, awkward_data, output.folder)
    assert_same_table(
        job(spark, awkward_data, output.folder), run_sql(awkward_data, expected_sql)
    )
    if table_name in QUARANTINE_QUERIES:
        expected = run_sql(awkward_data, QUARANTINE_QUERIES[table_name])
        assert_same_table(
            output.table(table_name).read().select(expected.column_names), expected
        )


def test_stream_started_with_one_file_reads_later_files_in_one_batch(
    spark, tmp_path, output
):
    def write_files(users: range) -> None:
        for user in users:
            write_rows(
                tmp_path / f"recall_sets.parquet/{user}.parquet",
                "recall_sets",
                [(user, 1)],
            )

    def process_batch(batch_df, batch_id: int) -> None:
        batch_sizes.append(batch_df.count())
        write_files(range(1, 51) if batch_id == 0 else range(0))

    batch_sizes = []
    write_files(range(1))
    stream = read_stream(output, str(tmp_path), "recall_sets")
    query = start_stream(stream, process_batch, output, "pace", "50 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [1, 50]


def test_batches_respect_byte_limit(spark, tmp_path, output):
    for n in range(4):
        path = tmp_path / f"landing_lines.parquet/{n}.parquet"
        write_rows(path, "landing_lines", [(n, "x", 1, "")])
    two_file_limit = (
        5 * (tmp_path / "landing_lines.parquet/0.parquet").stat().st_size // 2
    )
    loading.stream_landing_ingest(
        spark, str(tmp_path), output.folder, batch_bytes=two_file_limit
    )
    assert output.table("unknown_lines").version() == 2


def test_read_stream_rejects_modified_single_file_source(tmp_path, output):
    read_stream(output, write_tables(tmp_path, recall_sets=[(1, 1)]), "recall_sets")
    with pytest.raises(ValueError, match="has changed"):
        read_stream(
            output, write_tables(tmp_path, recall_sets=[(1, 1), (2, 2)]), "recall_sets"
        )


def test_clicks_and_purchases_match_regardless_of_arrival_order(
    spark, tmp_path, output
):
    data_dir = write_tables(tmp_path / "in", ad_feature=[(5, 9, 1, 1, 1, 1.0)])

    def ingest_events(
        file_name: str, clicks: list[tuple], purchases: list[tuple]
    ) -> list[tuple]:
        click_rows = [(user, time, 5, None, 0, 1) for user, time in clicks]
        purchase_rows = [(user, time, "buy", 9, None) for user, time in purchases]
        write_rows(
            Path(data_dir, "raw_sample.parquet", file_name), "raw_sample", click_rows
        )
        write_rows(
            Path(data_dir, "behavior_log.parquet", file_name),
            "behavior_log",
            purchase_rows,
        )
        matches_df = actions.stream_click_purchases(spark, data_dir, output.folder)
        return collect_sorted_rows(
            matches_df.select("user_id", "click_time", "buy_time")
        )

    assert ingest_events("first.parquet", [(1, -5)], [(2, DAY), (3, 10**9)]) == []
    late_matches = ingest_events(
        "late.parquet",
        [(1, -5), (2, 0), (2, -1)],
        [(1, -6), (1, -5), (1, DAY - 4), (2, DAY)],
    )
    assert late_matches == [(1, -5, -5), (2, 0, DAY)]
    assert output.table("clicks").read().count() == 3


def test_request_uses_release_active_at_event_time(
    spark, tmp_path, output, stop_before_commit
):
    request_times = [25, 5, 10, 19, 20, 30, 45]
    data_dir = write_tables(
        tmp_path / "in",
        ad_feature=[(ad, 1, 1, 1, 1, float(ad)) for ad in (1, 2, 3)],
        user_profile=[(7, *PROFILE)],
        recall_sets=[(7, 1), (7, 2)],
        ctr_models=[
            (n, 0.0, [0.0, 0.0, weight] + [0.0] * 15) for n, weight in ((1, -1), (2, 1))
        ],
        feature_writes=[(1, 15, 1, None, '{"price": 9}')],
        releases=[(9, 10, 1), (3, 20, 1), (4, 20, 2), (5, 30, 99), (6, 40, 2)],
        release_sets=[
            (7, 1, 3),
            (7, 3, 3),
            (7, 3, 3),
            (7, 2, 5),
            (7, None, 6),
            (7, 2, 77),
        ],
        ad_requests=[(time, time, 7, None, None, None) for time in request_times],
    )
    stop_before_commit("live_outcomes", 2)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        answering.stream_live_recommend(spark, data_dir, output.folder)
    outcomes_df = answering.stream_live_recommend(spark, data_dir, output.folder)
    assert collect_sorted_rows(
        outcomes_df.select("request_id", "release", "model_id", "adgroup_ids")
    ) == [
        (5, None, 2, [2, 1]),
        *[(time, 9, 1, [1, 2]) for time in (10, 19)],
        *[(time, 4, 2, [1, 3]) for time in (20, 25, 30)],
        (45, 6, 2, None),
    ]


def test_online_learning_recovers_true_weights_and_resumes_after_crash(
    spark, tmp_path, output, stop_before_commit
):
    rng = np.random.default_rng(0)
    prices = np.append(np.arange(0.0, 200, 5), 99999)
    ads = rng.integers(len(prices), size=30_000)
    placements = rng.integers(2, size=30_000)
    clicks = rng.random(30_000) < by_hand.probability(
        -1 + 0.8 * placements - 0.01 * prices[ads]
    )
    data_dir = write_tables(
        tmp_path,
        ad_feature=[(ad, 1, 1, 1, 1, price) for ad, price in enumerate(prices)],
        user_profile=[(7, *PROFILE)],
        raw_sample=[
            (7, 0, ad, PLACEMENTS[placement], None, int(clicked))
            for ad, placement, clicked in zip(ads, placements, clicks, strict=True)
        ],
        ctr_models=[(4, -2.0, [0.0, 0.0, -0.001] + [0.0] * 15)],
    )
    stop_before_commit("learned_ctr_models", 3)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        impressions.stream_ctr_learning(spark, data_dir, output.folder)
    models_df = impressions.stream_ctr_learning(spark, data_dir, output.folder)
    versions = models_df.orderBy("model_id").collect()
    assert [version.model_id for version in versions] == [4, 5, 6, 7]
    assert sum(version.n_rows for version in versions) == 30_000
    assert all(
        version.log_loss_after <= version.log_loss_before for version in versions[1:]
    )

    model = ClickModel.load(spark, output.path("learned_ctr_models"))
    assert model.model_id == 7
    assert model.weight_of("price") == pytest.approx(-0.01, rel=0.15)
    assert model.weights[1] - model.weights[0] == pytest.approx(0.8, rel=0.15)
