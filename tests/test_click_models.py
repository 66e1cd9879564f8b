"""Tests for click model training, tuning and persistence, using fully converged reference fits."""

import duckdb
import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array

from adfunnel.domain import DAY, PLACEMENTS, TEST_CUTOFF
from adfunnel.operators.click_model import ClickModel, fit_click_model
from adfunnel.operators.encoding import SERVING_LAYOUT, FeatureLayout
from adfunnel.operators.labels import LabelDictionary
from adfunnel.operators.samples import has_label, with_encodable_features
from adfunnel.plans import click_data, click_data_sql, click_models
from adfunnel.plans.shared_sql import RATING
from adfunnel.session import create_small_df
from tests import by_hand
from tests.support import assert_same_table, run_sql, run_sql_to_pandas, write_tables

CLICK_TABLES = ("raw_sample", "ad_feature", "user_profile")


def test_training_from_csv_converges_to_minimum_loss(
    spark, medium_data, tmp_path, output
):
    for name in CLICK_TABLES:
        duckdb.read_parquet(f"{medium_data}/{name}.parquet").write_csv(
            f"{tmp_path}/{name}.csv"
        )
    coefficients = click_models.ctr_model_train(
        spark, str(tmp_path), output.folder
    ).toPandas()
    samples, features = by_hand.load_samples(medium_data)
    train_mask = samples.time_stamp <= TEST_CUTOFF
    weights = coefficients.set_index("feature").weight
    logits = weights["intercept"] + features @ weights[features.columns]
    min_loss = by_hand.log_loss(
        by_hand.fit_logits(features, samples.clk, train_mask)[train_mask],
        samples.clk[train_mask],
    )
    assert by_hand.log_loss(
        logits[train_mask], samples.clk[train_mask]
    ) == pytest.approx(min_loss, rel=0.002)
    assert list(coefficients.slot) == list(range(-1, len(coefficients) - 1))
    assert list(coefficients.feature[:3]) == [
        "intercept",
        *[f"pid={pid}" for pid in PLACEMENTS],
    ]
    assert set(coefficients.n_train) == {train_mask.sum()}

    n_dropped = len(run_sql_to_pandas(medium_data, "FROM raw_sample")) - len(samples)
    assert output.last_report("ctr_model")["n_dropped"] == n_dropped
    saved_model = ClickModel.load(spark, output.path("ctr_model"))
    assert dict(
        zip(saved_model.layout.slots, saved_model.weights, strict=True)
    ) == dict(weights[1:])
    with pytest.raises(FileExistsError):
        click_models.ctr_model_train(spark, medium_data, output.folder)


@pytest.mark.usefixtures("no_broadcast")
def test_holdout_predictions_match_converged_fit(spark, awkward_data):
    samples, features = by_hand.load_samples(awkward_data)
    train_mask = samples.time_stamp <= TEST_CUTOFF
    samples["expected"] = by_hand.probability(
        by_hand.fit_logits(features, samples.clk, train_mask)
    )
    key_columns = ["user_id", "adgroup_id", "time_stamp", "pid", "clk"]
    expected = samples[~train_mask].sort_values(key_columns, ignore_index=True)
    predicted = click_models.ctr_holdout_predictions(spark, awkward_data).toPandas()
    predicted = predicted.sort_values(key_columns, ignore_index=True)
    assert predicted[key_columns].equals(expected[key_columns])
    assert abs(predicted.probability - expected.expected).mean() < 0.003


def test_penalty_search_matches_reference_fits_and_saves_best_model(
    spark, awkward_data, output
):
    trials = click_models.ctr_penalty_search(
        spark, awkward_data, output.folder
    ).collect()
    samples, features = by_hand.load_samples(awkward_data)
    train_mask = samples.time_stamp <= TEST_CUTOFF - DAY
    validation_mask = ~train_mask & (samples.time_stamp <= TEST_CUTOFF)
    assert [trial.penalty for trial in trials] == [0.001, 0.01, 0.1, 1.0]
    for trial in trials:
        logits = by_hand.fit_logits(features, samples.clk, train_mask, trial.penalty)
        losses = [
            by_hand.log_loss(logits[mask], samples.clk[mask])
            for mask in (train_mask, validation_mask)
        ]
        assert (trial.n_train, trial.n_valid) == (
            train_mask.sum(),
            validation_mask.sum(),
        )
        assert [trial.train_log_loss, trial.valid_log_loss] == pytest.approx(
            losses, rel=1e-5
        )
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert best_trial.valid_log_loss == min(trial.valid_log_loss for trial in trials)
    assert output.table("ctr_model").manifest().info["penalty"] == best_trial.penalty


def assert_matches_converged_fit(
    result, samples, features, train_mask, test_mask
) -> None:
    logits = by_hand.fit_logits(features, samples.clk, train_mask)
    assert (result.n_train, result.n_test) == (train_mask.sum(), test_mask.sum())
    min_loss = by_hand.log_loss(logits[train_mask], samples.clk[train_mask])
    assert result.train_log_loss == pytest.approx(min_loss, rel=0.002)
    assert result.test_auc == pytest.approx(
        by_hand.auc(logits[test_mask], samples.clk[test_mask]), abs=0.02
    )


def test_backtest_retrains_at_each_daily_cutoff(spark, medium_data):
    results = click_models.ctr_rolling_backtest(spark, medium_data).collect()
    samples, features = by_hand.load_samples(medium_data)
    assert sorted(result.cutoff for result in results) == [
        1494431986,
        1494518386,
        1494604786,
    ]
    for result in results:
        train_mask = samples.time_stamp <= result.cutoff
        test_mask = ~train_mask & (samples.time_stamp <= result.cutoff + DAY)
        assert result.test_clicks == samples.clk[test_mask].sum()
        assert_matches_converged_fit(result, samples, features, train_mask, test_mask)


def test_affinity_variant_adds_historical_rating_features(spark, medium_data):
    variants = click_models.ctr_model_with_affinity(spark, medium_data).collect()
    results = {row.variant: row for row in variants}
    samples, features = by_hand.load_samples(medium_data)
    train_mask = samples.time_stamp <= TEST_CUTOFF
    assert_matches_converged_fit(
        results["base"], samples, features, train_mask, ~train_mask
    )
    for id_column in ("cate_id", "brand_id"):
        history_sql = f"""SELECT user_id, {id_column}, {RATING} AS rating FROM behavior_log
            WHERE time_stamp < 1494000000 AND user_id IS NOT NULL AND {id_column} IS NOT NULL
                GROUP BY 1, 2"""
        features[id_column] = samples.merge(
            run_sql_to_pandas(medium_data, history_sql), how="left"
        ).rating.fillna(0)
    assert_matches_converged_fit(
        results["affinity"], samples, features, train_mask, ~train_mask
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [([], 0.5), ([(1.0, 9, 0)], 0.0), ([(1.0, 9, 9)], 1.0), ([(1.0, 8, 2)], 0.25)],
    ids=["no rows", "no clicks", "only clicks", "constant feature"],
)
def test_degenerate_samples_produce_finite_coefficients(spark, cells, expected):
    df = create_small_df(spark, cells, "price float, n_rows long, n_clicks long")
    empty_labels = create_small_df(
        spark, [], "feature string, label string, label_index int"
    )
    model = fit_click_model(df, LabelDictionary(empty_labels, {}, {}, ("price",)))
    assert model.weights == (0.0,) and np.isfinite(model.intercept)
    assert by_hand.probability(model.intercept) == pytest.approx(expected, abs=1e-6)


def test_label_order_is_saved_with_dictionaries_and_training_sets(
    spark, awkward_data, output
):
    labels = click_data.label_dictionary(spark, awkward_data, output.folder).toPandas()
    training_set = click_data.ctr_training_set(spark, awkward_data, output.folder)
    version = output.table("click_samples").manifest().info["labels_version"]
    saved_labels = LabelDictionary.load(
        spark, output.path("click_sample_labels"), version
    )
    assert_same_table(
        LabelDictionary.load(spark, output.path("label_dictionary")).rows,
        saved_labels.rows,
    )
    assert saved_labels.sizes == dict(labels.feature.value_counts())
    assert len(training_set.first().features) == saved_labels.n_slots == 7 + len(labels)


@pytest.fixture(scope="module")
def many_labels(tmp_path_factory) -> str:
    """Write synthetic data with 12,000 junk placements (100 with samples) and 50 spending levels."""
    junk_rows = [(None, 1, 1, f"junk {n}", 1, 0) for n in range(12_000)]
    impressions = [
        (n % 50, 1, 1, f"junk {n}", 0, int(repeat <= n % 3))
        for n in range(100)
        for repeat in range(4)
    ]
    return write_tables(
        tmp_path_factory.mktemp("labels"),
        raw_sample=junk_rows + impressions,
        ad_feature=[(1, 1, 1, 1, 1, 2.0)],
        user_profile=[
            (user_id, 1, 1, 1, 1, user_id, 1, 0, None) for user_id in range(50)
        ],
        recall_sets=[(user_id, 1) for user_id in range(50)],
        ad_requests=[(user_id, 1, user_id, None, None, None) for user_id in range(50)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_high_cardinality_labels_are_indexed_and_encoded(spark, many_labels):
    labels = click_data.label_dictionary(spark, many_labels)
    assert_same_table(labels, run_sql(many_labels, click_data_sql.LABEL_DICTIONARY))
    samples = click_data.ctr_training_set(spark, many_labels).toArrow()
    vectors = np.stack(samples["features"].to_numpy())
    assert vectors.shape == (400, 7 + 12_000 + 50 + 1)
    assert vectors[:, :12_000].sum(axis=0).tolist() == [4] * 100 + [0] * 11_900


def test_saved_weight_count_must_match_layout():
    record = {"model_id": 4, "intercept": 0.0, "weights": [0.0] * 18}
    assert ClickModel.from_record(record).layout == SERVING_LAYOUT
    with pytest.raises(ValueError, match="18 weights"):
        ClickModel.from_record(record | {"weights": [0.0] * 17})


def test_vector_and_logit_agree_on_edge_case_labels(spark):
    layout = FeatureLayout({"pid": ["it's", "a\\${b}", ""]}, ("pid", "price"))
    model = ClickModel(layout, 0.5, [0.0, 1.0, 2.0, 1e-5])
    rows = [("a\\${b}", 2.0), ("", float("nan")), ("unknown", 1.0)]
    df = model.with_logit(create_small_df(spark, rows, "pid string, price float"))
    assert df.select(layout.vector(), "logit").collect() == [
        ([0.0, 1.0, 0.0, 2.0], pytest.approx(1.50002, abs=1e-12)),
        ([0.0, 0.0, 1.0, -1.0], pytest.approx(2.49999, abs=1e-12)),
        ([0.0, 0.0, 0.0, 1.0], None),
    ]


def test_loaded_mllib_model_matches_mllib_predictions(spark, small_data, tmp_path):
    samples = with_encodable_features(
        *click_data.read_click_inputs(spark, small_data), SERVING_LAYOUT
    )
    samples = samples.where(has_label()).withColumn(
        "features", array_to_vector(SERVING_LAYOUT.vector())
    )
    mllib_model = LogisticRegression(labelCol="clk", maxIter=3).fit(samples)
    mllib_model.save(str(tmp_path / "model"))
    mllib_predictions = mllib_model.transform(samples).withColumn(
        "theirs", vector_to_array("probability")[1]
    )
    scored = ClickModel.load(spark, str(tmp_path / "model")).with_probability(
        mllib_predictions
    )
    probabilities = np.array(scored.select("probability", "theirs").collect())
    assert np.allclose(probabilities[:, 0], probabilities[:, 1], rtol=1e-12)
