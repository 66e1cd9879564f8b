"""Tests for alternating least squares (ALS) and the jobs that use it."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from adfunnel.domain import CATEGORY, ITEM_KINDS
from adfunnel.operators import als
from adfunnel.operators.als import FactorTrainer, FitSettings
from adfunnel.operators.factors import FactorModel, get_model_table
from adfunnel.operators.ratings import ratings_from_log
from adfunnel.plans import factor_models
from adfunnel.plans.behavior import behavior_count_tables
from adfunnel.plans.recall import top_categories_store
from adfunnel.sources.scratch import materialize
from adfunnel.sources.tables import read_table
from tests import by_hand
from tests.support import (
    SimulatedCrash,
    executed_nodes,
    run_sql_to_pandas,
    write_tables,
)


def vectors(df, key_column: str, value_column: str = "vec") -> dict:
    return {row[key_column]: np.array(row[value_column]) for row in df.collect()}


def assert_same_vectors(actual: dict, expected: dict, tolerance: float = 1e-7) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert actual[key] == pytest.approx(vector, abs=tolerance)


def load_initial_factors(data_dir: str, ratings_pdf) -> dict:
    factors_pdf = run_sql_to_pandas(
        data_dir, "SELECT cate_id, vec::DOUBLE[] AS vec FROM cate_factors"
    )
    factors_by_id = dict(zip(factors_pdf.cate_id, factors_pdf.vec, strict=True))
    return {
        item_id: factors_by_id.get(item_id, np.zeros(10))
        for item_id in ratings_pdf.item_id.unique()
    }


@pytest.mark.parametrize("implicit", [False, True], ids=["explicit", "implicit"])
@pytest.mark.parametrize(
    "broadcast_limit", [als.MAX_TASK_VALUES, 0], ids=["few", "many"]
)
@pytest.mark.usefixtures("tiny_batches")
def test_als_iterations_match_per_vector_regression(
    spark, awkward_data, monkeypatch, implicit, broadcast_limit
):
    monkeypatch.setattr(als, "PART_RATINGS", 15)
    ratings = ratings_from_log(
        read_table(spark, awkward_data, "behavior_log"), CATEGORY
    )
    initial_factors = FactorModel.in_service(spark, awkward_data, CATEGORY).items
    settings = FitSettings(iterations=2, implicit=implicit)
    model = FactorTrainer(ratings, max_task_values=broadcast_limit).fit(
        settings, initial_factors
    )

    ratings_pdf = by_hand.ratings(awkward_data)
    user_factors, item_factors = by_hand.fit_als(
        ratings_pdf,
        load_initial_factors(awkward_data, ratings_pdf),
        2,
        implicit=implicit,
    )
    assert_same_vectors(vectors(model.users, "user_id"), user_factors)
    assert_same_vectors(vectors(model.items, "item_id"), item_factors)
    assert vectors(model.items, "item_id", "n_ratings") == dict(
        ratings_pdf.item_id.value_counts()
    )
    assert vectors(model.users, "user_id", "n_ratings") == dict(
        ratings_pdf.user_id.value_counts()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_blocked_iteration_shuffles_factors_but_not_ratings(spark, awkward_data):
    ratings = ratings_from_log(
        read_table(spark, awkward_data, "behavior_log"), CATEGORY
    )
    user_factors = (
        ratings.select("user_id")
        .distinct()
        .selectExpr("user_id", "array(1D, 2D) AS vec")
    )
    with als.RatingBlocks.of(ratings, "item_id").in_place() as blocks:
        result = blocks.meet(
            materialize(user_factors, "users"), FitSettings(n_factors=2), 0.0
        )
        nodes = [name for name, _ in executed_nodes(result)]
    assert sum("Exchange hashpartitioning(block" in name for name in nodes) == 1
    assert sum("InMemoryTableScan" in name for name in nodes) == 1


def test_training_scans_log_once(spark, awkward_data, monkeypatch):
    log = read_table(spark, awkward_data, "behavior_log")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        factor_models, "read_table", lambda *_: log.mapInArrow(count_rows, log.schema)
    )
    factor_models.brand_model_train(spark, awkward_data).collect()
    assert rows_read.value == log.count()


@pytest.mark.parametrize("kind", ["cate", "brand"])
def test_training_converges_and_beats_mean_baseline(spark, small_data, kind):
    factors = getattr(factor_models, f"{kind}_model_train")(spark, small_data)
    user_factors, item_factors = (
        vectors(factors.where(factors.side == side), "entity_id", "factors")
        for side in ("user", "item")
    )
    ratings_pdf = by_hand.ratings(small_data, kind)
    assert (user_factors.keys(), item_factors.keys()) == (
        set(ratings_pdf.user_id),
        set(ratings_pdf.item_id),
    )
    errors, objective = by_hand.errors_and_objective(
        ratings_pdf, user_factors, item_factors
    )
    _, next_objective = by_hand.errors_and_objective(
        ratings_pdf, *by_hand.fit_als(ratings_pdf, item_factors, 1)
    )
    assert next_objective > 0.98 * objective
    assert by_hand.root_mean_square(errors) < ratings_pdf.rating.std()


def test_seeded_training_is_reproducible_from_stored_counts(
    spark, awkward_data, output
):
    def train_item_factors(**options) -> dict:
        factors = factor_models.cate_model_train(
            spark, awkward_data, output.folder, seed=3, **options
        )
        return vectors(factors.where("side = 'item'"), "entity_id", "factors")

    factors_from_log = train_item_factors()
    with pytest.raises(FileExistsError):
        train_item_factors()
    behavior_count_tables(spark, awkward_data, output.folder)
    dir_options = {
        "counts_dir": output.path("cate_count"),
        "checkpoint_dir": output.path("elsewhere"),
    }
    assert_same_vectors(
        train_item_factors(overwrite=True, **dir_options), factors_from_log, 1e-5
    )
    assert output.table("elsewhere").manifest().info["iterations_done"] == 5

    null_id_pairs_sql = """SELECT DISTINCT user_id, cate_id FROM behavior_log
        WHERE user_id IS NULL OR cate_id IS NULL"""
    reported_count = output.last_report("cate_model")["n_pairs_without_id"]
    assert reported_count == len(run_sql_to_pandas(awkward_data, null_id_pairs_sql))
    recommendations = top_categories_store(
        spark, awkward_data, model_dir=output.path("cate_model")
    )
    assert recommendations.count() == by_hand.ratings(awkward_data).user_id.nunique()


def test_warm_start_resumes_from_checkpoint(
    spark, awkward_data, output, stop_before_commit, monkeypatch
):
    stop_before_commit("cate_model", 1)
    with pytest.raises(SimulatedCrash):
        factor_models.cate_model_warm_start(spark, awkward_data, output.folder)
    sweep_calls, original_sweep = [], als._sweep
    monkeypatch.setattr(
        als, "_sweep", lambda *args: sweep_calls.append(1) or original_sweep(*args)
    )
    factors_pdf = factor_models.cate_model_warm_start(
        spark, awkward_data, output.folder
    ).toPandas()
    assert len(sweep_calls) == 5

    ratings_pdf = by_hand.ratings(awkward_data)
    expected = by_hand.fit_als(
        ratings_pdf, load_initial_factors(awkward_data, ratings_pdf), 10
    )
    for side, expected_factors in zip(["user", "item"], expected, strict=True):
        by_entity = (
            factors_pdf[factors_pdf.side == side]
            .sort_values("slot")
            .groupby("entity_id")
            .factor_value
        )
        assert_same_vectors(
            {key: values.to_numpy() for key, values in by_entity},
            expected_factors,
            1e-6,
        )


def test_checkpoint_is_ignored_when_ratings_change(spark, tmp_path):
    def fit(rating: float, checkpoint: str) -> dict:
        ratings = spark.range(6).selectExpr(
            "id AS user_id", "id % 2 AS item_id", f"{rating}D AS rating"
        )
        settings = FitSettings(n_factors=2, iterations=6)
        model = FactorTrainer(ratings).fit(
            settings, checkpoint_dir=str(tmp_path / checkpoint)
        )
        return vectors(model.items, "item_id")

    fit(1.0, "used")
    assert_same_vectors(fit(30.0, "used"), fit(30.0, "new"))


def test_user_fold_in_solves_new_users_and_preserves_existing_factors(
    spark, awkward_data, output
):
    factors_pdf = factor_models.user_fold_in(
        spark, awkward_data, output.folder
    ).toPandas()
    serving_model = FactorModel.in_service(spark, awkward_data, CATEGORY)
    user_factors = vectors(serving_model.users, "user_id")
    item_factors = vectors(serving_model.items, "item_id")
    ratings_pdf = by_hand.ratings(awkward_data)
    new_user_ratings = ratings_pdf[
        ~ratings_pdf.user_id.isin(list(user_factors))
        & ratings_pdf.item_id.isin(list(item_factors))
    ]
    expected = by_hand.solve_factors(new_user_ratings, "user_id", item_factors)
    by_user = factors_pdf.sort_values("slot").groupby("user_id")
    assert_same_vectors(
        {user_id: group.factor_value.to_numpy() for user_id, group in by_user}, expected
    )
    assert dict(by_user.n_ratings.first()) == dict(
        new_user_ratings.user_id.value_counts()
    )

    saved_df = output.table("user_factors").read()
    saved_factors = vectors(
        saved_df.where("cate_vec IS NOT NULL"), "user_id", "cate_vec"
    )
    assert_same_vectors(saved_factors, user_factors | expected, 1e-5)
    user_brand_factors = read_table(spark, awkward_data, "user_factors").select(
        "user_id", "brand_vec"
    )
    assert user_brand_factors.exceptAll(
        saved_df.select(user_brand_factors.columns)
    ).isEmpty()


def test_implicit_model_beats_popularity_baseline(spark, small_data):
    recommendations = (
        factor_models.cate_model_implicit(spark, small_data)
        .toPandas()
        .sort_values("cate_rank")
    )
    ratings_pdf = by_hand.ratings(small_data).rename(columns={"item_id": "cate_id"})
    positive_ratings = ratings_pdf[ratings_pdf.rating > 0]
    assert dict(recommendations.groupby("user_id").cate_id.nunique()) == dict.fromkeys(
        ratings_pdf.user_id, 5
    )
    assert recommendations.groupby("user_id").score.is_monotonic_decreasing.all()
    assert (
        len(recommendations.merge(positive_ratings))
        >= positive_ratings.cate_id.value_counts().head(5).sum()
    )


def test_hyperparameter_search_matches_reference_fit_and_saves_best_model(
    spark, small_data, output
):
    trials = factor_models.cate_model_search(spark, small_data, output.folder).collect()
    ratings_pdf = by_hand.ratings(small_data)
    holdout_mask = ratings_pdf.user_id % 5 == ratings_pdf.item_id % 5
    train = ratings_pdf[~holdout_mask]
    test = ratings_pdf[
        holdout_mask
        & ratings_pdf.user_id.isin(train.user_id)
        & ratings_pdf.item_id.isin(train.item_id)
    ]
    assert {(trial.n_train, trial.n_test) for trial in trials} == {
        (len(train), len(test))
    }
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert len(trials) == 6 and best_trial.test_rmse == min(
        trial.test_rmse for trial in trials
    )

    rng = np.random.default_rng(0)
    initial_factors = {
        item_id: rng.normal(0, 0.2, best_trial.n_factors)
        for item_id in train.item_id.unique()
    }
    reference_factors = by_hand.fit_als(
        train, initial_factors, 10, penalty=best_trial.penalty
    )
    for split, reported_rmse in (
        (train, best_trial.train_rmse),
        (test, best_trial.test_rmse),
    ):
        errors, _ = by_hand.errors_and_objective(split, *reference_factors)
        assert reported_rmse == pytest.approx(
            by_hand.root_mean_square(errors), rel=0.25
        )
    metadata = get_model_table(spark, output.path("cate_model")).manifest().info
    assert (metadata["n_factors"], metadata["penalty"]) == (
        best_trial.n_factors,
        best_trial.penalty,
    )


def test_log_without_valid_pairs_produces_empty_model(spark, tmp_path):
    data_dir = write_tables(tmp_path, behavior_log=[(None, 1, "pv", 4, 9)])
    assert factor_models.cate_model_train(spark, data_dir).isEmpty()


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        FitSettings(penalty=0)


def test_item_fold_in_solves_new_items_and_preserves_existing_factors(
    spark, awkward_data, output
):
    new_factors = factor_models.item_fold_in(spark, awkward_data, output.folder)
    for kind in ITEM_KINDS:
        serving_model = FactorModel.in_service(spark, awkward_data, kind)
        user_factors = vectors(serving_model.users, "user_id")
        item_factors = vectors(serving_model.items, "item_id")
        ratings_pdf = by_hand.ratings(awkward_data, kind.name)
        new_item_ratings = ratings_pdf[
            ratings_pdf.user_id.isin(list(user_factors))
            & ~ratings_pdf.item_id.isin(list(item_factors))
        ]
        expected = by_hand.solve_factors(new_item_ratings, "item_id", user_factors)
        actual = vectors(
            new_factors.where(new_factors.kind == kind.name), "item_id", "factors"
        )
        assert len(actual) > 0
        assert_same_vectors(actual, expected, 1e-5)
        saved_factors = vectors(output.table(kind.factor_table).read(), kind.id_column)
        assert_same_vectors(saved_factors, item_factors | actual)


def test_loaded_mllib_model_matches_mllib_scores(spark, tmp_path):
    ratings = spark.range(40).selectExpr(
        "id % 8 AS user_id", "id % 5 AS item_id", "id AS rating"
    )
    mllib_model = ALS(rank=3, maxIter=2, userCol="user_id", itemCol="item_id").fit(
        ratings
    )
    mllib_model.save(str(tmp_path / "model"))
    model = FactorModel.load(spark, str(tmp_path / "model"))
    scored = mllib_model.transform(model.score(ratings)).toPandas()
    assert np.allclose(scored.score, scored.prediction, atol=1e-4)
    # MLlib updates user factors last, so solving from its item factors must reproduce them.
    user_factors = als.solve_side(
        ratings, "user_id", model.items, FitSettings(n_factors=3)
    )
    assert_same_vectors(
        vectors(user_factors, "user_id"), vectors(model.users, "user_id"), 1e-4
    )
