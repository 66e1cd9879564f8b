"""Jobs that fit and tune the click model.

Each job aggregates its samples into click counts per feature vector once, then reuses those counts
for all training and evaluation. Impressions after ``cutoff`` are never used for training.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import DAY, ITEM_KINDS, TEST_CUTOFF
from adfunnel.operators.click_model import fit_click_model
from adfunnel.operators.labels import LabelDictionary, select_by_feature
from adfunnel.operators.metrics import compute_click_metrics, mean_log_loss
from adfunnel.operators.ordering import union_all
from adfunnel.operators.ratings import ratings_from_log
from adfunnel.operators.samples import count_clicks, data_split
from adfunnel.operators.skew import lookup_join
from adfunnel.plans.click_data import encoded_samples
from adfunnel.session import run_concurrently, create_small_df
from adfunnel.sources.output import Output
from adfunnel.sources.scratch import materialize
from adfunnel.sources.tables import read_table
from adfunnel.sources.versioned import VersionedTable

SLOT_SCHEMA = "slot int, feature string, weight double"
REG_PARAMS = (0.001, 0.01, 0.1, 1.0)
BACKTEST_DAYS = 3
# Start of the impression log. Only earlier behaviour can be used for all samples without leakage.
IMPRESSIONS_START = 1494000000


def click_model_table(output: Output) -> VersionedTable:
    return output.table("ctr_model")


def _materialize_click_counts(
    samples: DataFrame, labels: LabelDictionary, *periods: Column
) -> DataFrame:
    return materialize(count_clicks(samples, [*periods, *labels.columns]), "cells")


def _sum_where(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def ctr_model_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = TEST_CUTOFF,
    penalty: float = 0.0,
    overwrite: bool = False,
) -> DataFrame:
    """Fit and save the logistic click model on the training split. Return one row per weight."""
    output = Output(spark, out_dir)
    table = click_model_table(output)
    table.check_writable(overwrite)
    samples, labels = encoded_samples(spark, data_dir)
    click_counts = _materialize_click_counts(samples, labels, data_split(cutoff))
    is_train = F.col("data_split") == "train"
    model = fit_click_model(click_counts.filter(is_train), labels, penalty)
    model = model.save(table, overwrite, cutoff=cutoff, penalty=penalty)

    n_train, n_test = click_counts.agg(
        _sum_where("n_rows", is_train), _sum_where("n_rows", ~is_train)
    ).first()
    n_dropped = read_table(spark, data_dir, "raw_sample").count() - n_train - n_test
    output.report("ctr_model", n_train=n_train, n_test=n_test, n_dropped=n_dropped)
    intercept = create_small_df(
        spark, [(-1, "intercept", model.intercept)], SLOT_SCHEMA
    )
    weights = model.weight_rows(spark).select(
        select_by_feature(labels.first_slots) + F.col("label_index"),
        F.concat_ws("=", "feature", "label"),
        "weight",
    )
    n_samples = F.lit(n_train).cast("long").alias("n_train")
    return intercept.union(weights).select("slot", "feature", n_samples, "weight")


def ctr_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = TEST_CUTOFF,
    overwrite: bool = False,
) -> DataFrame:
    """Fit and save the click model, then score the holdout set with the saved model."""
    table = click_model_table(Output(spark, out_dir))
    table.check_writable(overwrite)
    samples, labels = encoded_samples(spark, data_dir)
    is_holdout = F.col("time_stamp") > cutoff
    model = fit_click_model(
        _materialize_click_counts(samples.filter(~is_holdout), labels), labels
    )
    scored_df = model.save(table, overwrite, cutoff=cutoff).with_probability(
        samples.filter(is_holdout)
    )
    return scored_df.select(
        "user_id", "adgroup_id", "time_stamp", "pid", "clk", "probability"
    )


def ctr_penalty_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = TEST_CUTOFF,
    overwrite: bool = False,
) -> DataFrame:
    """Tune regularization, validating on the day before the test day, and save the best model."""
    table = click_model_table(Output(spark, out_dir))
    table.check_writable(overwrite)
    samples, labels = encoded_samples(spark, data_dir)
    click_counts = _materialize_click_counts(
        samples.filter(F.col("time_stamp") <= cutoff), labels, data_split(cutoff - DAY)
    )
    is_train = F.col("data_split") == "train"
    fit = partial(fit_click_model, click_counts.filter(is_train), labels)
    models = dict(
        zip(REG_PARAMS, run_concurrently(spark, fit, REG_PARAMS), strict=True)
    )

    def compute_trial_metrics(logit_column: str) -> Column:
        return F.struct(
            _sum_where("n_rows", is_train).alias("n_train"),
            _sum_where("n_rows", ~is_train).alias("n_valid"),
            mean_log_loss(is_train, logit_column).alias("train_log_loss"),
            mean_log_loss(~is_train, logit_column).alias("valid_log_loss"),
        )

    models_by_column = {
        f"logit_{index}": model for index, model in enumerate(models.values())
    }
    for column, model in models_by_column.items():
        click_counts = model.with_logit(click_counts, column)
    metrics = click_counts.agg(*map(compute_trial_metrics, models_by_column)).first()
    trials = dict(zip(REG_PARAMS, metrics, strict=True))
    best_penalty = min(
        REG_PARAMS,
        key=lambda penalty: (trials[penalty].valid_log_loss or 0.0, -penalty),
    )
    models[best_penalty].save(
        table, overwrite, cutoff=cutoff - DAY, penalty=best_penalty
    )
    return create_small_df(
        spark,
        [
            (penalty, *trial, penalty == best_penalty)
            for penalty, trial in trials.items()
        ],
        "penalty double, n_train long, n_valid long,"
        " train_log_loss double, valid_log_loss double, is_best boolean",
    )


@dataclass(frozen=True)
class Experiment:
    """A named feature set with the filter conditions for its train and test splits."""

    name: Column
    labels: LabelDictionary
    train: Column
    test: Column


def run_experiments(
    click_counts: DataFrame, key: str, experiments: list[Experiment]
) -> DataFrame:
    """Fit and evaluate the experiments, returning one row for each.

    Each row has the experiment name in the ``key`` column, plus n_train, n_test, test_clicks,
    train_log_loss and test_auc.
    """

    def fit_and_score(experiment: Experiment) -> tuple[DataFrame, DataFrame]:
        model = fit_click_model(
            click_counts.filter(experiment.train), experiment.labels
        )
        scored_df = model.with_logit(click_counts)
        summary = scored_df.agg(
            experiment.name.alias(key),
            _sum_where("n_rows", experiment.train).alias("n_train"),
            _sum_where("n_rows", experiment.test).alias("n_test"),
            _sum_where("n_clicks", experiment.test).alias("test_clicks"),
            mean_log_loss(experiment.train).alias("train_log_loss"),
        )
        return summary, scored_df.filter(experiment.test).withColumn(
            key, experiment.name
        )

    results = run_concurrently(click_counts.sparkSession, fit_and_score, experiments)
    summaries, test_predictions = zip(*results, strict=True)
    test_metrics = compute_click_metrics(union_all(test_predictions), [key]).select(
        key, F.col("auc").alias("test_auc")
    )
    return union_all(summaries).join(test_metrics, key, "left")


def ctr_rolling_backtest(
    spark: SparkSession, data_dir: str, *, cutoff: int = TEST_CUTOFF
) -> DataFrame:
    """Retrain the click model as of each of the last three days, and test it on the day after."""
    samples, labels = encoded_samples(spark, data_dir)
    cutoffs = [cutoff - days * DAY for days in reversed(range(BACKTEST_DAYS))]
    timestamp = F.col("time_stamp")
    day_end = F.col("day_end")
    day_end_expr = F.coalesce(
        *[F.when(timestamp <= end, end) for end in [*cutoffs, cutoff + DAY]]
    )
    click_counts = _materialize_click_counts(
        samples.filter(timestamp <= cutoff + DAY), labels, day_end_expr.alias("day_end")
    )
    experiments = [
        Experiment(
            F.lit(end).cast("long"), labels, day_end <= end, day_end == end + DAY
        )
        for end in cutoffs
    ]
    return run_experiments(click_counts, "cutoff", experiments)


def ctr_model_with_affinity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = TEST_CUTOFF,
    history_end: int = IMPRESSIONS_START,
) -> DataFrame:
    """Test whether the user's historical category and brand ratings improve the click model."""
    samples, labels = encoded_samples(spark, data_dir, "cate_id", "brand_id")
    history = read_table(spark, data_dir, "behavior_log").filter(
        F.col("time_stamp") < history_end
    )
    extended_labels, enriched_df = labels, samples
    for kind in ITEM_KINDS:
        join_keys = ["user_id", kind.id_column]
        feature = f"{kind.name}_rating"
        ratings = ratings_from_log(history, kind).toDF(*join_keys, feature)
        enriched_df = lookup_join(
            enriched_df, ratings, join_keys, "left", origin=samples
        ).fillna(0.0, [feature])
        extended_labels = extended_labels.plus(feature)
    is_train = F.col("data_split") == "train"
    experiments = [
        Experiment(F.lit(name), features, is_train, ~is_train)
        for name, features in (("base", labels), ("affinity", extended_labels))
    ]
    click_counts = _materialize_click_counts(
        enriched_df, extended_labels, data_split(cutoff)
    )
    return run_experiments(click_counts, "variant", experiments).drop("test_clicks")


JOBS = (
    ctr_model_train,
    ctr_holdout_predictions,
    ctr_penalty_search,
    ctr_rolling_backtest,
    ctr_model_with_affinity,
)
