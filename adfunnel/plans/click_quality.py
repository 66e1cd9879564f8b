"""Jobs that score impressions with saved click models and evaluate them on the last day.

If ``model_dir`` is set, a job uses the model trained there instead of the latest in ctr_models.
"""

import json
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from adfunnel.domain import TEST_CUTOFF
from adfunnel.operators.click_model import ClickModel
from adfunnel.operators.encoding import FEATURES, SERVING_LAYOUT
from adfunnel.operators.metrics import compute_click_metrics
from adfunnel.operators.ordering import union_all
from adfunnel.operators.samples import (
    count_clicks,
    has_label,
    with_scores,
    with_encodable_features,
)
from adfunnel.plans.click_data import read_click_inputs
from adfunnel.sources.tables import read_table

CALIBRATION_BANDS = 100
# Saved models are evaluated in batches of this size, with one pass over the test data per batch.
MODELS_PER_PASS = 32


def score_impressions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict the click probability of every impression that has a feature vector."""
    model = ClickModel.in_service(spark, data_dir, model_dir)
    scored = with_scores(*read_click_inputs(spark, data_dir), model)
    return scored.select(
        "user_id", "adgroup_id", "time_stamp", "pid", "clk", "probability"
    )


def _read_test_inputs(
    spark: SparkSession, data_dir: str, cutoff: int
) -> tuple[DataFrame, ...]:
    impressions, ads, profiles = read_click_inputs(spark, data_dir)
    test_impressions = impressions.filter((F.col("time_stamp") > cutoff) & has_label())
    return test_impressions.drop("time_stamp", "nonclk"), ads, profiles


def ctr_holdout_metrics(
    spark: SparkSession, data_dir: str, *, cutoff: int = TEST_CUTOFF
) -> DataFrame:
    """Compute exact AUC and log loss for every saved click model on the holdout day."""
    registry = read_table(spark, data_dir, "ctr_models")
    samples = with_encodable_features(
        *_read_test_inputs(spark, data_dir, cutoff), SERVING_LAYOUT
    )
    counts = count_clicks(samples, FEATURES)
    logit = F.col("intercept") + SERVING_LAYOUT.dot("weights")

    def evaluate(models: tuple[Row, ...]) -> DataFrame:
        as_json = F.lit(json.dumps([model.asDict() for model in models]))
        per_model = counts.select(
            "*", F.inline(F.from_json(as_json, ArrayType(registry.schema)))
        )
        return compute_click_metrics(per_model.withColumn("logit", logit), ["model_id"])

    results = [
        evaluate(models)
        for models in batched(registry.toLocalIterator(), MODELS_PER_PASS)
    ]
    metrics = union_all(results or [evaluate(())])
    model_metrics = registry.select("model_id").join(metrics, "model_id", "left")
    return model_metrics.fillna(0, ["n_rows", "n_clicks"])


def ctr_user_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = TEST_CUTOFF,
    model_dir: str | None = None
) -> DataFrame:
    """Compute the click model's per-user AUC, since serving ranks ads within each user."""
    model = ClickModel.in_service(spark, data_dir, model_dir)
    scored = with_scores(*_read_test_inputs(spark, data_dir, cutoff), model).select(
        "user_id", "logit", F.lit(1).alias("n_rows"), F.col("clk").alias("n_clicks")
    )
    return compute_click_metrics(scored, ["user_id"]).select(
        "user_id", "n_rows", "n_clicks", "auc"
    )


def ctr_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = TEST_CUTOFF,
    model_dir: str | None = None
) -> DataFrame:
    """Compare predicted and observed CTR per placement and probability band."""
    model = ClickModel.in_service(spark, data_dir, model_dir)
    band = F.least(
        F.floor(CALIBRATION_BANDS * F.col("probability")), F.lit(CALIBRATION_BANDS - 1)
    )
    return (
        with_scores(*_read_test_inputs(spark, data_dir, cutoff), model)
        .groupBy("pid", band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("clk").alias("n_clicks"),
            F.avg("probability").alias("mean_probability"),
            F.avg("clk").alias("observed_ctr"),
        )
    )


JOBS = (score_impressions, ctr_holdout_metrics, ctr_user_auc, ctr_calibration)
