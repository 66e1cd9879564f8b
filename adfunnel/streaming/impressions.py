"""Streaming jobs on the impression log."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import (
    HOUR,
    MISSING,
    PROFILE_FIELDS,
    CATEGORICAL_PROFILE_FIELDS,
    TEST_CUTOFF,
)
from adfunnel.operators import online
from adfunnel.operators.click_model import MODEL_SCHEMA, ClickModel
from adfunnel.operators.samples import (
    KEPT,
    count_clicks,
    data_split,
    has_label,
    with_drop_reason,
    with_optional_features,
    with_scores,
)
from adfunnel.operators.skew import prune_lookup_table
from adfunnel.session import create_small_df
from adfunnel.sources.output import Output
from adfunnel.sources.scratch import cached
from adfunnel.sources.tables import read_tables
from adfunnel.streaming.runner import (
    BATCH_BYTES,
    computed_once,
    read_stream,
    run_stream,
)

IMPRESSION_COLUMNS = ["user_id", "adgroup_id", "time_stamp", "pid", "clk"]

# Number of subsequent impressions after which an impression's weight in the model is halved.
HALF_LIFE = 25_000_000


class _FeatureSnapshot:
    """Snapshot of ad prices and user profiles at stream startup."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.ads, self.profiles = read_tables(
            spark, data_dir, "ad_feature", "user_profile"
        )

    def of(self, impressions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ad and profile lookup tables, pruned for joining with this batch."""
        return (
            prune_lookup_table(
                impressions, self.ads.select("adgroup_id", "price"), "adgroup_id"
            ),
            prune_lookup_table(impressions, self.profiles, "user_id"),
        )


def stream_placement_ctr(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor the click model by tracking observed and expected clicks per placement and hour."""
    output = Output(spark, out_dir)
    table = output.keyed("placement_ctr", "hour_start", "pid")
    model = ClickModel.in_service(spark, data_dir, model_dir)
    features = _FeatureSnapshot(spark, data_dir)
    ts = F.col("time_stamp")
    stream = read_stream(output, data_dir, "raw_sample", batch_bytes)
    stream = stream.filter(ts.isNotNull() & has_label())

    def sum_metrics(metrics: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in metrics.columns
            if name not in table.keys
        ]
        return metrics.groupBy(table.keys).agg(*sums)

    def aggregate_batch(impressions: DataFrame, batch_id: int) -> None:
        enriched = with_optional_features(impressions, *features.of(impressions))
        scored = model.with_probability(enriched).withColumn(
            "probability",
            F.when(F.col("has_ad") & F.col("has_profile"), F.col("probability")),
        )
        hourly_metrics = scored.groupBy(
            (ts - F.pmod(ts, HOUR)).alias("hour_start"), "pid"
        ).agg(
            F.count("*").alias("n_impressions"),
            F.sum("clk").alias("n_clicks"),
            F.count("probability").alias("n_scored"),
            F.count(F.when(F.col("clk") == 1, F.col("probability"))).alias(
                "scored_clicks"
            ),
            F.zeroifnull(F.sum("probability")).alias("expected_clicks"),
        )
        table.merge(hourly_metrics, sum_metrics, batch_id)

    run_stream(
        stream.select(IMPRESSION_COLUMNS),
        aggregate_batch,
        output,
        "placement_ctr",
        every,
    )
    return table.read()


def stream_training_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    cutoff: int = TEST_CUTOFF,
) -> DataFrame:
    """Deduplicate and enrich incoming impressions, and append the complete ones as training rows.

    Incomplete impressions are written to ``incomplete_rows`` with their drop reason.
    """
    output = Output(spark, out_dir)
    complete = output.table("training_rows")
    incomplete = output.table("incomplete_rows")
    features = _FeatureSnapshot(spark, data_dir)
    stream = (
        read_stream(output, data_dir, "raw_sample", batch_bytes)
        .select(IMPRESSION_COLUMNS)
        .distinct()
    )

    @computed_once
    def append_batch(impressions: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reason") == KEPT
        with cached(
            with_drop_reason(impressions, *features.of(impressions))
        ) as validated:
            valid_df = validated.filter(is_valid).fillna(
                MISSING, list(CATEGORICAL_PROFILE_FIELDS)
            )
            rows = valid_df.select(
                *IMPRESSION_COLUMNS, "price", *PROFILE_FIELDS, data_split(cutoff)
            )
            complete.append(rows, batch_id)
            incomplete.append(
                validated.filter(~is_valid).select(*IMPRESSION_COLUMNS, "reason"),
                batch_id,
            )

    run_stream(stream, append_batch, output, "training_rows", every)
    return complete.read()


def stream_ctr_learning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    model_dir: str | None = None,
    half_life: int = HALF_LIFE,
) -> DataFrame:
    """Update the click model from the impression stream, publishing a version per batch.

    Returns one row per version, including the initial model. ``log_loss_before`` is the previous
    version's loss on unseen impressions. Serving jobs can load the latest version with
    ``model_dir=<out_dir>/learned_ctr_models``.
    """
    output = Output(spark, out_dir)
    versions = output.table("learned_ctr_models")
    features = _FeatureSnapshot(spark, data_dir)
    schema = (
        f"{MODEL_SCHEMA}, n_rows long, log_loss_before double, log_loss_after double"
    )

    def publish(update: online.OnlineUpdate, batch_id: int | None) -> None:
        record = update.model.to_record()
        row = (
            *record.values(),
            update.n_rows,
            update.log_loss_before,
            update.log_loss_after,
        )
        state = {"model": record, "evidence": update.evidence.tolist()}
        versions.append(create_small_df(spark, [row], schema), batch_id, state)

    def train_on_batch(impressions: DataFrame, batch_id: int) -> None:
        state = versions.manifest().info
        model = ClickModel.from_record(state["model"])
        evidence = np.array(state["evidence"])
        scored = with_scores(impressions, *features.of(impressions), model)
        with cached(count_clicks(scored, model.layout.features)) as click_counts:
            update = online.update_model(click_counts, model, evidence, half_life)
        if update.n_rows:
            publish(update, batch_id)

    if not versions.exists():
        publish(
            online.initial_state(ClickModel.in_service(spark, data_dir, model_dir)),
            None,
        )
    stream = read_stream(output, data_dir, "raw_sample", batch_bytes).filter(
        has_label()
    )
    stream = stream.select("user_id", "adgroup_id", "pid", "clk")
    run_stream(stream, train_on_batch, output, "learned_ctr_models", every)
    return versions.read().drop("rare_features", "rare_folder")


JOBS = (stream_placement_ctr, stream_training_rows, stream_ctr_learning)
