"""Join impressions with ad and user features, and select valid training samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.domain import CATEGORICAL_PROFILE_FIELDS, NUMERIC_PROFILE_FIELDS
from adfunnel.functions.numbers import is_finite, all_not_null
from adfunnel.operators.click_model import ClickModel
from adfunnel.operators.encoding import FeatureLayout
from adfunnel.operators.skew import lookup_join

KEPT = "kept"


def has_label() -> Column:
    return F.col("clk").isin(0, 1)


def data_split(cutoff: int) -> Column:
    """Return 'train' at or before the cutoff, 'test' after it, and 'none' for a null timestamp."""
    timestamp = F.col("time_stamp")
    split = (
        F.when(timestamp <= cutoff, "train")
        .when(timestamp > cutoff, "test")
        .otherwise("none")
    )
    return split.alias("data_split")


def with_features(df: DataFrame, ads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join ad and profile columns, dropping rows with an unknown ad or user."""
    with_ad_df = lookup_join(df, ads, "adgroup_id", count_table=True)
    return lookup_join(with_ad_df, profiles, "user_id", origin=df, count_table=True)


def with_optional_features(
    df: DataFrame, ads: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Left join ad and profile columns, flagging matches in ``has_ad`` and ``has_profile``."""
    with_ad_df = lookup_join(
        df, ads.withColumn("has_ad", F.lit(True)), "adgroup_id", "left"
    )
    flagged_profiles = profiles.withColumn("has_profile", F.lit(True))
    joined_df = lookup_join(with_ad_df, flagged_profiles, "user_id", "left", origin=df)
    return joined_df.fillna(False, ["has_ad", "has_profile"])


def with_encodable_features(
    impressions: DataFrame, ads: DataFrame, profiles: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Join features, keeping impressions whose placement and profile levels are in the layout."""
    encodable_profiles = profiles.filter(layout.knows(*CATEGORICAL_PROFILE_FIELDS))
    return with_features(
        impressions.filter(layout.knows("pid")), ads, encodable_profiles
    )


def with_scores(
    impressions: DataFrame, ads: DataFrame, profiles: DataFrame, model: ClickModel
) -> DataFrame:
    """Join features and add the click probability, dropping impressions the model can't score."""
    scored_df = model.with_probability(with_features(impressions, ads, profiles))
    return scored_df.filter(F.col("logit").isNotNull())


def training_samples(
    impressions: DataFrame, ads: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the impressions ``with_drop_reason`` marks 'kept', filtering before the joins."""
    return with_features(
        impressions.filter(all_not_null("time_stamp", "pid") & has_label()).drop(
            "nonclk"
        ),
        ads.filter(is_finite(F.col("price"))),
        profiles.filter(all_not_null(*NUMERIC_PROFILE_FIELDS)),
    )


def with_drop_reason(
    impressions: DataFrame, ads: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Left join features and add ``reason``: why the row is dropped from training, or 'kept'."""
    reason = (
        F.when(F.col("time_stamp").isNull(), "no_time")
        .when(F.col("pid").isNull(), "no_pid")
        .when(F.col("clk").isNull() | ~has_label(), "bad_label")
        .when(~F.col("has_ad"), "unknown_ad")
        .when(~is_finite(F.col("price")), "no_price")
        .when(~F.col("has_profile"), "unknown_user")
        .when(~all_not_null(*NUMERIC_PROFILE_FIELDS), "incomplete_profile")
        .otherwise(KEPT)
    )
    return with_optional_features(impressions, ads, profiles).withColumn(
        "reason", reason
    )


def clicked_pairs(impressions: DataFrame, after: int) -> DataFrame:
    """Return the distinct (user_id, adgroup_id) pairs with a click after the given timestamp."""
    keys = ["user_id", "adgroup_id"]
    is_recent_click = (
        (F.col("clk") == 1) & (F.col("time_stamp") > after) & all_not_null(*keys)
    )
    return impressions.filter(is_recent_click).select(keys).distinct()


def count_clicks(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate labelled rows into ``n_rows`` and ``n_clicks`` per key.

    Training and evaluation need only these counts per feature vector, and the number of distinct
    vectors grows far more slowly than the log.
    """
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum("clk").alias("n_clicks")
    )
