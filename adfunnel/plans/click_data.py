"""Jobs that build and profile the click model's training data.

Impressions up to ``cutoff`` are for training, and later ones for testing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import (
    MISSING,
    PROFILE_FIELDS,
    CATEGORICAL_PROFILE_FIELDS,
    NUMERIC_PROFILE_FIELDS,
    SERVING_LABELS,
    TEST_CUTOFF,
)
from adfunnel.functions.numbers import is_finite, all_not_null
from adfunnel.operators.as_of import as_of_join
from adfunnel.operators.encoding import NUMERIC_FEATURES, feature_label, feature_value
from adfunnel.operators.feature_store import extract_price_writes
from adfunnel.operators.labels import LabelDictionary, get_label_sources
from adfunnel.operators.ordering import union_all
from adfunnel.operators.ratings import point_in_time_ratings
from adfunnel.operators.samples import (
    count_clicks,
    data_split,
    has_label,
    with_drop_reason,
    training_samples,
    with_optional_features,
    with_features,
)
from adfunnel.operators.skew import lookup_join
from adfunnel.sources.output import Output
from adfunnel.sources.tables import read_table, read_tables


def read_click_inputs(
    spark: SparkSession, data_dir: str, *ad_columns: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read impressions, ads (id, price and ``ad_columns``) and user profiles."""
    impressions, ads, profiles = read_tables(
        spark, data_dir, "raw_sample", "ad_feature", "user_profile"
    )
    return impressions, ads.select("adgroup_id", "price", *ad_columns), profiles


def encoded_samples(
    spark: SparkSession, data_dir: str, *ad_columns: str
) -> tuple[DataFrame, LabelDictionary]:
    """Return the label-encoded training samples and the fitted label dictionary."""
    impressions, ads, profiles = read_click_inputs(spark, data_dir, *ad_columns)
    labels = LabelDictionary.fit(get_label_sources(impressions, profiles))
    return labels.encode(training_samples(impressions, ads, profiles)), labels


def label_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the one-hot labels indexed by frequency, and return them with their serving indexes.

    Use ``LabelDictionary.load`` to load the saved dictionaries.
    """
    sources = get_label_sources(
        *read_tables(spark, data_dir, "raw_sample", "user_profile")
    )
    table = Output(spark, out_dir).table("label_dictionary")
    LabelDictionary.fit(sources).save(table)
    serving_index_cases = [
        F.when((F.col("feature") == feature) & (F.col("label") == label), index)
        for feature, labels in SERVING_LABELS.items()
        for index, label in enumerate(labels)
    ]
    return table.read().withColumn("serving_index", F.coalesce(*serving_index_cases))


def encode_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing spending and city levels, then one-hot encode both."""
    profiles = read_table(spark, data_dir, "user_profile")
    labels = LabelDictionary.fit(dict.fromkeys(CATEGORICAL_PROFILE_FIELDS, profiles))
    level_columns = {"pvalue": "pvalue_level", "class": "new_user_class_level"}
    return labels.encode(profiles).select(
        "user_id",
        *NUMERIC_PROFILE_FIELDS,
        *[
            feature_label(column).alias(f"{prefix}_label")
            for prefix, column in level_columns.items()
        ],
        *[
            labels.block(column).alias(f"{prefix}_onehot")
            for prefix, column in level_columns.items()
        ],
    )


def sample_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join impressions, ads and profiles, keeping unmatched rows from all three.

    A native full outer join can be neither broadcast nor salted, so unmatched ads and users are
    found separately with anti joins against the distinct ids in the impressions.
    """
    impressions, ads, profiles = read_click_inputs(spark, data_dir, "cate_id")
    impressions = impressions.select(
        "user_id", "adgroup_id", "time_stamp", "pid", "clk"
    )
    profiles = profiles.select("user_id", "cms_group_id", "age_level")
    joined_df = with_optional_features(impressions, ads, profiles).withColumn(
        "has_sample", F.lit(True)
    )
    for lookup_df, key, flag in (
        (ads, "adgroup_id", "has_ad"),
        (profiles, "user_id", "has_profile"),
    ):
        unmatched_df = lookup_df.join(
            impressions.select(key).distinct(), key, "left_anti"
        )
        flagged_df = unmatched_df.withColumn(flag, F.lit(True))
        joined_df = joined_df.unionByName(flagged_df, allowMissingColumns=True)
    flags = ["has_sample", "has_ad", "has_profile"]
    return joined_df.fillna(False, flags).select(
        *impressions.columns, "cate_id", "price", "cms_group_id", "age_level", *flags
    )


def ctr_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = TEST_CUTOFF,
) -> DataFrame:
    """Write labelled feature vectors as train and test partitions, and save the label dictionary.

    The commit records the version of ``click_sample_labels`` used to encode the vectors.
    """
    output = Output(spark, out_dir)
    samples, labels = encoded_samples(spark, data_dir)
    vectors = samples.select(
        "user_id",
        "adgroup_id",
        "time_stamp",
        "clk",
        data_split(cutoff),
        labels.dense_vector().alias("features"),
    )
    label_table = output.table("click_sample_labels")
    labels.save(label_table)
    table = output.table("click_samples", partition_by=["data_split"])
    table.replace_partitions(
        vectors, ["train", "test"], {"labels_version": label_table.version()}
    )
    return table.read().select(vectors.columns)


def training_drop_report(
    spark: SparkSession, data_dir: str, *, cutoff: int = TEST_CUTOFF
) -> DataFrame:
    """Count impressions, clicks and label conflicts by data split and drop reason."""
    with_reason_df = with_drop_reason(*read_click_inputs(spark, data_dir))
    return with_reason_df.groupBy(data_split(cutoff), "reason").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("clk") == 1).alias("n_clicks"),
        F.count_if(F.col("clk").cast("long") + F.col("nonclk") != 1).alias(
            "n_conflicts"
        ),
    )


def ctr_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR per placement, category and profile value, for feature selection.

    Impressions are pre-aggregated by user. This avoids a distinct count of users, and joins
    each profile once per user instead of once per impression.
    """
    impressions, ads, profiles = read_click_inputs(spark, data_dir, "cate_id")
    labelled_df = impressions.filter(has_label())
    ad_impressions = labelled_df.select("user_id", "adgroup_id", "clk")
    with_category_df = lookup_join(
        ad_impressions, ads.drop("price"), "adgroup_id", "left"
    )

    def unpivot_features(df: DataFrame, *features: str) -> DataFrame:
        labels = [_label(name) for name in features]
        return df.unpivot(["user_id", "n_rows", "n_clicks"], labels, "feature", "label")

    user_counts = count_clicks(labelled_df, ["user_id"]).join(
        profiles, "user_id", "left"
    )
    feature_dfs = [
        unpivot_features(count_clicks(labelled_df, ["user_id", _label("pid")]), "pid"),
        unpivot_features(
            count_clicks(with_category_df, ["user_id", _label("cate_id")]), "cate_id"
        ),
        unpivot_features(user_counts, *PROFILE_FIELDS),
    ]
    return (
        union_all(feature_dfs)
        .groupBy("feature", "label")
        .agg(
            F.sum("n_rows").alias("n_impressions"),
            F.sum("n_clicks").alias("n_clicks"),
            F.count("user_id").alias("n_users"),
        )
        .withColumn("ctr", F.col("n_clicks") / F.col("n_impressions"))
    )


def _label(feature: str) -> Column:
    return F.coalesce(F.col(feature).cast("string"), F.lit(str(MISSING))).alias(feature)


def impression_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's point-in-time category and brand ratings from just before each impression."""
    impressions, ads, behavior_log = read_tables(
        spark, data_dir, "raw_sample", "ad_feature", "behavior_log"
    )
    keys = ["user_id", "adgroup_id", "time_stamp"]
    valid_impressions = impressions.select(keys).filter(all_not_null(*keys))
    with_items_df = lookup_join(
        valid_impressions, ads.select("adgroup_id", "cate_id", "brand_id"), "adgroup_id"
    )
    return point_in_time_ratings(with_items_df, behavior_log, keys)


def impression_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ad's price as of each impression's timestamp, to avoid leaking future prices.

    Uses the latest price write at or before the impression, falling back to the catalogue price.
    """
    impressions, ads, writes = read_tables(
        spark, data_dir, "raw_sample", "ad_feature", "feature_writes"
    )
    ad_impressions = impressions.select("user_id", "adgroup_id", "time_stamp", "clk")
    price_updates = extract_price_writes(writes).withColumn(
        "write", F.struct("write_id", "price")
    )
    as_of_df = as_of_join(ad_impressions, price_updates, "adgroup_id", "write")
    catalog_prices = ads.select("adgroup_id", "price")
    return lookup_join(
        as_of_df, catalog_prices, "adgroup_id", "left", origin=ad_impressions
    ).select(
        *ad_impressions.columns,
        "write.write_id",
        F.coalesce("write.price", "price").alias("price"),
    )


def train_serve_skew(
    spark: SparkSession, data_dir: str, *, cutoff: int = TEST_CUTOFF
) -> DataFrame:
    """Compare numeric features across train, test and serving, which imputes missing values as -1."""
    impressions, ads, profiles = read_click_inputs(spark, data_dir)
    candidates = read_table(spark, data_dir, "recall_sets")
    samples = training_samples(impressions, ads, profiles)
    samples = samples.withColumn("population", data_split(cutoff))
    serving_df = with_features(candidates, ads, profiles).withColumn(
        "population", F.lit("serve")
    )
    combined_df = union_all(
        df.select("population", *NUMERIC_FEATURES) for df in (samples, serving_df)
    )

    def summarize_feature(feature: str) -> Column:
        value = feature_value(feature).cast("double")
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("n_rows"),
            F.count_if(~is_finite(F.col(feature))).alias("n_imputed"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summaries = F.array(
        [summarize_feature(feature) for feature in NUMERIC_FEATURES]
    ).alias("summaries")
    return (
        combined_df.groupBy("population")
        .agg(summaries)
        .select("population", F.inline("summaries"))
    )


JOBS = (
    label_dictionary,
    encode_user_profiles,
    sample_outer_join,
    ctr_training_set,
    training_drop_report,
    ctr_by_feature,
    impression_history_features,
    impression_price_as_of,
    train_serve_skew,
)
