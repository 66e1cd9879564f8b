"""Jobs that evaluate the coverage and accuracy of the saved factor models and candidate sets."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import ACTIONS, CATEGORY, ITEM_KINDS, TEST_CUTOFF, ItemKind
from adfunnel.functions.numbers import dot, is_finite, all_not_null, total
from adfunnel.operators.factors import N_FACTORS, FactorModel
from adfunnel.operators.ordering import union_all
from adfunnel.operators.ratings import unpivot_item_kinds, ratings_from_log
from adfunnel.operators.samples import clicked_pairs
from adfunnel.operators.skew import lookup_join
from adfunnel.sources.scratch import materialize
from adfunnel.sources.tables import read_table, read_tables

USER_AD_KEYS = ["user_id", "adgroup_id"]


def score_user_ad_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user-ad impression pairs with both factor models, dropping those neither can score."""
    impressions, ads, user_factors = read_tables(
        spark, data_dir, "raw_sample", "ad_feature", "user_factors"
    )
    ad_items = ads.select("adgroup_id", "cate_id", "brand_id")
    impression_pairs = lookup_join(
        impressions.select(USER_AD_KEYS).distinct(),
        ad_items,
        "adgroup_id",
        origin=impressions,
    )
    pairs = lookup_join(impression_pairs, user_factors, "user_id", origin=impressions)
    scores, can_score = [], F.lit(False)
    for kind in ITEM_KINDS:
        vector_columns = kind.vector_column, f"{kind.name}_item_vec"
        item_factors = read_table(spark, data_dir, kind.factor_table).withColumnRenamed(
            "vec", vector_columns[1]
        )
        pairs = lookup_join(
            pairs, item_factors, kind.id_column, "left", origin=impression_pairs
        )
        scores.append(dot(*vector_columns, N_FACTORS).alias(f"{kind.name}_score"))
        can_score |= all_not_null(*vector_columns)
    return pairs.filter(can_score).select(*USER_AD_KEYS, *scores)


def item_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether recall covers each category and brand, along with its ad and action counts."""
    ads, log = read_tables(spark, data_dir, "ad_feature", "behavior_log")
    model_items = union_all(
        read_table(spark, data_dir, kind.factor_table).select(
            F.lit(kind.name).alias("kind"), F.col(kind.id_column).alias("item_id")
        )
        for kind in ITEM_KINDS
    )
    sources = {
        "ads": unpivot_item_kinds(ads),
        "log": unpivot_item_kinds(log),
        "model": model_items,
    }
    occurrences = union_all(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    source = F.col("source")
    item_stats = occurrences.groupBy("kind", "item_id").agg(
        F.count_if(source == "ads").alias("n_ads"),
        F.count_if(source == "log").alias("n_actions"),
        F.bool_or(source == "model").alias("in_model"),
    )
    return item_stats.withColumn("recallable", F.col("in_model") & (F.col("n_ads") > 0))


def candidate_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each user's candidates against the feature tables to find lookups that would fail."""
    candidates, ads, profiles = read_tables(
        spark, data_dir, "recall_sets", "ad_feature", "user_profile"
    )
    catalogue = ads.select(
        "adgroup_id", "cate_id", is_finite(F.col("price")).alias("priced")
    )
    candidate_stats = (
        lookup_join(candidates, catalogue, "adgroup_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_candidates"),
            F.count_if(F.col("priced").isNull()).alias("n_missing"),
            F.count_if(~F.col("priced")).alias("n_unpriced"),
            F.count_distinct("cate_id").alias("n_categories"),
        )
    )
    users_with_profile = profiles.select("user_id", F.lit(True).alias("has_profile"))
    return (
        users_with_profile.join(candidate_stats, "user_id", "full")
        .fillna(False)
        .fillna(0, candidate_stats.columns[1:])
    )


def recall_hit_rate(
    spark: SparkSession, data_dir: str, *, cutoff: int = TEST_CUTOFF
) -> DataFrame:
    """Compute the candidate hit rate per category for ads clicked after ``cutoff``."""
    impressions, candidates, ads = read_tables(
        spark, data_dir, "raw_sample", "recall_sets", "ad_feature"
    )
    clicks = materialize(clicked_pairs(impressions, cutoff), "clicked")
    # Unlike an outer join, a semi join can broadcast the clicks, which are the much smaller side.
    hits = (
        candidates.join(clicks, USER_AD_KEYS, "left_semi")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    users_with_candidates = (
        candidates.select("user_id").distinct().withColumn("has_set", F.lit(True))
    )
    flagged_clicks = lookup_join(
        clicks.join(hits, USER_AD_KEYS, "left"),
        users_with_candidates,
        "user_id",
        "left",
        origin=clicks,
    )
    return (
        lookup_join(
            flagged_clicks,
            ads.select("adgroup_id", "cate_id"),
            "adgroup_id",
            "left",
            origin=clicks,
        )
        .groupBy("cate_id")
        .agg(
            F.count("*").alias("n_clicked"),
            F.count("has_set").alias("n_with_set"),
            F.count("hit").alias("n_hits"),
        )
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_clicked"))
    )


def top_category_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = TEST_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each user's category precision@5, recall@5 and NDCG@5 on actions after ``cutoff``."""
    k = CATEGORY.list_length
    model = FactorModel.in_service(spark, data_dir, CATEGORY, model_dir)
    top_categories = model.top_items(k).select(
        "user_id", F.col("matches.item_id").alias("listed")
    )
    log = read_table(spark, data_dir, "behavior_log")
    is_test_action = (
        (F.col("time_stamp") > cutoff)
        & F.col("btag").isin(*ACTIONS)
        & all_not_null("cate_id")
    )
    actions = log.filter(is_test_action).select("user_id", "cate_id")

    rank = F.array_position("listed", F.col("cate_id"))
    user_stats = (
        lookup_join(
            actions.distinct(),
            materialize(top_categories, "top-categories"),
            "user_id",
            origin=actions,
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count_if(rank > 0).alias("n_hits"),
            F.sum(F.when(rank > 0, 1 / F.log2(rank + 1)).otherwise(0.0)).alias("gain"),
        )
    )
    n_relevant = F.col("n_relevant")
    n_hits = F.col("n_hits")
    ideal_dcg = total(
        [(n_relevant >= r).cast("int") / math.log2(r + 1) for r in range(1, k + 1)]
    )
    return user_stats.select(
        "user_id",
        n_relevant,
        n_hits,
        (n_hits / k).alias(f"precision_at_{k}"),
        (n_hits / n_relevant).alias(f"recall_at_{k}"),
        (F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def factor_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's RMSE and MAE on current ratings to help decide when to retrain."""
    log = read_table(spark, data_dir, "behavior_log")

    def compute_error_metrics(kind: ItemKind) -> DataFrame:
        ratings = ratings_from_log(log, kind).withColumnRenamed(
            "item_id", kind.id_column
        )
        model = FactorModel.in_service(spark, data_dir, kind)
        scored = model.score(ratings, kind.id_column, origin=log)
        error = F.col("score") - F.col("rating")
        return scored.agg(
            F.lit(kind.name).alias("kind"),
            F.count("*").alias("n_ratings"),
            F.count("score").alias("n_scored"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    return union_all(map(compute_error_metrics, ITEM_KINDS))


JOBS = (
    score_user_ad_pairs,
    item_model_coverage,
    candidate_set_audit,
    recall_hit_rate,
    top_category_quality,
    factor_rating_error,
)
