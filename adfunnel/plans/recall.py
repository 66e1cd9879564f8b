"""Recall jobs that generate top categories, top brands and candidate ads from factor models.

Pass ``model_dir`` to use a newly trained model instead of the input factor tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import (
    BRAND,
    CATEGORY,
    DEFAULT_SEED,
    ITEM_KINDS,
    RECALL_DEPTH,
    ItemKind,
)
from adfunnel.functions.numbers import format_id_list
from adfunnel.kernels.draws import from_the_start, with_replacement, without_replacement
from adfunnel.operators.candidates import (
    Recall,
    add_to_store,
    candidate_store,
    pool_sizes,
)
from adfunnel.operators.factors import FactorModel, find_similar_items
from adfunnel.operators.ordering import explode_ranked, collect_top_n
from adfunnel.operators.ratings import count_actions, rating_in_tenths
from adfunnel.operators.sets import gather_sets, split_by_source
from adfunnel.operators.skew import lookup_join
from adfunnel.sources.keyed import KeyedTable
from adfunnel.sources.output import Output
from adfunnel.sources.scratch import materialize
from adfunnel.sources.tables import read_table, read_tables
from adfunnel.sources.versioned import Packed

PREVIEW_ROWS = 10
NEIGHBORS = 3


def top_items_store(output: Output, kind: ItemKind) -> KeyedTable:
    """Return the keyed store of each user's top categories or brands."""
    return output.keyed(f"recall_{kind.name}", "user_id")


def recommend_top_items(model: FactorModel, kind: ItemKind) -> DataFrame:
    """Rank all items in the model and return each user's top item IDs as a string."""
    formatted_ids = format_id_list(F.col("matches.item_id")).alias(f"{kind.name}_ids")
    return model.top_items(kind.list_length).select("user_id", formatted_ids)


def _store_top_items(model: FactorModel, kind: ItemKind, output: Output) -> DataFrame:
    store = top_items_store(output, kind)
    store.upsert(recommend_top_items(model, kind))
    top_items = store.read()
    preview = [row.asDict() for row in top_items.take(PREVIEW_ROWS)]
    output.report(f"recall_{kind.name}", n_users=top_items.count(), preview=preview)
    return top_items


def top_categories_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert each user's top five categories into the keyed store ``recall_cate``."""
    model = FactorModel.in_service(spark, data_dir, CATEGORY, model_dir)
    return _store_top_items(model, CATEGORY, Output(spark, out_dir))


def top_brands_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert each user's top three brands into the keyed store ``recall_brand``."""
    model = FactorModel.in_service(spark, data_dir, BRAND, model_dir)
    return _store_top_items(model, BRAND, Output(spark, out_dir))


def approx_top_brands(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each user's approximate top three brands, scoring only likely candidates."""
    model = FactorModel.in_service(spark, data_dir, BRAND, model_dir)
    return _ranked_items(model.approximate_top_items(BRAND.list_length, seed), BRAND)


def top_unseen_categories(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each user's top ten advertised categories, excluding those they interacted with."""
    model = FactorModel.in_service(spark, data_dir, CATEGORY, model_dir)
    ads, log = read_tables(spark, data_dir, "ad_feature", "behavior_log")
    advertised = pool_sizes(ads, CATEGORY).select("item_id")
    seen = log.select("user_id", F.col(CATEGORY.id_column).alias("item_id"))
    return _ranked_items(
        model.top_items(RECALL_DEPTH, advertised, exclude=seen), CATEGORY
    )


def _ranked_items(top_items: DataFrame, kind: ItemKind) -> DataFrame:
    ranked = explode_ranked(top_items, "matches", kind.rank_column)
    return ranked.withColumnRenamed("item_id", kind.id_column)


def similar_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's three nearest neighbors by cosine similarity, for candidate expansion."""
    brands = read_table(spark, data_dir, BRAND.factor_table).toDF("item_id", "vec")
    ranked = explode_ranked(find_similar_items(brands, NEIGHBORS), "matches", "rank")
    return ranked.toDF("brand_id", "neighbor_rank", "neighbor_id", "similarity")


def cold_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend their group's ten top-rated advertised categories to cold-start users."""
    log, profiles, ads, factors = read_tables(
        spark, data_dir, "behavior_log", "user_profile", "ad_feature", "user_factors"
    )
    group_key = F.coalesce(F.col("cms_group_id").cast("string"), F.lit("none")).alias(
        "group"
    )
    user_groups = profiles.select("user_id", group_key)
    group_ratings = (
        lookup_join(
            count_actions(log, ["user_id", "cate_id"]),
            user_groups,
            "user_id",
            origin=log,
        )
        .groupBy("group", "cate_id")
        .agg(F.sum(rating_in_tenths()).alias("tenths"))
        .filter("tenths > 0")
        .join(ads.select("cate_id").distinct(), "cate_id")
        .withColumn("group_rating", F.col("tenths") / 10)
    )
    order = [F.desc("tenths"), "cate_id"]
    top_categories = collect_top_n(
        group_ratings,
        ["group"],
        order,
        RECALL_DEPTH,
        ["cate_id", "group_rating"],
        "best",
    )
    cold_start_users = user_groups.join(
        factors.filter("cate_vec IS NOT NULL"), "user_id", "left_anti"
    )
    recommendations = lookup_join(
        cold_start_users, materialize(top_categories, "group-categories"), "group"
    )
    return explode_ranked(recommendations.drop("group"), "best", "cate_rank")


def _load_recall(
    spark: SparkSession, data_dir: str, kind: ItemKind, model_dir: str | None
) -> Recall:
    model = FactorModel.in_service(spark, data_dir, kind, model_dir)
    return Recall(model, read_table(spark, data_dir, "ad_feature"), kind)


def _sample_and_store_candidates(
    recall: Recall, recall_sets: DataFrame, seed: int, output: Output
) -> DataFrame:
    """Merge sampled ads and ``recall_sets`` into the candidate store; return one row per pool."""
    samples = add_to_store(
        recall.draw(with_replacement, seed), recall_sets, candidate_store(output)
    )
    return samples.select(
        "user_id",
        F.col("rank").alias(recall.kind.rank_column),
        F.col("item_id").alias(recall.kind.id_column),
        "pool_size",
        F.col("n_free").alias("n_draws"),
        "adgroup_ids",
        "n_new",
    )


def ad_recall_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Sample up to 500 ads from each user's top ten categories into the ``recall_sets`` store."""
    recall = _load_recall(spark, data_dir, CATEGORY, model_dir)
    recall_sets = read_table(spark, data_dir, "recall_sets")
    return _sample_and_store_candidates(
        recall, recall_sets, seed, Output(spark, out_dir)
    )


def ad_recall_by_brand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Sample up to 500 ads from each user's top ten brands into the ``recall_sets`` store."""
    recall = _load_recall(spark, data_dir, BRAND, model_dir)
    recall_sets = read_table(spark, data_dir, "recall_sets")
    return _sample_and_store_candidates(
        recall, recall_sets, seed, Output(spark, out_dir)
    )


def ad_recall_full_quota(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Fill each user's 500-ad quota by sampling from their top categories without replacement."""
    samples = _load_recall(spark, data_dir, CATEGORY, model_dir).draw(
        without_replacement, seed
    )
    return samples.filter("n_free > 0").selectExpr(
        "user_id",
        "rank AS cate_rank",
        "item_id AS cate_id",
        "score",
        "size(adgroup_ids) AS n_ads",
        "adgroup_ids",
    )


def candidate_set_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge category and brand candidates with the stored sets, recording each one's sources.

    Appends new user-ad pairs to ``recall_sets`` and writes source flags to ``merged_candidates``.
    """
    output = Output(spark, out_dir)
    store = candidate_store(output)
    input_sets = read_table(spark, data_dir, "recall_sets")
    existing = {
        "held": store.read() if store.exists() else input_sets.limit(0),
        "was_stored": input_sets,
    }
    recalls = {
        f"from_{kind.name}": _load_recall(spark, data_dir, kind, None)
        for kind in ITEM_KINDS
    }
    generated = {name: recall.draw(from_the_start) for name, recall in recalls.items()}
    total_quota = sum(
        recall.model.users.count() * recall.quota for recall in recalls.values()
    )
    candidate_sets, n_tasks = gather_sets(existing, generated, total_quota)
    sets_by_source = split_by_source(candidate_sets, [*existing, *generated])
    was_stored = F.expr("was_stored OR NOT (from_cate OR from_brand)")
    merged_table = output.table("merged_candidates")
    merged_table.replace(
        Packed(sets_by_source.withColumn("was_stored", was_stored), "adgroup_id")
    )
    new_candidates = (
        merged_table.read_lists("adgroup_id").filter("NOT held").select(store.keys)
    )
    store.append(Packed(new_candidates, "adgroup_id", n_tasks))
    return merged_table.read().drop("held")


JOBS = (
    top_categories_store,
    top_brands_store,
    approx_top_brands,
    top_unseen_categories,
    similar_brands,
    cold_user_categories,
    ad_recall_by_category,
    ad_recall_by_brand,
    ad_recall_full_quota,
    candidate_set_merge,
)
