"""Incrementally refresh recall from new landing files, without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import CATEGORY, DEFAULT_SEED
from adfunnel.kernels.draws import with_replacement
from adfunnel.operators import deliveries
from adfunnel.operators.als import FitSettings, solve_side
from adfunnel.operators.candidates import Recall, candidate_store
from adfunnel.operators.factors import FactorModel
from adfunnel.operators.ratings import merge_counts, ratings_from_counts
from adfunnel.operators.sets import insert_absent_lists, insert_absent_pairs
from adfunnel.operators.skew import lookup_join
from adfunnel.plans.ingest import upsert_ad_catalogue
from adfunnel.plans.recall import top_items_store, recommend_top_items
from adfunnel.plans.runs import Run
from adfunnel.sources import files
from adfunnel.sources.landing import landing_path, read_landing
from adfunnel.sources.output import Output
from adfunnel.sources.schemas import FACTORS, SCHEMAS
from adfunnel.sources.scratch import materialize
from adfunnel.sources.versioned import Packed

SAVED_STATE = (
    "behavior_log",
    "ad_feature",
    "user_factors",
    "cate_factors",
    "recall_sets",
)
# Batch ID for each store's one-time load of the saved state. Incremental batches start at 1.
SAVED_BATCH = 0
# Round scores so that run-to-run floating-point noise in the vectors cannot break ties.
SCORE_DECIMALS = 6


def daily_refresh_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Merge new landing files and refresh active users' vectors, top categories and candidates.

    The stores in ``out_dir`` are initialized from the saved state in ``data_dir``. Later runs read
    only new files and the affected users' stored rows. Reprocessing a file is a no-op. If a run is
    interrupted after merging counts, the next run refreshes the pending users.

    Returns one row per refreshed user and top-ten category, with the ads sampled from it.
    """
    output = Output(spark, out_dir)
    landing_dir = landing_dir or data_dir
    source_path = landing_path(spark, landing_dir)
    landing_fingerprint = [source_path, *files.fingerprint(spark, source_path)]
    run = Run(output, data_dir, SAVED_STATE, delivered=landing_fingerprint, seed=seed)
    lines = read_landing(spark, landing_dir)
    category_factors = run.read(CATEGORY.factor_table).toDF("item_id", "vec")
    counts_table = output.keyed("refresh_counts", "user_id", "cate_id")
    vectors_table = output.table("refresh_vectors")
    samples_table = output.table("refresh_draws")

    def load_refreshed_model() -> FactorModel:
        return FactorModel(
            vectors_table.read(), category_factors, decimals=SCORE_DECIMALS
        )

    def merge_ads() -> None:
        upsert_ad_catalogue(lines, run.read("ad_feature"), output)

    def merge_behavior() -> None:
        merge_counts(counts_table, run.read("behavior_log"), SAVED_BATCH)
        batch, new_lines = deliveries.get_unprocessed_lines(
            deliveries.filter_table_lines(lines, "behavior_log"), counts_table
        )
        merge_counts(
            counts_table,
            deliveries.parse_lines(new_lines, SCHEMAS["behavior_log"]),
            batch,
        )

    def solve_active_users() -> None:
        last_refreshed_batch = output.last_report("refresh").get(
            "last_batch", SAVED_BATCH
        )
        changed_counts = counts_table.read_above("last_batch", last_refreshed_batch)
        changed_ratings = lookup_join(
            ratings_from_counts(changed_counts, CATEGORY),
            category_factors.drop("vec"),
            "item_id",
        )
        active_users = materialize(
            changed_ratings.select("user_id").distinct(), "active-users"
        )
        ratings = materialize(
            ratings_from_counts(counts_table.read_keys(active_users), CATEGORY),
            "ratings",
        )
        last_batch = max(last for _, last in counts_table.manifest().batches)
        user_vectors = solve_side(ratings, "user_id", category_factors, FitSettings())
        vectors_table.replace(user_vectors, info={"last_batch": last_batch})

    def store_vectors() -> None:
        store = output.keyed("user_factors", "user_id")
        store.insert_absent(run.read("user_factors"), SAVED_BATCH)
        updates = vectors_table.read().select(
            "user_id", F.col("vec").cast(FACTORS).alias("cate_vec")
        )
        store.upsert(
            updates.join(store.read_keys(updates).drop("cate_vec"), "user_id", "left")
        )

    def store_top_lists() -> None:
        top_items_store(output, CATEGORY).upsert(
            recommend_top_items(load_refreshed_model(), CATEGORY)
        )

    def draw_candidates() -> None:
        recall = Recall(
            load_refreshed_model(), output.table("ad_feature").read(), CATEGORY
        )
        samples_table.replace(Packed(recall.draw(with_replacement, seed)))

    def store_candidates() -> None:
        store = candidate_store(output)
        insert_absent_pairs(store, run.read("recall_sets"), SAVED_BATCH)
        insert_absent_lists(store, samples_table.read())

    def finish() -> None:
        output.report(
            "refresh",
            n_users=vectors_table.read().count(),
            **vectors_table.manifest().info,
        )

    run.side_by_side(
        lambda: run.stages(merge_ads),
        lambda: run.stages(merge_behavior, solve_active_users),
    )
    run.side_by_side(
        lambda: run.stages(store_vectors, store_top_lists),
        lambda: run.stages(draw_candidates, store_candidates),
    )
    run.stages(finish)
    return samples_table.read().selectExpr(
        "user_id",
        "rank AS cate_rank",
        "item_id AS cate_id",
        "score",
        "pool_size",
        "adgroup_ids",
    )


JOBS = (daily_refresh_run,)
