"""Jobs that compute action counts, ratings and profiling statistics from the behaviour log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.domain import (
    MAX_ACTION_COUNT,
    ACTIONS,
    BRAND,
    CATEGORY,
    ITEM_KINDS,
    ItemKind,
)
from adfunnel.operators.ordering import union_all
from adfunnel.operators.ratings import (
    count_actions,
    merge_counts,
    unpivot_item_kinds,
    with_rating,
)
from adfunnel.operators.sketches import find_heavy_hitters, estimate_item_reach
from adfunnel.session import run_concurrently
from adfunnel.sources.output import Output
from adfunnel.sources.tables import read_table
from adfunnel.sources.versioned import VersionedTable

PERCENTILES = (50, 90, 99)


def count_table(output: Output, kind: ItemKind) -> VersionedTable:
    return output.table(f"{kind.name}_count", "csv")


def behavior_count_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write action counts per (user, category) and per (user, brand) as CSV with a header."""
    output = Output(spark, out_dir)
    behavior_log = read_table(spark, data_dir, "behavior_log")
    for kind in ITEM_KINDS:
        count_table(output, kind).check_writable(overwrite)

    def write_counts(kind: ItemKind) -> DataFrame:
        table = count_table(output, kind)
        table.replace(count_actions(behavior_log, ["user_id", kind.id_column]))
        counts = table.read().withColumnRenamed(kind.id_column, "item_id")
        return counts.select(F.lit(kind.name).alias("kind"), "*")

    return union_all(run_concurrently(spark, write_counts, ITEM_KINDS))


def _ratings(spark: SparkSession, data_dir: str, kind: ItemKind) -> DataFrame:
    counts = count_actions(
        read_table(spark, data_dir, "behavior_log"), ["user_id", kind.id_column]
    )
    return with_rating(counts).drop(*ACTIONS)


def cate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-category ratings from capped, weighted action counts."""
    return _ratings(spark, data_dir, CATEGORY)


def brand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-brand ratings from capped, weighted action counts."""
    return _ratings(spark, data_dir, BRAND)


def merge_behavior_batch(batch_df: DataFrame, batch: int, output: Output) -> DataFrame:
    """Merge a batch into the stored category counts, skipping batch ids already applied."""
    table = output.keyed("cate_totals", "user_id", CATEGORY.id_column)
    output.report(
        "cate_totals", batch=batch, applied=merge_counts(table, batch_df, batch)
    )
    return table.read()


def merge_new_behavior(
    spark: SparkSession, data_dir: str, out_dir: str, *, batch: int
) -> DataFrame:
    """Merge a new batch of the log into the stored category counts and ratings, exactly once."""
    batch_df = read_table(spark, data_dir, "behavior_log")
    return merge_behavior_batch(batch_df, batch, Output(spark, out_dir))


def _read_rated_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log rows used for ratings: those with a user id and a known action."""
    behavior_log = read_table(spark, data_dir, "behavior_log")
    return behavior_log.filter(
        F.col("user_id").isNotNull() & F.col("btag").isin(*ACTIONS)
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users per action on each category and brand, for audience sizing."""
    actions = _read_rated_actions(spark, data_dir)
    return union_all(estimate_item_reach(actions, kind) for kind in ITEM_KINDS)


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of action counts per user-item pair, to validate the action count cap.

    The percentiles are exact because they come from a full histogram of the counts. The histogram
    stays small, since n log rows produce at most sqrt(2n) distinct counts.
    """
    group_keys = ["kind", "btag"]
    count_value = F.col("count_value")
    frequency = F.col("pairs")
    histogram = (
        unpivot_item_kinds(_read_rated_actions(spark, data_dir), "user_id", "btag")
        .groupBy(*group_keys, "user_id", "item_id")
        .agg(F.count("*").alias("count_value"))
        .groupBy(*group_keys, "count_value")
        .agg(F.count("*").alias("pairs"))
    )
    window = Window.partitionBy(group_keys)
    cumulative_counts = histogram.select(
        "*",
        F.sum(frequency).over(window.orderBy(count_value)).alias("at_or_below"),
        F.sum(frequency).over(window).alias("n_pairs"),
        F.sum(F.when(count_value > MAX_ACTION_COUNT, frequency).otherwise(0))
        .over(window)
        .alias("n_over_cap"),
    )
    return (
        cumulative_counts.withColumn("pct", F.explode(F.lit(list(PERCENTILES))))
        .filter("100 * at_or_below >= pct * n_pairs")
        .groupBy(*group_keys, "pct", "n_pairs", "n_over_cap")
        .agg(F.min(count_value).alias("count_value"))
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the log's heavy hitters among users (likely crawlers), categories and brands."""
    columns = {"user": "user_id"} | {kind.name: kind.id_column for kind in ITEM_KINDS}
    return find_heavy_hitters(
        read_table(spark, data_dir, "behavior_log"), columns, share, error=share / 10
    )


JOBS = (
    behavior_count_tables,
    cate_ratings,
    brand_ratings,
    merge_new_behavior,
    approx_item_reach,
    approx_count_quantiles,
    approx_heavy_keys,
)
