"""From shop actions to counts, and from counts to interest ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.domain import (
    MAX_ACTION_COUNT,
    ACTION_WEIGHT_TENTHS,
    ACTIONS,
    ITEM_KINDS,
    ItemKind,
)
from adfunnel.functions.numbers import all_not_null, total
from adfunnel.operators.ordering import top_n_per_group
from adfunnel.operators.skew import SALT, Salting
from adfunnel.sources.keyed import KeyedTable


def count_actions(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with a count per action, null where there is none.

    Null keys form groups, and so do rows with other tags. Conditional sums need one shuffle
    where a pivot needs two.
    """
    counts = [
        F.sum(F.when(F.col("btag") == action, 1)).alias(action) for action in ACTIONS
    ]
    return log.groupBy(*keys).agg(*counts)


def rating_in_tenths(counts: dict[str, Column] | None = None) -> Column:
    """A rating in whole tenths, from a count per action (by default the columns of that name)."""
    counts = counts or {action: F.col(action) for action in ACTIONS}
    return total(
        [
            F.least(F.coalesce(counts[action], F.lit(0)), F.lit(MAX_ACTION_COUNT))
            * tenths
            for action, tenths in ACTION_WEIGHT_TENTHS.items()
        ]
    )


def with_rating(counts: DataFrame) -> DataFrame:
    """Add ``rating``: the weighted sum of the capped counts, from 0 to 44."""
    return counts.withColumn("rating", rating_in_tenths() / 10)


def ratings_from_counts(counts: DataFrame, kind: ItemKind) -> DataFrame:
    """(user_id, item_id, rating) for the rows of a count table that have both ids."""
    rated = with_rating(counts.filter(all_not_null("user_id", kind.id_column)))
    return rated.select("user_id", F.col(kind.id_column).alias("item_id"), "rating")


def ratings_from_log(log: DataFrame, kind: ItemKind) -> DataFrame:
    """(user_id, item_id, rating) for every pair of the log that has both ids."""
    return ratings_from_counts(count_actions(log, ["user_id", kind.id_column]), kind)


def _stack_item_kinds() -> Column:
    entries = ", ".join(f"'{kind.name}', {kind.id_column}" for kind in ITEM_KINDS)
    return F.expr(f"stack({len(ITEM_KINDS)}, {entries}) AS (kind, item_id)")


def unpivot_item_kinds(rows: DataFrame, *columns: str) -> DataFrame:
    """Each row once under its category and once under its brand, as ``kind`` and ``item_id``."""
    return rows.select(_stack_item_kinds(), *columns).filter(all_not_null("item_id"))


def merge_counts(table: KeyedTable, log_batch: DataFrame, batch: int) -> bool:
    """Add a batch of the log to stored counts and ratings. False if it was applied before."""

    def add_up(rows: DataFrame) -> DataFrame:
        sums = [F.sum(action).alias(action) for action in ACTIONS]
        merged = rows.groupBy(table.keys).agg(
            *sums, F.max("last_batch").alias("last_batch")
        )
        return with_rating(merged).select(rows.columns)

    counts = with_rating(count_actions(log_batch, table.keys))
    return table.merge(counts.withColumn("last_batch", F.lit(batch)), add_up, batch)


def point_in_time_ratings(
    events: DataFrame, log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Per distinct ``keys``, the user's cate_rating and brand_rating from strictly earlier actions.

    Events have cate_id and brand_id besides the keys, which include user_id and time_stamp.
    Events and actions share one timeline per user and item, with running counts. Counts are
    capped, so a hot timeline needs only its earliest actions, and those few go to all its parts.
    """
    pair = ["user_id", "item_id", "kind"]
    counted = log.filter(
        all_not_null("user_id", "time_stamp") & F.col("btag").isin(*ACTIONS)
    )
    actions = unpivot_item_kinds(counted, "user_id", "time_stamp", "btag")
    moments = events.select(*keys, _stack_item_kinds())

    salting = Salting.of(actions.select(pair).union(moments.select(pair)), pair)
    hot, others = salting.split(actions)
    earliest = top_n_per_group(
        hot, [*pair, "btag"], ["time_stamp"], MAX_ACTION_COUNT
    ).drop("place")
    history = salting.replicate(earliest).unionByName(others.withColumn(SALT, F.lit(0)))
    timeline = salting.scatter(moments).unionByName(history, allowMissingColumns=True)
    # The hash speeds up the sort, which compares first keys fastest.
    so_far = (
        Window.partitionBy(F.xxhash64(*pair), *pair, SALT)
        .orderBy("time_stamp", F.asc_nulls_first("btag"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = {
        action: F.count_if(F.col("btag") == action).over(so_far) for action in ACTIONS
    }
    rated = timeline.withColumn("rating", rating_in_tenths(counts) / 10).filter(
        "btag IS NULL"
    )
    per_kind = [
        F.max(F.when(F.col("kind") == kind.name, F.col("rating"))).alias(
            f"{kind.name}_rating"
        )
        for kind in ITEM_KINDS
    ]
    return rated.groupBy(*keys).agg(*per_kind)
