"""As-of (point-in-time) join of events to the value in effect at event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.domain import DAY
from adfunnel.functions.numbers import all_not_null, period_index
from adfunnel.operators.skew import SALT, Salting


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    value_column: str,
    period: int = DAY,
) -> DataFrame:
    """Add ``value_column`` from the key's latest change at or before each event's timestamp.

    Both inputs need ``key`` and ``time_stamp``. Ties within a second resolve to the largest value.
    Events with no matching change, a null key or a null timestamp get null.

    Each key's timeline is bucketed into periods, each starting with the value carried forward
    from earlier ones. Periods are then independent and hold at most one change per second, so
    skewed periods can be salted and the events are shuffled only once.
    """
    period_expr = period_index(F.col("time_stamp"), period).alias("_period")
    bucketed_events = events.select("*", period_expr)
    per_second = changes.filter(all_not_null(key, "time_stamp")).groupBy(
        key, "time_stamp"
    )
    change = F.struct("time_stamp", F.max(value_column).alias(value_column)).alias(
        "_change"
    )
    bucketed_changes = per_second.agg(change).select("*", period_expr)

    periods = bucketed_events.select(key, "_period").filter(
        all_not_null(key, "_period")
    )
    closing_values = (
        periods.distinct()
        .unionByName(bucketed_changes.drop("time_stamp"), allowMissingColumns=True)
        .groupBy(key, "_period")
        .agg(F.max("_change").alias("_change"))
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values = closing_values.withColumn(
        "_change", F.max("_change").over(prior_window)
    ).dropna()

    # Opening values have null timestamps and sort first; on ties, changes sort before events.
    salting = Salting.of(bucketed_events, [key, "_period"])
    values = salting.replicate(
        bucketed_changes.unionByName(opening_values, allowMissingColumns=True)
    )
    timeline = salting.scatter(bucketed_events).unionByName(
        values, allowMissingColumns=True
    )
    is_event = F.col("_change").isNull()
    fill_window = (
        Window.partitionBy(key, "_period", SALT)
        .orderBy("time_stamp", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        value_column,
        F.last("_change", ignorenulls=True).over(fill_window)[value_column],
    )
    return forward_filled.filter(is_event).select(*events.columns, value_column)
