"""Exact evaluation metrics for click predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.numbers import log_loss_sum, sigmoid
from adfunnel.operators.ordering import with_quantile_bands
from adfunnel.sources.scratch import materialize

_SUM_COLUMNS = ("n_rows", "n_clicks", "loss", "expected_clicks")


def mean_log_loss(condition: Column, logit_col: str = "logit") -> Column:
    """Aggregate the mean log loss over cells matching ``condition``, or null if none match."""
    return F.sum(F.when(condition, log_loss_sum(logit_col))) / F.sum(
        F.when(condition, F.col("n_rows"))
    )


def compute_click_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n_rows, n_clicks, auc, log_loss and mean_probability per key.

    ``cells`` has the keys, ``logit``, ``n_rows`` and ``n_clicks``. AUC compares every clicked and
    unclicked pair of rows, counts ties as half, and is null if there are no such pairs. Pairs are
    counted within logit bands first and then across bands, so no task sorts all rows of a key.
    """
    logit = F.col("logit")
    n_rows = F.col("n_rows")
    n_clicks = F.col("n_clicks")
    counts = [F.sum(name).alias(name) for name in ("n_rows", "n_clicks")]
    counts_by_logit = materialize(cells.groupBy(*keys, "logit").agg(*counts), "logits")
    logit_stats = with_quantile_bands(counts_by_logit, "logit").withColumns(
        {
            "loss": log_loss_sum("logit"),
            "expected_clicks": n_rows * sigmoid(logit),
            "wins": n_clicks * 0.5 * (n_rows - n_clicks),
        }
    )
    totals = _merge_ranges(
        _merge_ranges(logit_stats, [*keys, "band"], "logit"), keys, "band"
    )
    return totals.select(
        *keys,
        "n_rows",
        "n_clicks",
        F.try_divide("wins", n_clicks.cast("double") * (n_rows - n_clicks)).alias(
            "auc"
        ),
        (F.col("loss") / n_rows).alias("log_loss"),
        (F.col("expected_clicks") / n_rows).alias("mean_probability"),
    )


def _merge_ranges(ranges: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge the statistics of each key's disjoint logit ranges.

    ``wins`` counts concordant pairs: those within a range, plus each of its clicks paired with
    every unclicked row in the lower ranges.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(
        F.sum(F.col("n_rows") - F.col("n_clicks")).over(preceding), F.lit(0)
    )
    concordant_pairs = (
        F.col("wins") + F.col("n_clicks").cast("double") * negatives_below
    )
    sums = [F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "wins")]
    return ranges.withColumn("wins", concordant_pairs).groupBy(*keys).agg(*sums)
