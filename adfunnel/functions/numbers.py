"""Numeric and array column expressions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark sorts NaN above infinity."""
    return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def total(terms: list[Column]) -> Column:
    return reduce(operator.add, terms)


def dot(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null.

    The sum is unrolled because higher-order functions don't support code generation.
    """
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def log_loss_sum(logit: str) -> Column:
    """Return the total log loss of ``n_rows`` rows with ``n_clicks`` clicks and the same logit.

    Numerically stable: the result stays finite even for extreme logits.
    """
    return F.expr(
        f"n_rows * log1p(exp(-abs({logit})))"
        f" + (n_rows - n_clicks) * greatest({logit}, 0) - n_clicks * least({logit}, 0)"
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero. Unlike ``/``, this is exact for all 64-bit integers."""
    return F.call_function("div", dividend, F.lit(divisor))


def period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the period containing a timestamp, flooring negative values too."""
    quotient = integer_divide(epoch_seconds, period_seconds)
    return F.when(epoch_seconds % period_seconds < 0, quotient - 1).otherwise(quotient)


def format_id_list(ids: Column) -> Column:
    """Serialize an id array in the format used by the stores: ``[12, 7, 305]``."""
    return F.concat(
        F.lit("["), F.array_join(ids.cast("array<string>"), ", "), F.lit("]")
    )
