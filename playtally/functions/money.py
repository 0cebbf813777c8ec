"""Purchase amounts and revenue. NaN and infinities are excluded because they would corrupt sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

_CENT_SCALE_FACTOR = 2.0**-80


def purchase_amount() -> Column:
    """Return ``purchase_value`` if it is finite, otherwise null."""
    value = col("purchase_value")
    return when(F.abs(value) < float("inf"), value)


def revenue() -> Column:
    """Sum purchase amounts without rounding; null if there are none."""
    return F.sum(purchase_amount())


def revenue_or_zero() -> Column:
    return coalesce(revenue(), lit(0.0))


def total_cents() -> Column:
    """Sum amounts after rounding each to whole cents (half away from zero); 0 if there are none.

    Returns a struct that sorts by the total. ``exact`` is a high-precision decimal, or null if
    extreme amounts overflow it. ``size`` is proportional to the sum and cannot overflow.
    """
    cents = (purchase_amount() * 100).try_cast("decimal(28,0)")
    exact_sum = zeroifnull(F.sum(cents))
    overflow_sum = zeroifnull(
        F.sum(when(cents.isNull(), purchase_amount() * _CENT_SCALE_FACTOR * 100))
    )
    scaled_total = overflow_sum + exact_sum.cast("double") * _CENT_SCALE_FACTOR
    return struct(
        scaled_total.alias("size"), when(overflow_sum == 0, exact_sum).alias("exact")
    )
