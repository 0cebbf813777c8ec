"""Approximate distinct user counts from mergeable HyperLogLog and theta sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from playtally.functions import times
from playtally.functions.sketch_keys import sketch_key
from playtally.operators.enrich import upper_case_platforms
from playtally.operators.history import drop_nulls
from playtally.storage.scratch import materialize

# Base-2 logarithms of the sketch sizes: 0.8% standard error in at most 16 kB for HyperLogLog,
# and 0.4% in at most 1 MB for the theta sketches, which can also be intersected.
_HLL_PRECISION = 14
_THETA_PRECISION = 16


def build_daily_user_sketches(inits: DataFrame) -> DataFrame:
    """Compute ``init_count`` and a ``users`` HyperLogLog sketch per day, country and platform."""
    return (
        drop_nulls(inits, "user_id", "event_time")
        .groupBy(times.day_of(col("event_time")).alias("date"), "country", "platform")
        .agg(
            count("*").alias("init_count"),
            hll_sketch_agg(sketch_key("user_id"), _HLL_PRECISION).alias("users"),
        )
    )


def roll_up_user_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate weekly, monthly and all-time users per country."""
    period_starts = {
        "week": times.week_start(col("date")),
        "month": trunc("date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "country", "init_count", "users")
        .groupBy("grain", "period_start", "country")
        .agg(
            F.sum("init_count").alias("init_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def platform_audience_overlap(inits: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of platforms.

    Only platforms with at least 1% of inits are included, so at most 100 fixed-size sketches exist.
    """
    visits = upper_case_platforms(drop_nulls(inits, "user_id", "platform"))
    platform_counts = visits.groupBy("platform").count()
    is_major = col("count") * 100 >= platform_counts.agg(F.sum("count")).scalar()
    major_platforms = [
        row.platform for row in platform_counts.filter(is_major).collect()
    ]
    platform_sketches = materialize(
        visits.filter(col("platform").isin(major_platforms))
        .groupBy("platform")
        .agg(theta_sketch_agg(sketch_key("user_id"), _THETA_PRECISION).alias("users"))
    )

    other_platforms = array_remove(
        lit(major_platforms).cast("array<string>"), col("platform")
    )
    union_estimate = theta_sketch_estimate(theta_union_agg("users", _THETA_PRECISION))
    intersection_estimate = theta_sketch_estimate(theta_intersection_agg("users"))
    return (
        platform_sketches.withColumn("partner", explode(other_platforms))
        .groupBy(
            least("platform", "partner").alias("platform_a"),
            greatest("platform", "partner").alias("platform_b"),
        )
        .agg(
            union_estimate.alias("users_either"),
            least(intersection_estimate, union_estimate).alias("users_both"),
        )
    )
