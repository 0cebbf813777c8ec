"""Top-N rankings and exact order statistics that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from playtally.operators.ordered import SkewAwareWindow, sum_before, sum_of_others
from playtally.storage.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies a limit on ``row_number`` before the shuffle, so each task emits at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def rank_ranges(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with the value's range of ranks in ascending order.

    The range runs from ``below`` (exclusive) to ``through`` (inclusive), out of ``total``. Equal
    values are aggregated before sorting, so a frequent value takes only one row.
    """
    count = col("count")
    counts = materialize(df.groupBy(*keys, value_col).count())
    window = SkewAwareWindow.of(counts, keys, [value_col])
    ranked = window.scan(counts, below=sum_before(count), rest=sum_of_others(count))
    return ranked.select(
        *keys,
        value_col,
        "below",
        (col("below") + count).alias("through"),
        (col("rest") + count).alias("total"),
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one named column for each.

    Percentile p is the value at rank ceil(p*n/100) among the group's n non-null values.
    """
    ranges = rank_ranges(df.filter(col(value_col).isNotNull()), keys, value_col)
    cumulative_count = col("through")
    total = col("total")
    return ranges.groupBy(*keys).agg(
        *(
            F.min(
                when(cumulative_count * 100 >= total * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
