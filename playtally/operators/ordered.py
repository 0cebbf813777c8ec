"""Skew-aware window functions for histories of any length.

``Window.partitionBy("user_id")`` sends all of a player's rows to one task, and the shared guest
account can hold a third of a table. This module range-partitions such keys into slices, using
sampled boundaries. The window runs within each slice, and the contribution of the other slices is
merged in from one summary row per slice. The result equals the plain window's for any boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.binding import bind_once
from playtally.functions.constants import constant_array
from playtally.operators import skew
from playtally.operators.joins import null_safe_join

SLICE = "_slice"

# These limits bound all collected or broadcast data, which is one row per sample.
_SAMPLES_PER_TASK = 64
_MAX_SAMPLES = 100_000
# Any key can be sampled once or twice by chance.
_MIN_SAMPLES_PER_SKEWED_KEY = 3


@dataclass(frozen=True)
class MergeableWindowFunction:
    """A window function that can be computed per slice and then merged.

    ``over`` is the function itself, and is applied to both rows and slice summaries.
    ``summarize`` aggregates a slice's values, given their sort keys. ``combine`` merges the result
    within a slice with the value carried over from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> MergeableWindowFunction:
    """Return the last non-null value in a key's preceding rows."""
    return MergeableWindowFunction(
        value,
        over=lambda values, window: last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> MergeableWindowFunction:
    """Return the value in a key's next row, or null for its last row. ``value`` must not be null."""
    return MergeableWindowFunction(
        value,
        over=lambda values, window: lead(values).over(window),
        summarize=min_by,
        combine=coalesce,
    )


def sum_before(value: Column) -> MergeableWindowFunction:
    """Sum ``value`` over a key's preceding rows, returning 0 if there are none."""
    return _mergeable_sum(
        value, lambda values, window: F.sum(values).over(_preceding_frame(window))
    )


def sum_of_others(value: Column) -> MergeableWindowFunction:
    """Sum ``value`` over a key's rows, excluding the current row. ``value`` must not be null."""
    return _mergeable_sum(
        value,
        lambda values, window: F.sum(values).over(_unbounded_frame(window)) - values,
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``keys`` (possibly empty) and sorted by ``order``.

    Ties are ordered arbitrarily. ``cuts`` holds the slice boundaries of the skewed keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[dict]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_by: Sequence[str] = (),
    ) -> SkewAwareWindow:
        """Sample slice boundaries from ``rows``, which need only resemble the input to ``scan``.

        Sampling filters on the hash of ``sample_by``, which defaults to ``order``. If these are
        source table columns, the filter is applied at the table scan, avoiding a large shuffle.
        """
        threshold = skew.get_skew_threshold(rows.sparkSession)
        sample_interval = skew.get_sample_interval(threshold)
        num_buckets = min(
            _SAMPLES_PER_TASK * skew.get_shuffle_partitions(rows.sparkSession),
            _MAX_SAMPLES,
        )
        sort_key = _sort_key(keys, order)
        sort_key_hash = xxhash64(sort_key)
        samples = (
            rows.filter(xxhash64(*(sample_by or order)) % sample_interval == 0)
            .groupBy(pmod(sort_key_hash, num_buckets))
            .agg(
                to_json(min_by(sort_key, sort_key_hash)).alias("position"),
                F.count("*").alias("rows"),
            )
            .collect()
        )
        boundaries = [json.loads(row.position) for row in samples]
        rows_per_sample = (
            sample_interval * sum(row.rows for row in samples) / max(len(samples), 1)
        )
        skewed_hashes = {
            key_hash
            for key_hash, count in Counter(
                boundary["_key"] for boundary in boundaries
            ).items()
            if count >= _MIN_SAMPLES_PER_SKEWED_KEY
            and count * rows_per_sample > threshold
        }
        return cls(
            keys,
            order,
            [boundary for boundary in boundaries if boundary["_key"] in skewed_hashes],
        )

    def scan(self, rows: DataFrame, **functions: MergeableWindowFunction) -> DataFrame:
        """Add one column per window function, shuffling the rows only once."""
        sliced = self.slice(rows)
        partition_cols = [*self.keys, SLICE]
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        partial_results = sliced.withColumns(
            {name: fn.over(fn.value, window) for name, fn in functions.items()}
        )
        carry_cols = {name: f"_carried_{name}" for name in functions}
        carry_values = self._carries(
            sliced, {carry_cols[name]: fn for name, fn in functions.items()}
        )
        joined = null_safe_join(
            partial_results, broadcast(carry_values), partition_cols, "left"
        )
        return joined.withColumns(
            {
                name: fn.combine(col(name), col(carry_cols[name]))
                for name, fn in functions.items()
            }
        ).drop(SLICE, *carry_cols.values())

    def slice(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE``: the number of boundaries at or before the row, or null for non-skewed keys."""
        sort_key = _sort_key(self.keys, self.order)
        boundaries = sort_array(
            constant_array(self.cuts, rows.select(sort_key).schema[0].dataType)
        )
        strides = [
            1 << bit for bit in reversed(range(len(self.cuts).bit_length() or 1))
        ]

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                next_index = index + stride
                return when(
                    try_element_at(boundaries, next_index) <= target, next_index
                ).otherwise(index)

            return aggregate(lit(strides), lit(0), advance)

        return rows.withColumn(
            SLICE, when(self._is_busy(), bind_once(sort_key, binary_search))
        )

    def _is_busy(self) -> Column:
        return _key_hash(self.keys).isin(
            list({boundary["_key"] for boundary in self.cuts})
        )

    def _carries(
        self, sliced: DataFrame, functions: dict[str, MergeableWindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            sliced.filter(self._is_busy())
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    fn.summarize(fn.value, sort_key).alias(name)
                    for name, fn in functions.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_exprs = {
            name: fn.over(col(name), summary_window) for name, fn in functions.items()
        }
        return summaries.withColumns(carry_exprs)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    value_col: str,
    time_cols: Sequence[str] = ("event_time",),
    tie_break: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Add ``value_col`` to each left row from its key's latest right row at or before its time.

    Ties on ``time_cols`` resolve to the last row by ``tie_break``; together they must uniquely
    identify each side's rows. ``value_col`` must not be null in ``right``, so wrap nullable values
    in a struct.
    """
    timeline = right.select(
        key, *time_cols, *tie_break, value_col, lit(False).alias("_is_probe")
    )
    timeline = timeline.unionByName(left.withColumn("_is_probe", lit(True)), True)
    window = SkewAwareWindow.of(timeline, [key], [*time_cols, "_is_probe", *tie_break])
    filled = window.scan(timeline, _latest=last_before(col(value_col)))
    return filled.filter("_is_probe").select(
        *left.columns, col("_latest").alias(value_col)
    )


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(_key_hash(keys).alias("_key"), *order)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _mergeable_sum(
    value: Column, over: Callable[[Column, WindowSpec], Column]
) -> MergeableWindowFunction:
    return MergeableWindowFunction(
        value,
        over=over,
        summarize=lambda values, sort_key: F.sum(values),
        combine=lambda partial_sum, carried_sum: zeroifnull(partial_sum)
        + zeroifnull(carried_sum),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
