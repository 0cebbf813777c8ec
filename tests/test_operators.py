"""Tests that skew-aware operators match their standard equivalents and distribute hot keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lead,
    lit,
    spark_partition_id,
    zeroifnull,
)

from playtally.operators.baskets import count_common_buyers
from playtally.operators.joins import SkewedKeys, salted_join
from playtally.operators.ordered import (
    SLICE,
    SkewAwareWindow,
    last_before,
    next_value,
    sum_before,
    sum_of_others,
)
from playtally.operators.ranking import exact_percentiles
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows share one key, mostly with the same time."""
    rng = random.Random(3)
    keys = ["hot"] * 4 + ["a", "m", "z", None]
    times = [5] * 9 + [1, 9]
    values = [None] * 30 + [1, 2]
    rows = [
        (rng.choice(keys), rng.choice(times), i, rng.choice(values)) for i in range(800)
    ]
    return spark.createDataFrame(rows, "key string, time int, id long, sparse int")


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
def test_scans_match_native_window_functions(skewed, keys):
    skew_window = SkewAwareWindow.of(skewed, keys, ["time", "id"])
    assert len(skew_window.cuts) > 100
    actual_df = skew_window.scan(
        skewed,
        last=last_before(col("sparse")),
        following=next_value(col("id")),
        before=sum_before(col("sparse")),
        others=sum_of_others(col("id")),
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        last("sparse", ignorenulls=True).over(preceding_window),
        lead("id").over(window),
        zeroifnull(F.sum("sparse").over(preceding_window)),
        F.sum("id").over(Window.partitionBy(*keys)) - col("id"),
    )
    assert_same_rows(actual_df, expected_df)


def test_scan_results_are_independent_of_range_boundaries(skewed):
    other_df = skewed.withColumns(
        {"time": col("id").cast("int") % 12, "id": -col("id")}
    )
    unsplit_window = SkewAwareWindow(["key"], ["time", "id"], cuts=[])
    mismatched_window = SkewAwareWindow.of(other_df, ["key"], ["time", "id"])
    scans = {"last": last_before(col("sparse")), "following": next_value(col("id"))}
    assert mismatched_window.cuts
    assert_same_rows(
        mismatched_window.scan(skewed, **scans), unsplit_window.scan(skewed, **scans)
    )


def test_hot_key_is_split_across_slices_and_partitions(skewed):
    skew_window = SkewAwareWindow.of(skewed, ["key"], ["time", "id"])
    by_slice = skew_window.slice(skewed).groupBy("key", SLICE)
    by_partition = skew_window.scan(skewed, before=sum_before(lit(1))).groupBy(
        spark_partition_id()
    )
    assert max(row["count"] for row in by_slice.count().collect()) < 200
    assert (
        max(
            row_count
            for _, row_count, _ in by_partition.agg(
                count("*"), F.max("before")
            ).collect()
        )
        < 200
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("q", 3), (None, 4)], "key string, n int"
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_fact_join_is_correct_after_cache_is_cleared(spark, skewed):
    lookup_df = spark.createDataFrame([("hot", 1), ("a", 2)], "key string, n int")
    with SkewedKeys.of(skewed, "key").joining(skewed, "key") as join_to_facts:
        assert_same_rows(join_to_facts(lookup_df), skewed.join(lookup_df, "key"))
        spark.catalog.clearCache()
        assert_same_rows(join_to_facts(lookup_df), skewed.join(lookup_df, "key"))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=40).select(
        (col("id") < 0).cast("int").alias("key")
    )
    joined_df = SkewedKeys.of(duplicates_df, "key").join(
        duplicates_df, duplicates_df.distinct(), "key"
    )
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 1500


def test_percentiles_use_nearest_rank_method(spark):
    rows = [("a", n) for n in range(1, 201)]
    rows += [("b", 7)] * 99 + [("b", 8), ("b", None), (None, 3)]
    df = spark.createDataFrame(rows, "key string, value int")
    percentiles_df = exact_percentiles(
        df, ["key"], "value", {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    )
    assert_same_rows(
        percentiles_df, [("a", 2, 100, 198, 200), ("b", 7, 7, 7, 8), (None, 3, 3, 3, 3)]
    )


@pytest.mark.parametrize("min_common", [1, 3])
def test_common_buyers_with_several_very_large_baskets(spark, min_common):
    rng = random.Random(5)
    catalogue = [f"p{i}" for i in range(90)]
    basket_sizes = [90, 70, 50, 50, 40] + [rng.randint(1, 4) for _ in range(60)]
    baskets = [sorted(rng.sample(catalogue, size)) for size in basket_sizes]
    buyer_counts = Counter()
    pair_counts = defaultdict(int)
    for basket in baskets:
        buyer_counts.update(basket)
        for pair in combinations(basket, 2):
            pair_counts[pair] += 1
    purchases = [
        (f"u{user}", product)
        for user, basket in enumerate(baskets)
        for product in basket
    ]
    purchases_df = spark.createDataFrame(purchases, "user_id string, product_id string")
    expected = [
        (a, b, buyer_counts[a], buyer_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_common
    ]
    assert_same_rows(
        count_common_buyers(purchases_df, min_common, products_per_tile=8), expected
    )
