"""Skew detection thresholds and partition sizing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

SKEW_THRESHOLD_SETTING = "spark.playtally.busyKeyRows"
_DEFAULT_SKEW_THRESHOLD = "50000"

TASK_ROWS_SETTING = "spark.playtally.taskRows"
_DEFAULT_TASK_ROWS = "250000"

# This many sampled rows of a key are enough to estimate its row count to within about 7%.
_SAMPLES_PER_SKEWED_KEY = 200


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, _DEFAULT_SKEW_THRESHOLD))


def get_sample_interval(skew_threshold: int) -> int:
    """Return N such that a 1-in-N sample detects keys with at least ``skew_threshold`` rows."""
    return max(skew_threshold // _SAMPLES_PER_SKEWED_KEY, 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a nearly unique key so that partition size does not grow with the table.

    By default, Spark sizes partitions by compressed bytes, which can mean millions of narrow rows
    and a hash table many times that size. Input that fits in one task is returned unchanged.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        df.count() / int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))
    )
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), key
    )
