"""Test that deduplication keeps partition sizes bounded regardless of history size."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from playtally.operators.history import deduplicate_records
from playtally.plans import predictions
from tests.compare import assert_same_rows


@pytest.mark.parametrize("records", [2_500_000, 5_000_000])
def test_partition_size_stays_bounded_as_history_grows(spark, records):
    with_duplicates_df = spark.range(records + 1000).select(
        (col("id") % records).alias("record_id")
    )
    partitions = (
        deduplicate_records(with_duplicates_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    partition_sizes = [partition["count"] for partition in partitions]
    assert sum(partition_sizes) == records
    assert max(partition_sizes) < 260_000


def test_suspicion_scores_are_independent_of_partition_size(
    spark, awkward_data, request
):
    expected = predictions.suspicious_player_scores(spark, awkward_data).collect()
    assert expected
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        predictions.suspicious_player_scores(spark, awkward_data), expected
    )
