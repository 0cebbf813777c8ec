"""Joins that handle data skew, where one key, such as a shared guest account, holds most rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType

from playtally.functions.constants import constant_array
from playtally.operators import skew
from playtally.storage.scratch import cached

_SALT = "_salt"

# Using several salts per task evens out the hash distribution. The same factor caps how many keys
# are salted: any other key has less than an eighth of one task's share of the rows.
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with too many rows for one task, stored as a mapping from key hash to salt count.

    Spark's adaptive skew handling does not apply when one side of a join comes directly from an
    aggregation, as a per-player lookup usually does, so the keys are salted explicitly. Which
    keys are treated as skewed affects only the balance of a join, never its result.
    """

    salts: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, rows_per_salt: int | None = None
    ) -> SkewedKeys:
        """Detect skewed keys by sampling the key column."""
        threshold = rows_per_salt or skew.get_skew_threshold(df.sparkSession)
        sample_interval = skew.get_sample_interval(threshold)
        counts = df.select(key).sample(1 / sample_interval, seed=0).groupBy(key).count()
        return cls.of_counts(
            counts.withColumn("count", col("count") * sample_interval), key, threshold
        )

    @classmethod
    def of_counts(
        cls, counts: DataFrame, key: str, rows_per_salt: int | None = None
    ) -> SkewedKeys:
        """Detect skewed keys from a DataFrame with a precomputed ``count`` per key."""
        threshold = rows_per_salt or skew.get_skew_threshold(counts.sparkSession)
        max_salts = _SALTS_PER_TASK * skew.get_shuffle_partitions(counts.sparkSession)
        skewed = counts.filter(col("count") > threshold).select(xxhash64(key), "count")
        top_keys = skewed.orderBy(desc("count")).take(max_salts)
        return cls(
            {
                key_hash: min(math.ceil(count / threshold), max_salts)
                for key_hash, count in top_keys
            }
        )

    def contains(self, key: str) -> Column:
        return xxhash64(key).isin(list(self.salts))

    def salt_count(self, key: str) -> Column:
        """Return the number of salts for each row's key, or 1 if the key is not skewed."""
        hashes = constant_array(self.salts, LongType())
        salts_by_hash = map_from_arrays(
            hashes, constant_array(self.salts.values(), IntegerType())
        )
        return when(self.contains(key), salts_by_hash[xxhash64(key)]).otherwise(1)

    def join(
        self, facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join on ``key``, salting the facts of skewed keys and replicating their lookup rows.

        Inner, left, semi and anti joins give the usual result. A right join can add unmatched
        copies of a replicated lookup row, so it only suits aggregations that ignore missing facts.
        """
        return (
            self._deal(facts, key)
            .join(self._copy(lookup, key), self._on(key), how)
            .drop(_SALT)
        )

    @contextmanager
    def joining(
        self, facts: DataFrame, key: str
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that inner-joins the same facts to successive lookups.

        The facts are shuffled, sorted and cached once, so each join shuffles only its lookup.
        """
        join_keys = self._on(key)
        with cached(
            self._deal(facts, key)
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
        ) as cached_facts:
            yield lambda lookup: cached_facts.join(
                self._copy(lookup, key).hint("merge"), join_keys
            ).drop(_SALT)

    def _on(self, key: str) -> list[str]:
        return [key, _SALT] if self.salts else [key]

    def _deal(self, facts: DataFrame, key: str) -> DataFrame:
        if not self.salts:
            return facts
        # The partition id spreads identical rows across salts and is stable across task retries.
        row_hash = F.hash(spark_partition_id(), "*")
        return facts.withColumn(_SALT, pmod(row_hash, self.salt_count(key)))

    def _copy(self, lookup: DataFrame, key: str) -> DataFrame:
        if not self.salts:
            return lookup
        return lookup.withColumn(
            _SALT, explode(sequence(lit(0), self.salt_count(key) - 1))
        )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect skew and apply ``SkewedKeys.join``. The facts should be cheap to read twice."""
    return SkewedKeys.of(facts, key).join(facts, lookup, key, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left or anti join using null-safe equality on the join keys."""
    renames = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(renamed)) for key, renamed in renames.items()]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )
