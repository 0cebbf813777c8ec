"""Exact top-k inner-product search over vectors bucketed by norm.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Since q.p = |q| |p| cos(q, p), a
score threshold translates to a cosine threshold within a bucket of vectors with similar norms. If
that threshold exceeds 1, the bucket is skipped. If it is high, candidates are pruned by how close
their coordinates are to the query's; otherwise they are pruned by norm. Inner products are computed
for the remaining candidates.

The largest-norm vectors are searched first to get a score threshold for each query. Queries and
buckets are split into blocks, and each task processes a tile (one block of each), so neither side
is broadcast and bucket sizes can be arbitrarily skewed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    ifnull,
    inline,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from playtally.functions.constants import constant_array
from playtally.llm.batches import enumerate_ranges
from playtally.llm.frames import save
from playtally.operators.skew import get_shuffle_partitions

# Maximum ratio between norms in a bucket. The range of a double needs fewer than 8,000 buckets.
_BUCKET_RATIO = 1.1
_BUCKET_SCHEMA = "bucket long, longest double, blocks int"

_MIN_BLOCK_ROWS = 8192
_MAX_BLOCK_COMPONENTS = 4 << 20

# At or above this cosine threshold, coordinate ranges are selective enough to justify the lookup.
_COORDINATE_PRUNING_THRESHOLD = 0.9
_FOCUS_COORDINATES = 5
_QUERY_BATCH_SIZE = 128

# Relative tolerance applied to bounds so that rounding errors never prune a tie.
_EPSILON = 1e-7


def find_top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = False,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query.

    Both inputs need an integer ``vec_id`` and a numeric array ``embedding``. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. If both sides
    have integer arrays, scores are exact longs that saturate on overflow; otherwise they are
    doubles. ``exclude_own`` excludes the vector with the same id as the query. ``block_rows`` only
    affects task size, and by default scales with the workload.

    Rows with a null id, a null vector, or a null or non-finite component or norm are dropped.
    Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. The result is empty if either input is empty.
    """
    exact = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    search = _TopKSearch(k, exclude_own, exact)
    bucket = floor(log(_BUCKET_RATIO, greatest("norm", lit(1e-170))))
    vectors = save(_with_norms(vectors).withColumn("bucket", bucket), "vectors")
    queries = save(_with_norms(queries), "queries")

    aggs = F.max("norm"), count("*"), F.max(size("embedding"))
    stats_df = (
        vectors.groupBy("bucket").agg(*aggs).toDF("bucket", "longest", "rows", "width")
    )
    stats = sorted(stats_df.collect(), reverse=True)
    query_count = queries.count()
    block_rows = block_rows or _choose_block_size(
        query_count, stats, get_shuffle_partitions(queries.sparkSession)
    )
    specs = [
        {**row.asDict(), "blocks": math.ceil(row.rows / block_rows)} for row in stats
    ]
    buckets = constant_array(specs, StructType.fromDDL(_BUCKET_SCHEMA))
    bucketed = vectors.join(
        broadcast(vectors.sparkSession.tvf.inline(buckets)), "bucket"
    )
    bucketed = bucketed.withColumn("block", _hash_partition(col("blocks")))
    num_query_blocks = max(math.ceil(query_count / block_rows), 1)
    queries = queries.withColumn("query_block", _hash_partition(lit(num_query_blocks)))

    # Seed the thresholds from the first blocks of the largest-norm buckets (about one full block).
    offsets = accumulate((spec["rows"] / spec["blocks"] for spec in specs), initial=0)
    top_buckets = [
        spec["bucket"]
        for spec, offset in zip(specs, offsets)
        if offset < block_rows / 2
    ]
    seeds = bucketed.filter(col("bucket").isin(top_buckets) & (col("block") == 0))
    queries = save(
        _with_score_lower_bounds(queries, num_query_blocks, seeds, search), "thresholds"
    )

    # For each query, skip buckets whose maximum norm is too small to reach its score threshold.
    norm_bound = col("norm") * (1 + _EPSILON)
    candidate_buckets = F.filter(
        buckets, lambda b: norm_bound * b["longest"] >= col("to_beat")
    )
    probes = queries.select("*", inline(candidate_buckets))
    probe_keys = probes.select("bucket", "query_block", "blocks").distinct()
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    tiles = save(
        probe_keys.select("bucket", block_ids.alias("block"), "query_block"), "tiles"
    )
    candidates = bucketed.join(tiles, ["bucket", "block"])
    matches = search.in_tiles(
        probes.withColumn("block", block_ids), candidates, tiles.columns
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _choose_block_size(query_count: int, stats: list[Row], num_tasks: int) -> int:
    """Size blocks as large as parallelism and memory allow, since each is copied once per tile."""
    num_products = query_count * sum(row.rows for row in stats)
    max_rows = math.ceil(
        _MAX_BLOCK_COMPONENTS / max([64, *(row.width for row in stats)])
    )
    return min(
        max(math.isqrt(num_products // (4 * num_tasks)), _MIN_BLOCK_ROWS), max_rows
    )


def _hash_partition(num_blocks: Column) -> Column:
    return pmod(xxhash64("vec_id"), num_blocks).cast("int")


def _with_norms(df: DataFrame) -> DataFrame:
    components = col("embedding").cast("array<double>")
    norm = sqrt(aggregate(components, lit(0.0), lambda acc, x: acc + x * x))
    norms_df = df.select(col("vec_id").cast("long"), "embedding", norm.alias("norm"))
    valid_df = norms_df.filter(col("vec_id").isNotNull() & (col("norm") < math.inf))
    max_vector = F.max(struct("embedding", "norm")).alias("greatest")
    return valid_df.groupBy("vec_id").agg(max_vector).select("vec_id", "greatest.*")


def _with_score_lower_bounds(
    queries: DataFrame, num_query_blocks: int, seeds: DataFrame, search: _TopKSearch
) -> DataFrame:
    """Add each query's k-th best score among the seed vectors, a lower bound on the final one."""
    unbounded = lit(-math.inf)
    query_block_ids = explode(sequence(lit(0), lit(num_query_blocks - 1)))
    matches = search.in_tiles(
        queries.withColumn("to_beat", unbounded),
        seeds.withColumn("query_block", query_block_ids),
        ["query_block"],
    )
    kth_score = when(count("*") == search.k, F.min("score").cast("double")).alias(
        "to_beat"
    )
    bounds = matches.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    joined = queries.join(bounds, "vec_id", "left")
    return joined.withColumn("to_beat", ifnull("to_beat", unbounded))


@dataclass(frozen=True)
class _VectorBlock:
    """A matrix of vectors, sorted by descending norm."""

    ids: np.ndarray
    norms: np.ndarray
    values: np.ndarray
    floats: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> _VectorBlock:
        components = pc.list_flatten(table["embedding"]).to_numpy()
        values = np.zeros((len(table), dim), components.dtype)
        values[
            enumerate_ranges(pc.list_value_length(table["embedding"]).to_numpy())
        ] = components
        ids = table["vec_id"].to_numpy()
        norms = table["norm"].to_numpy()
        return cls(ids, norms, values, values.astype(np.float64))

    def directions(self) -> np.ndarray:
        return self.floats / np.maximum(self.norms, np.finfo(float).tiny)[:, None]


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    exclude_own: bool
    exact: bool

    def in_tiles(
        self, queries: DataFrame, vectors: DataFrame, tile_keys: list[str]
    ) -> DataFrame:
        """Return each query's top-k vectors per tile that meet its ``to_beat`` threshold."""

        def search_tile(query_rows: pa.Table, vec_rows: pa.Table) -> pa.Table:
            score_type = pa.int64() if self.exact else pa.float64()
            schema = pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
            )
            parts = (
                self._search(query_rows, vec_rows)
                if len(query_rows) and len(vec_rows)
                else ()
            )
            return pa.Table.from_batches(
                (pa.record_batch(part, schema) for part in parts), schema
            )

        columns = (*tile_keys, "vec_id", "embedding", "norm")
        inputs = queries.select(*columns, "to_beat"), vectors.select(*columns)
        cogrouped = inputs[0].groupBy(tile_keys).cogroup(inputs[1].groupBy(tile_keys))
        score_ddl = "long" if self.exact else "double"
        return cogrouped.applyInArrow(
            search_tile, f"query_id long, vec_id long, score {score_ddl}"
        )

    def _search(
        self, query_rows: pa.Table, vec_rows: pa.Table
    ) -> Iterator[list[np.ndarray]]:
        query_rows, vec_rows = (
            t.sort_by([("norm", "descending")]) for t in (query_rows, vec_rows)
        )
        dims = (
            pc.max(pc.list_value_length(t["embedding"])).as_py()
            for t in (query_rows, vec_rows)
        )
        dim = max(*dims, 1)
        queries = _VectorBlock.of(query_rows, dim)
        bucket = _VectorBlock.of(vec_rows, dim)

        upper_bounds = queries.norms * bucket.norms[0]
        thresholds = query_rows["to_beat"].to_numpy() - _EPSILON * upper_bounds
        with np.errstate(divide="ignore", invalid="ignore"):
            min_cosines = np.where(thresholds > 0, thresholds / upper_bounds, 0.0)
        for prune in (_prune_by_norm, _prune_by_coordinates):
            for query_idx, candidates in prune(queries, bucket, min_cosines):
                if len(candidates):
                    yield self._verify(
                        queries, query_idx, bucket, candidates, thresholds
                    )

    def _verify(
        self,
        queries: _VectorBlock,
        query_idx: np.ndarray,
        bucket: _VectorBlock,
        candidates: np.ndarray,
        thresholds: np.ndarray,
    ) -> list[np.ndarray]:
        """Score the candidates by full inner product and return the top k for each query."""
        scores = self._products(queries, query_idx, bucket, candidates)
        top_n = min(self.k + self.exclude_own, len(candidates))
        cutoff = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
        rows, cols = np.nonzero(
            (scores >= cutoff) & (scores >= thresholds[query_idx, None])
        )
        matches = [
            queries.ids[query_idx[rows]],
            bucket.ids[candidates[cols]],
            scores[rows, cols],
        ]
        if self.exclude_own:
            matches = [column[matches[0] != matches[1]] for column in matches]
        query_ids, vec_ids, scores = matches
        order = np.lexsort((vec_ids, ~scores if self.exact else -scores, query_ids))
        _, ranks = enumerate_ranges(np.unique_counts(query_ids).counts)
        return [column[order[ranks < self.k]] for column in matches]

    def _products(
        self,
        queries: _VectorBlock,
        query_idx: np.ndarray,
        bucket: _VectorBlock,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Compute inner products, using Python ints if sums may exceed double precision (2**53)."""
        if (
            self.exact
            and queries.norms[query_idx].max() * bucket.norms[candidates].max() >= 2**52
        ):
            left = queries.values[query_idx]
            right = bucket.values[candidates]
            products = left.astype(object) @ right.astype(object).T
            return products.clip(-(2**63), 2**63 - 1).astype(np.int64)
        products = queries.floats[query_idx] @ bucket.floats[candidates].T
        return products.astype(np.int64) if self.exact else products


def _prune_by_norm(
    queries: _VectorBlock, bucket: _VectorBlock, min_cosines: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of queries with low cosine thresholds, along with their candidate vectors.

    A vector is a candidate if its norm is large enough for at least one query in the batch.
    """
    selected = np.flatnonzero(min_cosines < _COORDINATE_PRUNING_THRESHOLD)
    selected = selected[np.argsort(min_cosines[selected])]
    for start in range(0, len(selected), _QUERY_BATCH_SIZE):
        query_idx = selected[start : start + _QUERY_BATCH_SIZE]
        yield query_idx, np.flatnonzero(
            bucket.norms >= min_cosines[query_idx[0]] * bucket.norms[0]
        )


def _prune_by_coordinates(
    queries: _VectorBlock, bucket: _VectorBlock, min_cosines: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query with a high cosine threshold, along with its candidate vectors.

    Candidates must be close to the query in its largest coordinates: if two vectors are within an
    angle theta of each other, their angles to any axis also differ by at most theta.
    """
    selected = np.flatnonzero(
        (min_cosines >= _COORDINATE_PRUNING_THRESHOLD) & (min_cosines <= 1)
    )
    if not len(selected):
        return
    query_angles = np.arccos(queries.directions()[selected].clip(-1, 1))
    vec_angles = np.arccos(bucket.directions().clip(-1, 1)).T
    order = np.argsort(vec_angles, axis=1)
    sorted_angles = np.take_along_axis(vec_angles, order, axis=1)
    for query, angles in zip(selected, query_angles, strict=True):
        theta = math.acos(min_cosines[query]) + _EPSILON
        first, *others = np.argsort(-np.abs(angles - math.pi / 2))[:_FOCUS_COORDINATES]
        low, high = np.searchsorted(
            sorted_angles[first], (angles[first] - theta, angles[first] + theta)
        )
        candidates = order[first, low:high]
        for axis in others:
            candidates = candidates[
                np.abs(vec_angles[axis, candidates] - angles[axis]) <= theta
            ]
        yield np.array([query]), candidates
