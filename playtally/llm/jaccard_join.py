"""Jaccard similarity self-join on word n-grams, with Bayesian pruning of candidate pairs.

Based on Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search"
(VLDB 2012):

1. Collapse exact duplicates, so that each distinct text is processed once.
2. Select texts that share a MinHash band as candidates. If a candidate group is too large for one
   task, the texts near its centre form a clique, whose links are counted without comparing pairs.
3. Compare candidates' MinHash values in rounds. Prune a pair as soon as the posterior probability
   that it meets the threshold falls below the tolerance.
4. Verify the remaining pairs by computing the exact similarity of their texts.

Pairs are never materialized as rows. Texts that are likely to be similar are grouped into blocks of
bounded size, and each task compares a pair of blocks (a tile). Pruning returns only the blocks each
text must still be compared with. Verification returns only each text's link count and component
within the tile. Clique members are compared only with texts outside their clique. This distributes
a large near-duplicate cluster over many tasks without skipping any links. The tables joined to texts
or signatures grow with the corpus, so they always use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.llm.batches import iter_sorted_groups, iter_text_chunks
from playtally.llm.cliques import find_cliques
from playtally.llm.frames import save, unique_column_name
from playtally.llm.shingles import MinHashPruner, Shingles
from playtally.operators.graph import connected_components
from playtally.operators.joins import SkewedKeys, salted_join

_BLOCK_SHINGLES = 400_000
_SHUFFLE_COLUMNS = ("doc_id", "clique", "count", "block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. ``tolerance`` bounds the probability that a pair at the threshold
    shares no band, and is the posterior cutoff for pruning. ``block_texts`` only affects task size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    block_texts: int = 512


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the minimum id in the document's connected component. ``n_links`` counts the
    other documents similar to it, and ``n_copies`` counts those among them with identical words.

    The full text is lowercased and split into words on ASCII whitespace. A text shorter than the
    shingle size produces one shingle. Null or empty texts have no shingles and no links. Rows with
    a null id are dropped. Rows with the same id are deduplicated, keeping the text with the
    smallest hash. Empty input produces no rows.
    """
    pruner = MinHashPruner.of(config.threshold, config.tolerance)
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        make_valid_utf8("text").alias("text"),
    )
    sketches = save(
        _get_min_row_per_key(_compute_sketches(texts, config, pruner), "doc_id"),
        "sketches",
    )
    distinct_sketches = save(
        _get_min_row_per_key(sketches.drop("count"), "fingerprint"), "different-texts"
    )

    clusters = _assign_clusters(
        _verify_candidates(
            _find_lsh_candidates(distinct_sketches, texts), config, pruner
        )
    )

    duplicate_count = col("count") - 1
    clusters_by_fingerprint = distinct_sketches.join(clusters, "doc_id", "left").select(
        "fingerprint",
        coalesce("class_id", "doc_id").alias("class_id"),
        (zeroifnull("links") + duplicate_count).alias("n_links"),
        duplicate_count.alias("n_copies"),
    )
    skewed_keys = SkewedKeys.of_counts(distinct_sketches, "fingerprint")
    fingerprints = sketches.select("doc_id", "fingerprint")
    return skewed_keys.join(
        fingerprints, save(clusters_by_fingerprint, "classes"), "fingerprint"
    ).drop("fingerprint")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id per near-duplicate cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, config)
    canonical_ids = clusters.filter(col("doc_id") == col("class_id")).select("doc_id")
    row_num_col = unique_column_name(documents, "number")
    id_window = Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    canonical_docs = documents.join(canonical_ids, "doc_id", "left_semi")
    deduped = canonical_docs.withColumn(
        row_num_col, row_number().over(id_window)
    ).filter(col(row_num_col) == 1)
    return documents.filter(col("doc_id").isNull()).unionByName(
        deduped.drop(row_num_col)
    )


def _get_min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum row for each key, along with the key's row ``count``."""
    min_row = F.min(struct(*df.drop(key).columns)).alias("least")
    return (
        df.groupBy(key)
        .agg(min_row, count("*").alias("count"))
        .select(key, "least.*", "count")
    )


def _hash_range_partition(num_partitions: Column) -> Column:
    """Return a partition index by hash range, so that each bucket partition overlaps few blocks."""
    return shiftright(shiftrightunsigned(xxhash64("doc_id"), 32) * num_partitions, 32)


def _compute_sketches(
    texts: DataFrame, config: SimilarityConfig, pruner: MinHashPruner
) -> DataFrame:
    def sketch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles = Shingles.of(chunk["text"], config.shingle_words)
            columns = {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "fingerprint": pa.StructArray.from_arrays(
                    shingles.fingerprints, ["a", "b"]
                ),
                "shingles": shingles.counts,
                "signature": shingles.signatures(pruner.bands),
            }
            yield pa.record_batch(columns)

    sketches = texts.mapInArrow(
        sketch_chunks,
        "doc_id long, text_hash long, fingerprint struct<a: long, b: long>,"
        " shingles long, signature array<long>",
    )
    unique_fingerprint = struct(
        col("doc_id").alias("a"), lit(0).cast("long").alias("b")
    )
    fingerprint = when(col("shingles") > 0, col("fingerprint")).otherwise(
        unique_fingerprint
    )
    return sketches.withColumn("fingerprint", fingerprint)


def _find_lsh_candidates(distinct_sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return texts that share a band, with their ``buckets`` and the buckets' minimum id as ``leader``."""
    bands = distinct_sketches.select("doc_id", explode("signature").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"),
        count("*").alias("count"),
        bit_xor(xxhash64("doc_id")).alias("members"),
    )
    # Near duplicates collide in most bands, so keep only one bucket per distinct set of members.
    buckets_by_members = buckets.filter(col("count") > 1).groupBy(
        "leader", "count", "members"
    )
    distinct_buckets = save(
        buckets_by_members.agg(F.min("band").alias("band")).drop("members"), "buckets"
    )
    members = SkewedKeys.of_counts(distinct_buckets, "band").join(
        bands, distinct_buckets.hint("merge"), "band"
    )
    bucket_list = collect_list(struct("band", col("count").alias("size"))).alias(
        "buckets"
    )
    doc_buckets = (
        members.groupBy("doc_id")
        .agg(F.min("leader").alias("leader"), bucket_list)
        .hint("merge")
    )
    candidates = distinct_sketches.drop("fingerprint").join(doc_buckets, "doc_id")
    join_keys = ["doc_id", "text_hash"]
    return save(
        texts.join(candidates.hint("merge"), join_keys).dropDuplicates(join_keys),
        "candidates",
    )


def _verify_candidates(
    candidates: DataFrame, config: SimilarityConfig, pruner: MinHashPruner
) -> DataFrame:
    """Return each text's ``links`` count and minimum connected id per clique or tile that links it."""
    large_groups = _assign_blocks(candidates, config.block_texts, "inner")
    cliques = save(
        find_cliques(large_groups, config.shingle_words, config.threshold), "cliques"
    )

    # Assign each clique its own blocks, and treat every other text as a singleton clique.
    root = col("root")
    with_roots = candidates.drop("text").join(
        cliques.drop("links").hint("merge"), "doc_id", "left"
    )
    leader = when(root.isNull(), col("leader")).otherwise(xxhash64(root))
    regrouped = with_roots.withColumns(
        {"clique": coalesce(root, "doc_id"), "leader": leader}
    )
    with_blocks = _assign_blocks(
        save(regrouped, "regrouped"), config.block_texts, "left"
    )
    comparisons = save(
        _prune_candidates(with_blocks, pruner, config.block_texts), "meetings"
    )
    verified = _verify(candidates.select("doc_id", "text"), comparisons, config)
    return save(verified, "links").unionByName(cliques)


def _assign_blocks(candidates: DataFrame, block_size: int, how: str) -> DataFrame:
    """Add a ``block`` id by grouping texts by leader and splitting large groups into task-sized parts.

    With ``how="inner"``, only groups that are split into multiple parts are kept.
    """
    num_partitions = ceil(
        greatest(count("*") / block_size, F.sum("shingles") / _BLOCK_SHINGLES)
    )
    groups = candidates.groupBy("leader").agg(
        count("*").alias("count"), num_partitions.alias("parts")
    )
    large_groups = save(groups.filter(col("parts") > 1), "families")
    skewed_keys = SkewedKeys.of_counts(large_groups, "leader")
    partitioned = skewed_keys.join(
        candidates, large_groups.drop("count"), "leader", how
    )
    partitioned = partitioned.withColumn("part", _hash_range_partition(col("parts")))
    return partitioned.withColumn("block", xxhash64("leader", "part"))


def _assign_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Return one row per text and ``tile`` (a pair of bucket partitions), with the text's ``side``.

    A partition can be paired with itself. In a large bucket, the largest clique occupies the last
    partitions, which are not compared with each other.
    """
    members = candidates.select(
        *_SHUFFLE_COLUMNS, "root", "signature", inline("buckets")
    )
    is_large = col("size") > block_size
    large_buckets = members.filter(is_large)
    small_buckets = members.filter(~is_large)
    clique_sizes = large_buckets.groupBy("band", "size", "root").agg(
        count("root").alias("inside")
    )
    largest_clique = F.max(struct("inside", col("root").alias("largest"))).alias(
        "clique"
    )
    bucket_stats = clique_sizes.groupBy("band", col("size").alias("count")).agg(
        largest_clique
    )
    bucket_stats = save(bucket_stats.select("band", "count", "clique.*"), "crowds")
    large_buckets = SkewedKeys.of_counts(bucket_stats, "band").join(
        large_buckets, bucket_stats.drop("count"), "band"
    )
    members = large_buckets.unionByName(small_buckets, allowMissingColumns=True)

    in_clique = col("root") == col("largest")
    clique_size = zeroifnull("inside")
    n_outside, n_inside = (
        ceil(n_texts / block_size)
        for n_texts in (col("size") - clique_size, clique_size)
    )
    part = when(in_clique, n_outside + _hash_range_partition(n_inside)).otherwise(
        _hash_range_partition(n_outside)
    )
    n_partners = when(in_clique, n_outside).otherwise(n_outside + n_inside)
    partner_part = col("other")
    partner_parts = when(n_partners > 0, sequence(lit(0), n_partners - 1))
    return members.withColumn("other", explode(partner_parts)).select(
        xxhash64("band", least(part, partner_part), greatest(part, partner_part)).alias(
            "tile"
        ),
        (part - partner_part).alias("side"),
        *_SHUFFLE_COLUMNS,
        "signature",
    )


def _prune_candidates(
    candidates: DataFrame, pruner: MinHashPruner, block_size: int
) -> DataFrame:
    """Return one row per text and ``partner`` block that contains one of its unpruned candidates."""

    def prune_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, ["tile"]):
            side = tile["side"].to_numpy()
            left = np.flatnonzero(side <= 0)
            right = np.flatnonzero(side >= 0)
            signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
            rows, columns = pruner.survivors(signatures[left], signatures[right])
            src, dst = left[rows], right[columns]
            cliques = tile["clique"].to_numpy()
            is_cross_clique = cliques[src] != cliques[dst]
            src = src[is_cross_clique]
            dst = dst[is_cross_clique]

            blocks, block_indices = np.unique_inverse(tile["block"].to_numpy())
            partner_mask = np.zeros((len(tile), len(blocks)), bool)
            partner_mask[src, block_indices[dst]] = partner_mask[
                dst, block_indices[src]
            ] = True
            offsets = np.cumulative_sum(partner_mask.sum(axis=1), include_initial=True)
            partners = pa.ListArray.from_arrays(
                offsets, blocks[np.nonzero(partner_mask)[1]]
            )
            yield tile.select(_SHUFFLE_COLUMNS).append_column(
                "partners", partners
            ).filter(partner_mask.any(1))

    tiles = _assign_tiles(candidates, block_size)
    schema = (
        "".join(f"{name} long, " for name in _SHUFFLE_COLUMNS) + "partners array<long>"
    )
    grouped = (
        _repartition_and_sort(tiles, "tile")
        .mapInArrow(prune_tiles, schema)
        .groupBy(*_SHUFFLE_COLUMNS)
    )
    merged = grouped.agg(
        array_distinct(flatten(collect_set("partners"))).alias("partners")
    )
    return merged.select(*_SHUFFLE_COLUMNS, explode("partners").alias("partner"))


def _verify(
    texts: DataFrame, comparisons: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each linked text's exact ``links`` count and minimum connected id per block pair."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, ["low", "high"]):
            tile = tile.sort_by("doc_id")
            doc_ids, cliques, doc_counts, blocks = (
                tile[name].to_numpy() for name in _SHUFFLE_COLUMNS
            )
            is_left, is_right = (
                blocks == tile[side].to_numpy() for side in ("low", "high")
            )
            shingles = Shingles.of(tile["text"], config.shingle_words)
            adjacency = shingles.similarities(is_left, is_right) >= config.threshold
            adjacency &= cliques[is_left, None] != cliques[is_right]

            degrees = np.zeros(len(doc_ids), np.int64)
            degrees[is_left], degrees[is_right] = (
                adjacency @ doc_counts[is_right],
                doc_counts[is_left] @ adjacency,
            )
            roots = doc_ids[_find_local_components(adjacency, is_left, is_right)]
            yield pa.record_batch(
                {"doc_id": doc_ids, "root": roots, "links": degrees}
            ).filter(degrees > 0)

    tiles = texts.join(comparisons.hint("merge"), "doc_id").select(
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        *_SHUFFLE_COLUMNS,
        "text",
    )
    schema = "doc_id long, root long, links long"
    return _repartition_and_sort(tiles, "low", "high").mapInArrow(verify_tiles, schema)


def _repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys)


def _find_local_components(
    adjacency: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Label each text in a tile with the minimum index in its connected component."""
    labels = np.arange(len(is_left))
    while True:
        new_labels = labels.copy()
        for side, other_side, matrix in (
            (is_left, is_right, adjacency),
            (is_right, is_left, adjacency.T),
        ):
            adjacent_labels = np.where(
                matrix, new_labels[other_side], new_labels[side, None]
            )
            new_labels[side] = np.minimum(new_labels[side], adjacent_labels.min(axis=1))
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]


def _assign_clusters(verified: DataFrame) -> DataFrame:
    """Merge local components that share a text, returning each text's total ``links`` and ``class_id``."""
    aggregations = (F.min("root").alias("id"), F.sum("links").alias("links"))
    linked_docs = save(verified.groupBy("doc_id").agg(*aggregations), "linked")
    root_edges = verified.join(linked_docs, "doc_id").filter(col("root") != col("id"))
    root_edges = save(
        root_edges.select("root", "id").toDF("src", "dst").distinct(), "bridges"
    )
    components = connected_components(root_edges)
    cluster_ids = components.groupBy("component").agg(F.min("id").alias("class_id"))
    root_clusters = save(
        salted_join(components, cluster_ids, "component").drop("component"),
        "class-names",
    )
    clusters = salted_join(linked_docs, root_clusters, "id", "left")
    return clusters.select(
        "doc_id", "links", coalesce("class_id", "id").alias("class_id")
    )
