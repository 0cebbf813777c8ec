"""Find cliques of near-duplicates, in which every pair is similar, without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of a
common centroid are all similar to each other. A family's centroid is the set of shingles found in
most texts of its first block. It approximates their source text, which may not be in the corpus.
Any centroid gives correct links; a poor one only leaves more texts for pairwise comparison.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from playtally.llm.frames import save
from playtally.llm.shingles import Shingles
from playtally.operators.joins import SkewedKeys, salted_join

# Margin on the clique radius, so that floating-point rounding cannot create a false link.
_EPSILON = 1e-9


def find_cliques(
    families: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``doc_id``, ``root`` and ``links`` for each clique member.

    ``root`` is the clique's minimum ID, and ``links`` is the member's link count within the clique.

    ``families`` has one row per distinct ``text``, with its ``doc_id``, its ``count`` of copies,
    its family's ``leader``, and a zero-based ``part`` that splits the family into blocks small
    enough for one task. Families with the same centroid form one clique.
    """

    def build_shingles(block: pa.Table) -> Shingles:
        return Shingles.of(block["text"].combine_chunks(), shingle_words)

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = pa.array([build_shingles(block).majority()], pa.list_(pa.int64()))
        return pa.table({"leader": block["leader"][:1], "centre": centroid})

    def filter_near_centroid(block: pa.Table, centroids: pa.Table) -> pa.Table:
        candidates = block.select(["doc_id", "count"])
        if not len(centroids):
            return candidates[:0].append_column("clique", pa.array([], pa.int64()))
        similarities = build_shingles(block).similarities_to(
            centroids["centre"][0].values.to_numpy()
        )
        within_radius = candidates.filter(
            similarities >= (1 + threshold) / 2 + _EPSILON
        )
        return within_radius.append_column(
            "clique", pa.repeat(centroids["clique"][0], len(within_radius))
        )

    block_keys = ["leader", "part"]
    first_blocks = (
        families.filter(col("part") == 0).select("leader", "text").groupBy("leader")
    )
    centroids = first_blocks.applyInArrow(
        compute_centroid, "leader long, centre array<long>"
    )
    centroids = save(centroids.withColumn("clique", xxhash64("centre")), "centres")
    block_centroids = salted_join(
        save(families.select(block_keys).distinct(), "blocks"), centroids, "leader"
    )
    blocks = families.select(*block_keys, "doc_id", "count", "text").groupBy(block_keys)
    schema = "doc_id long, count long, clique long"
    members = save(
        blocks.cogroup(block_centroids.groupBy(block_keys)).applyInArrow(
            filter_near_centroid, schema
        ),
        "near",
    )

    aggregates = F.min("doc_id"), F.sum("count"), count("*")
    totals = (
        members.groupBy("clique")
        .agg(*aggregates)
        .toDF("clique", "root", "documents", "count")
    )
    totals = save(totals, "clique-totals")
    joined = SkewedKeys.of_counts(totals, "clique").join(
        members, totals.drop("count"), "clique"
    )
    return joined.select(
        "doc_id", "root", (col("documents") - col("count")).alias("links")
    )
