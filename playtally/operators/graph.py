"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration. Edge-to-vertex joins are salted, because a high-degree
vertex (hub) can account for a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from playtally.operators.history import union_by_name
from playtally.operators.joins import SkewedKeys
from playtally.storage.scratch import (
    materialize,
    materialize_with_metric,
    materialize_iteration,
)

_ENDPOINT_COLUMNS = ("src", "dst")


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over (``src``, ``dst``, ``weight``), starting from uniform scores.

    Returns ``id``, ``score``, ``in_weight`` and ``out_weight``. The score of a dangling vertex
    (one without outgoing edges) is redistributed across all vertices, so the scores sum to 1.
    """
    vertices, num_vertices = materialize_with_metric(_index_vertices(edges), count("*"))
    transitions = materialize(_build_transition_edges(edges, vertices))

    # Each score is a uniform base score plus the contributions from incoming edges. Any mass not
    # propagated along an edge is redistributed as the next iteration's base score.
    base_score = 1 / max(num_vertices, 1)
    received = vertices.select(col("number").alias("dst"), lit(0.0).alias("received"))
    contribution = damping * col("share") * col("score")
    with SkewedKeys.of(transitions, "src").joining(
        transitions, "src"
    ) as join_to_transitions:
        for _ in range(iterations):
            scores = received.select("dst", col("received") + base_score).toDF(
                "src", "score"
            )
            summed = (
                join_to_transitions(scores)
                .groupBy("dst")
                .agg(F.sum(contribution).alias("received"))
            )
            received, propagated_mass = materialize_with_metric(
                summed, zeroifnull(F.sum("received"))
            )
            base_score = (1 - propagated_mass) / max(num_vertices, 1)

    score = (col("received") + base_score).alias("score")
    ranked = vertices.join(received.withColumnRenamed("dst", "number"), "number")
    return ranked.select("id", score, "in_weight", "out_weight")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` of the undirected (``src``, ``dst``) edges with a ``component``.

    The label is one of the component's vertex ids. Each iteration merges every vertex into its
    minimum-hash neighbour, using a new hash seed. This removes a constant fraction of the vertices
    on any graph, including long chains, so the number of iterations is logarithmic (randomised
    contraction; Boegeholz, Brand and Todor, ICDE 2020).
    """
    steps: list[tuple[DataFrame, SkewedKeys]] = []
    remaining = edges.select(*_ENDPOINT_COLUMNS)
    while not steps or not remaining.isEmpty():
        vertices = materialize_iteration(
            _choose_representatives(remaining, seed=f"step {len(steps)}")
        )
        representatives = vertices.select("id", "component")
        hubs = SkewedKeys.of_counts(vertices, "id")
        steps.append((representatives, hubs))
        remaining = materialize_iteration(
            _contract_edges(remaining, representatives, hubs)
        )

    # Only neighbours merge into a representative, so the backward pass has the same skewed keys.
    labels, _ = steps.pop()
    for representatives, hubs in reversed(steps):
        joined = hubs.join(
            representatives, labels.toDF("component", "later"), "component", "left"
        )
        labels = joined.select("id", coalesce("later", "component").alias("component"))
    return materialize(labels)


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the edges of the largest subgraph in which every vertex has at least ``k`` neighbours.

    ``edges`` must contain each undirected (``src``, ``dst``) pair once; other columns are preserved.
    The edges are shuffled once and reused across iterations. Each iteration only decrements the
    degrees of the removed vertices' neighbours.
    """
    neighbours = symmetrize_edges(edges.select(*_ENDPOINT_COLUMNS))
    is_low_degree = col("count") < k
    degrees = materialize_iteration(neighbours.groupBy("src").count())
    hubs = SkewedKeys.of_counts(degrees, "src")
    with hubs.joining(neighbours, "src") as join_to_neighbours:
        while not degrees.filter(is_low_degree).isEmpty():
            removed_edges = join_to_neighbours(
                degrees.filter(is_low_degree).select("src")
            )
            decrements = removed_edges.select(
                col("dst").alias("src"), lit(1).alias("lost")
            )
            new_degree = F.sum("count") - count("lost")
            updated = (
                union_by_name(degrees.filter(~is_low_degree), decrements)
                .groupBy("src")
                .agg(new_degree.alias("count"))
            )
            degrees = materialize_iteration(updated.dropna(subset="count"))
    for endpoint in _ENDPOINT_COLUMNS:
        edges = hubs.join(
            edges, degrees.select("src").toDF(endpoint), endpoint, "left_semi"
        )
    return edges


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each undirected edge in both directions."""
    directions = (
        struct(col(src).alias("src"), col(dst).alias("dst"))
        for src, dst in (("src", "dst"), ("dst", "src"))
    )
    return edges.select(inline(array(*directions)), *edges.drop("src", "dst").columns)


def _choose_representatives(edges: DataFrame, seed: str) -> DataFrame:
    """Return each vertex's degree (``count``) and minimum-hash neighbour, including itself."""
    candidates = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
        for endpoint in _ENDPOINT_COLUMNS
    )
    representative = F.min(least(*candidates))["id"]
    by_vertex = symmetrize_edges(edges).groupBy(col("src").alias("id"))
    return by_vertex.agg(representative.alias("component"), count("*").alias("count"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hubs: SkewedKeys
) -> DataFrame:
    """Map endpoints to their representatives, then drop self-loops and duplicate edges."""
    for endpoint in _ENDPOINT_COLUMNS:
        edges = hubs.join(
            edges, representatives.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    non_loop_edges = edges.filter(col("new_src") != col("new_dst"))
    canonical_edges = non_loop_edges.select(
        least("new_src", "new_dst"), greatest("new_src", "new_dst")
    )
    return canonical_edges.toDF(*_ENDPOINT_COLUMNS).distinct()


def _index_vertices(edges: DataFrame) -> DataFrame:
    """Return each vertex with its weights and a surrogate key (``number``) for cheaper joins."""
    weight = col("weight")
    endpoints = union_by_name(
        edges.select(col("dst").alias("id"), weight.alias("in_weight")),
        edges.select(col("src").alias("id"), weight.alias("out_weight")),
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in ("in_weight", "out_weight")
    )
    return (
        endpoints.groupBy("id")
        .agg(*totals)
        .withColumn("number", monotonically_increasing_id())
    )


def _build_transition_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) of each edge.

    Zero-weight self-loops keep vertices without incoming edges from dropping out of the iteration.
    """
    hubs = SkewedKeys.of(symmetrize_edges(edges), "src")
    src_vertices = vertices.select("id", "number", "out_weight").toDF(
        "src", "sender", "out_weight"
    )
    dst_vertices = vertices.select("id", "number").toDF("dst", "receiver")
    joined = hubs.join(hubs.join(edges, src_vertices, "src"), dst_vertices, "dst")
    transitions = joined.select("sender", "receiver", col("weight") / col("out_weight"))
    return transitions.union(vertices.select("number", "number", lit(0.0))).toDF(
        *_ENDPOINT_COLUMNS, "share"
    )
