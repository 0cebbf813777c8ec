import random

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm.cliques import find_cliques
from playtally.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from playtally.llm.shingles import MinHashPruner, Shingles, compute_similarity_posterior
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    make_text,
    table,
    with_conflicting_columns,
    make_words,
)


def brute_force(rows) -> list[tuple]:
    tokens_by_id = {
        doc_id: (text or "").lower().split()
        for doc_id, text in rows
        if doc_id is not None
    }
    shingle_sets = {
        doc_id: {
            tuple(tokens[pos : pos + 5])
            for pos in range(max(len(tokens) - 4, bool(tokens)))
        }
        for doc_id, tokens in tokens_by_id.items()
    }
    adjacency = {
        a: [
            b
            for b, y in shingle_sets.items()
            if a != b and x and 9 * len(x & y) >= 4 * (len(x) + len(y))
        ]
        for a, x in shingle_sets.items()
    }
    cluster_ids = {}
    for root_id in sorted(adjacency):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return [
        (
            a,
            cluster_ids[a],
            len(neighbors),
            sum(tokens_by_id[a] == tokens_by_id[b] for b in neighbors),
        )
        for a, neighbors in adjacency.items()
    ]


def make_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [None, None, "", " ", "two words", "Two\nWORDS", "two words more"]
    texts += ["a a a a a", "a " * 9] + [make_text("copied", 40)] * 60
    for variant in range(120):
        edited_words = make_words("large family", 150)
        for pos in rng.sample(range(150), variant % 5):
            edited_words[pos] = f"edit{variant}"
        texts.append(" ".join(edited_words))
    texts += [
        " ".join(make_words("chain", 400)[pos : pos + 100]) for pos in range(0, 300, 8)
    ]
    texts += [f"{make_text('boilerplate', 60)} {make_text(n, 25)}" for n in range(40)]
    # Threshold boundary: with 100, 80 and 63 shingles, 80/100 is exactly 0.8 and 63/80 is just below.
    texts += [make_text("threshold", size) for size in (104, 84, 67)]
    texts += [make_text("long", 90_000), make_text("long", 100_000)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return rows + rows[::10] + [(None, make_text("copied", 40))]


@pytest.mark.parametrize("block_texts", [512, 16])
def test_clusters_and_edge_counts_match_brute_force(spark, request, block_texts):
    if block_texts == 16:
        request.getfixturevalue("as_if_large")
    documents = with_conflicting_columns(
        table(spark, make_near_duplicate_rows()),
        "count",
        "block",
        "class_id",
        "text_hash",
    )
    clusters = cluster_near_duplicates(
        documents, SimilarityConfig(block_texts=block_texts)
    )
    assert_same_rows(clusters, brute_force(make_near_duplicate_rows()))


def test_texts_near_shared_center_form_one_clique_across_groups(spark):
    base_text = make_text("original", 104)
    # Appending 11 words gives a similarity of 100/111 to the center; 12 words drop it below 0.9.
    suffix_lengths = [1, 1, 1, 11, 12]
    rows = [
        (leader + n, f"{base_text} {make_text(leader + n, size)}", 2, leader, n // 3)
        for leader in (10, 20)
        for n, size in enumerate(suffix_lengths)
    ]
    without_first_part = [(30, base_text, 1, 30, 1)]
    without_majority = [(40, "a", 1, 40, 0)]
    rows += [*without_first_part, *without_majority, (41, "b", 1, 40, 0)]
    schema = "doc_id long, text string, count long, leader long, part long"
    cliques = find_cliques(table(spark, rows, schema), shingle_words=5, threshold=0.8)
    assert_same_rows(
        cliques, [(leader + n, 10, 14) for leader in (10, 20) for n in range(4)]
    )


def test_counts_internal_and_external_edges_of_billion_edge_clique(spark):
    base_words = make_words("original", 104)
    size = 45_000
    rows = [(n, f"{' '.join(base_words)} copy{n}") for n in range(size)]
    # The first row matches every copy but is too far from the clique center. The second matches only the first.
    rows += [(size, " ".join(base_words[:89])), (size + 1, " ".join(base_words[:76]))]
    counts = (
        cluster_near_duplicates(table(spark, rows))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert_same_rows(counts, [(0, size, size), (0, size + 1, 1), (0, 1, 1)])


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_text(0, 50)
    longer_text = make_text(0, 52)
    rows = [
        (3, text),
        (2, longer_text),
        (2, longer_text),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    documents = with_conflicting_columns(
        table(spark, [*rows, (6, "either"), (6, "or")]), "number", "class_id"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.select("doc_id"), [(2,), (4,), (5,), (6,), (None,), (None,)]
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 25, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        tail_probability = density[grid >= 0.8].sum() / density.sum()
        assert compute_similarity_posterior(32, 0.8)[matches] == pytest.approx(
            tail_probability, rel=1e-4
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    pruner = MinHashPruner.of(0.8, 1e-7)

    def make_signatures(size: int) -> np.ndarray:
        shingles = Shingles.of(
            pa.array([make_text(seed, size) for seed in range(500)]), 5
        )
        return shingles.signatures(pruner.bands).flatten().to_numpy().reshape(500, -1)

    left_indices, right_indices = pruner.survivors(
        make_signatures(104), make_signatures(84)
    )
    assert left_indices.tolist() == right_indices.tolist() == list(range(500))
    assert len(pruner.survivors(make_signatures(104), make_signatures(39))[0]) == 0


def test_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()


def test_query_matches_sql_on_sample_data(spark, medium_data):
    assert_query_matches_sql(spark, medium_data, "near_duplicate_classes")
