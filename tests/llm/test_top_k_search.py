import math

import numpy as np
import pytest

from playtally.llm.top_k_search import find_top_k_inner_products
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_query_matches_sql, table, with_conflicting_columns

INTEGERS, DOUBLES = (
    f"vec_id long, embedding array<{element_type}>"
    for element_type in ("long", "double")
)


def brute_force(queries, vectors, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = (
            (sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in vectors
            if vec_id != query_id
        )
        top_k = sorted(candidates, key=lambda candidate: (-candidate[0], candidate[1]))[
            :k
        ]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


@pytest.mark.parametrize(
    "dimensions, spread", [(3, 0.02), (16, 1.0)], ids=["angles", "lengths"]
)
def test_pruned_search_matches_brute_force(spark, as_if_large, dimensions, spread):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(900, dimensions))
    norms = 200 * rng.lognormal(0, spread, (900, 1))
    embeddings = (
        directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms
    ).astype(int)
    embeddings[::3] = embeddings[0]
    vectors = list(enumerate(embeddings.tolist())) + [
        (905, [0, 0]),
        (910, []),
        (915, [-7]),
    ]
    queries = [row for row in vectors if row[0] % 5 == 0]
    input_dfs = (
        with_conflicting_columns(table(spark, rows, INTEGERS), "norm", "block")
        for rows in (queries, vectors)
    )
    result = find_top_k_inner_products(
        *input_dfs, k=4, exclude_own=True, block_rows=100
    )
    assert_same_rows(result, brute_force(queries, vectors, 4))


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    vectors = table(
        spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])], INTEGERS
    )
    result = find_top_k_inner_products(
        table(spark, [(0, [2**30, 1])], INTEGERS), vectors, k=2
    )
    assert_same_rows(result, [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 1)])


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [(1, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [-1.0]), (3, None), (4, [None, 1.0])]
    vectors = table(
        spark, [*rows, (5, [math.nan]), (6, [-math.inf]), (None, [9.0])], DOUBLES
    )
    assert_same_rows(
        find_top_k_inner_products(vectors, vectors, k=5),
        [(1, 1, 1, 1.25), (1, 2, 2, -1.0), (2, 1, 2, 1.0), (2, 2, 1, -1.0)],
    )


def test_empty_inputs(spark):
    nonempty_df = table(spark, [(1, [1])], INTEGERS)
    empty_df = table(spark, [], INTEGERS)
    assert find_top_k_inner_products(nonempty_df, empty_df, k=1).isEmpty()
    assert find_top_k_inner_products(empty_df, nonempty_df, k=1).isEmpty()


def test_query_matches_sql_on_sample_data(spark, medium_data):
    assert_query_matches_sql(spark, medium_data, "nearest_vectors")
