"""Test ratings and graph reports against sequential reference implementations."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from playtally.operators.graph import connected_components, k_core
from playtally.plans import gameplay
from tests import by_hand
from tests.compare import assert_same_rows
from tests.made_up import timestamp_at, read_table, write_test_tables

REFERENCE_IMPLEMENTATIONS = {
    "skill_ratings": by_hand.glicko,
    "win_graph_rank": by_hand.win_rank,
    "dense_opponent_core": by_hand.dense_core,
}


def assert_matches_reference(spark, name, data_dir):
    expected = REFERENCE_IMPLEMENTATIONS[name](read_table(data_dir, "match_events"))
    assert expected
    assert_same_rows(getattr(gameplay, name)(spark, data_dir), expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_sample_data(spark, small_data, name):
    assert_matches_reference(spark, name, small_data)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_edge_case_data(spark, awkward_data, as_if_large, name):
    assert_matches_reference(spark, name, awkward_data)


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star = [("s", f"s{n}") for n in range(50)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("p1", "p2")], "src string, dst string"
    )
    prefixes_by_component = defaultdict(list)
    for row in connected_components(edges_df).collect():
        prefixes_by_component[row.component].append(row.id[0])
    assert sorted(prefixes_by_component.values()) == [
        ["c"] * 301,
        ["p"] * 2,
        ["s"] * 51,
    ]


def test_connected_components_converges_on_long_chain(spark):
    endpoints = (col("id") + offset for offset in (0, 1))
    edges_df = spark.range(300_000).select(*endpoints).toDF("src", "dst")
    component_sizes_df = connected_components(edges_df).groupBy("component").count()
    assert_same_rows(component_sizes_df.drop("component"), [(300_001,)])


def test_ratings_match_reference_over_six_months(spark, tmp_path):
    rows = [
        {
            "record_id": day,
            "arrived_at": timestamp_at(day * 86400),
            "user_a": f"a{day % 5}",
            "user_b": f"b{day % 11}",
            "winner": f"a{day % 5}" if day % 3 else f"b{day % 11}",
        }
        for day in range(182)
    ]
    assert_matches_reference(
        spark, "skill_ratings", write_test_tables(tmp_path, match_events=rows)
    )


def test_k_core_iteratively_prunes_low_degree_vertices(spark):
    clique = [(a, b) for a in "abcd" for b in "abcd" if a < b]
    peripheral_edges = [
        ("a", "e"),
        ("b", "e"),
        ("e", "f"),
        ("a", "f"),
        ("f", "g"),
        ("a", "g"),
    ]
    edges_df = spark.createDataFrame(
        clique + peripheral_edges, "src string, dst string"
    )
    assert_same_rows(k_core(edges_df, 3).select("src", "dst"), clique)
    assert k_core(edges_df, 4).isEmpty()
