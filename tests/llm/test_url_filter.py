from itertools import product

import pytest

from playtally.llm.queries import URL_RULES
from playtally.llm.url_filter import build_index, apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    executed_plan,
    table,
    with_conflicting_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"


def test_edge_case_urls_and_rules(spark):
    edge_case_rules = [
        ("Both.net", None, "allow"),
        ("both.net", "", "block"),
        (None, "/", "block"),
    ]
    edge_case_rules += [("net", "/", None), ("ne", "t/", "block"), ("", "", "block")]
    index = build_index(
        table(spark, [*URL_RULES, *URL_RULES, *edge_case_rules], RULE_SCHEMA)
    )
    long_path = "/de/" + "x" * 500_000
    cases = [
        (
            "HTTP://A.Example.ORG/en/12?/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org#/es/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("go?to=ftp://com/de/x://y", "com", "/de/x://y", "com/de/", "block"),
        ("http://www.both.net", "www.both.net", "", "both.net", "block"),
        ("http://other.net/", "other.net", "/", None, "allow"),
        (f"http://a.com{long_path}", "a.com", long_path, "com/de/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")],
    ]
    urls = with_conflicting_columns(
        table(spark, [case[:1] for case in cases], "url string"), "host", "rule"
    )
    result = apply_url_rules(urls, index)
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), cases)
    assert apply_url_rules(urls.limit(0), index).isEmpty()


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_many_rules_match_brute_force_despite_hash_collisions(spark, digest_bits):
    hosts = [
        ".".join(labels) for size in (1, 2, 3) for labels in product("abc", repeat=size)
    ]
    paths = [
        "/" + "".join(chars)
        for size in range(4)
        for chars in product("xé", repeat=size)
    ]
    host_path_pairs = list(product(hosts, paths))
    rules = [
        (*pair, ("allow", "block")[n % 2])
        for n, pair in enumerate(host_path_pairs[3::7])
    ]

    def brute_force(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            best_match and best_match[0] + best_match[1],
            best_match[2] if best_match else "block",
        )

    index = build_index(table(spark, rules, RULE_SCHEMA), 30, digest_bits)
    urls = table(
        spark,
        [(f"http://{host}{path}",) for host, path in host_path_pairs],
        "url string",
    )
    assert len(index.files) == 3
    result = apply_url_rules(urls, index, default="block").drop("url")
    assert_same_rows(result, [brute_force(*pair) for pair in host_path_pairs])


def test_empty_rules_allow_all_urls_without_shuffle(spark, small_data):
    pages = spark.read.parquet(f"{small_data}/pages.parquet")
    result = apply_url_rules(pages, build_index(table(spark, [], RULE_SCHEMA)))
    assert {(row.rule, row.verdict) for row in result.collect()} == {(None, "allow")}
    assert "Exchange" not in executed_plan(result)


def test_query_matches_sql_on_sample_data(spark, medium_data):
    assert_query_matches_sql(spark, medium_data, "url_verdicts")
