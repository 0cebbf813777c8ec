import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.llm import mixing, queries
from tests.llm.corpus import executed_plan, make_text, table, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, domain string"
MODEL = mixing.DomainModel(
    ("news", "code", "chat"),
    [0.5, 0.0, 0.0],
    {"said": [3.0, 0.0, 0.0], "def": [0.0, 4.0, 0.0], "lol": [0.0, 0.0, 4.0]},
)
CUES = ["said"] * 6 + ["def", "lol", "def lol", "said def", "", "said said lol"]
ROWS = [(n, f"{CUES[n % len(CUES)]} {make_text(n, 5 + n % 40)}") for n in range(600)]


def domain_tokens(rows: list, weight_col: str = "rate") -> dict[str, float]:
    return {
        domain: sum(
            row[weight_col] * row.n_tokens * row.posteriors[domain] for row in rows
        )
        for domain in rows[0].posteriors
    }


def test_expected_token_counts_match_targets(spark):
    edge_cases = [
        (600, None),
        (601, ""),
        (None, "lol"),
        (None, "lol"),
        (0, "def"),
        (602, "def " * 9000),
    ]
    rows = ROWS + ROWS[:50] + edge_cases
    documents = with_conflicting_columns(
        table(spark, rows), "key", "rate", "word", "mass"
    )
    targets = {"news": 1, "code": 4, "chat": 5}
    rates = mixing.fit_sampling_rates(documents, MODEL, targets, token_budget=20_000)
    rate_rows = rates.collect()
    assert len(rate_rows) == len(rows)
    assert domain_tokens(rate_rows) == pytest.approx(
        {"news": 2e3, "code": 8e3, "chat": 1e4}, abs=2
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(rates))

    for row in rate_rows:
        tokens = (row.text or "").split()
        word_weights = (
            MODEL.weights[word] for word in set(tokens) & MODEL.weights.keys()
        )
        exp_logits = np.exp(np.sum([MODEL.intercepts, *word_weights], axis=0))
        assert [row.posteriors[domain] for domain in MODEL.domains] == pytest.approx(
            exp_logits / exp_logits.sum()
        )
        assert row.n_tokens == len(tokens) and row.key == "extra"
        assert row.rate >= 0 and abs(row.n_copies - row.rate) < 1
        assert tokens or row.rate == 0


def test_resampling_follows_sampling_rates(spark):
    rates = mixing.fit_sampling_rates(
        table(spark, ROWS), MODEL, {"news": 2, "code": 1, "chat": 1}
    )
    resampled_rows = mixing.resample(rates).withColumn("one", lit(1)).collect()
    assert len({(row.doc_id, row["copy"]) for row in resampled_rows}) == len(
        resampled_rows
    )
    assert domain_tokens(resampled_rows, "one") == pytest.approx(
        domain_tokens(rates.collect()), rel=0.1
    )


def test_infeasible_target_is_approximated_without_negative_rates(spark):
    rate_rows = mixing.fit_sampling_rates(
        table(spark, ROWS), MODEL, {"code": 1}, max_steps=30
    ).collect()
    totals = domain_tokens(rate_rows)
    max_posterior = max(row.posteriors["code"] for row in rate_rows)
    assert min(row.rate for row in rate_rows) == 0
    assert totals["code"] / sum(totals.values()) == pytest.approx(
        max_posterior, abs=0.01
    )
    with pytest.raises(ValueError, match="targets"):
        mixing.fit_sampling_rates(table(spark, ROWS), MODEL, {"poems": 1})


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_sampling_is_uniform_without_usable_labels(spark, rows):
    documents = table(spark, rows)
    labels = table(
        spark, [(1, None), (1, "other"), (2, "a"), (None, "b")], LABEL_SCHEMA
    )
    model = mixing.train_domain_model(
        documents, with_conflicting_columns(labels, "label", "text"), ("a", "b")
    )
    rate_rows = (
        mixing.fit_sampling_rates(documents, model, {"a": 1, "b": 1})
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rate for row in rate_rows] == pytest.approx([1, 0][: len(rows)])


def test_held_out_accuracy(spark, medium_data):
    documents = queries.read_table(spark, medium_data, "documents")
    labels = queries.derive_quality_domains(
        queries.read_table(spark, medium_data, "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    domains = (*queries.DOMAIN_TARGETS, "without examples")
    model = mixing.train_domain_model(documents, labels.where(~is_held_out), domains)
    rates = mixing.fit_sampling_rates(
        documents, model, queries.DOMAIN_TARGETS, max_steps=0
    )
    predictions = rates.join(labels.where(is_held_out), "doc_id").collect()
    assert (
        np.mean(
            [max(domains, key=row.posteriors.get) == row.domain for row in predictions]
        )
        > 0.87
    )


def test_query_meets_production_targets_on_sample_data(spark, medium_data):
    rates = queries.domain_mixing_rates(spark, medium_data)
    weighted_tokens = col("rate") * col("n_tokens")
    shares = (
        F.sum(weighted_tokens * col(f"p_{domain}")) / F.sum("n_tokens")
        for domain in queries.DOMAIN_TARGETS
    )
    targets = list(queries.DOMAIN_TARGETS.values())
    assert list(rates.agg(*shares).first()) == pytest.approx(targets, abs=1e-4)
