"""Resample a corpus to match target domain weights, using soft domain assignments.

A classifier trained on a labelled table gives document i a posterior p_i over the domains. Sampled
at rate r_i, its t_i tokens add r_i t_i p_i to the expected per-domain totals. The rates are fitted
by least squares on the residuals between those totals and the targets, subject to r_i >= 0, using
projected gradient descent from r_i = 1. Each step is a column expression and one aggregation; the
rates stay on the cluster, and only the per-domain totals are collected to the driver. No Python
runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    ifnull,
    length,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from playtally.functions.constants import constant_table
from playtally.llm.frames import (
    document_key,
    join_results,
    sample_labelled_documents,
    save,
    softmax,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_FEATURE_LENGTH = 64
_REGULARISATION = 1e-4
_RIDGE = 1e-3
_CHECKPOINT_INTERVAL = 12


@dataclass(frozen=True)
class DomainModel:
    """Multinomial logistic regression over binary bag-of-words features."""

    domains: tuple[str, ...]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]


def train_domain_model(
    documents: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 20_000,
    max_features: int = 1024,
) -> DomainModel:
    """Train a domain classifier on at most ``max_examples`` (``doc_id``, ``domain``) labels.

    The features are the top ``max_features`` words by chi-square score. Labels that are null or not
    in ``domains`` are ignored. If the vocabulary is empty or fewer than two domains have examples,
    the model predicts the smoothed class priors for every document.
    """
    label_index = nullif(array_position(lit(list(domains)), col("domain")), lit(0)) - 1
    sample = sample_labelled_documents(
        documents, labels.withColumn("label", label_index), max_examples
    )
    examples = save(sample, "examples").select(
        "label", array_distinct(_split_words()).alias("words")
    )
    label_counts = [count_if(col("label") == i) for i in range(len(domains))]
    class_sizes = np.array(examples.agg(*label_counts).first())
    priors = (class_sizes + 0.5) / (class_sizes + 0.5).sum()

    expected_counts = [count("*") * prior for prior in priors.tolist()]
    chi_square = sum(
        (obs - exp) ** 2 / exp
        for obs, exp in zip(label_counts, expected_counts, strict=True)
    )
    words = examples.select("label", explode("words").alias("word"))
    by_word = words.filter(length("word") <= _MAX_FEATURE_LENGTH).groupBy("word")
    ranked = by_word.agg(chi_square.alias("score")).orderBy(desc("score"), "word")
    vocabulary = [row.word for row in ranked.take(max_features)]
    if not vocabulary or np.count_nonzero(class_sizes) < 2:
        return DomainModel(tuple(domains), np.log(priors).tolist(), {})

    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features")
    regression = LogisticRegression(
        family="multinomial",
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=60,
    )
    label = col("label").cast("double")
    label = label.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(class_sizes)}}
    )
    lr_model = regression.fit(vectorizer.transform(examples).select(label, "features"))
    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist(), strict=True)
    )
    return DomainModel(
        tuple(domains), lr_model.interceptVector.toArray().tolist(), weights
    )


def fit_sampling_rates(
    documents: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    token_budget: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``n_tokens``, domain ``posteriors``, sampling ``rate`` and ``n_copies``.

    ``targets`` holds the relative domain weights used to split ``token_budget``, which defaults to
    the corpus token count. Tokens are words separated by ASCII whitespace. The fit converges when
    every domain is within ``tolerance * token_budget`` tokens of its target. For infeasible
    targets, the best fit found in ``max_steps`` steps is returned. ``n_copies`` is the rate,
    stochastically rounded using a hash of the document and ``seed``.

    Null or empty texts have no tokens and rate 0; other texts are counted without truncation.
    Identical texts get identical rates. Duplicate rows are each counted, ids may be null, and empty
    input gives empty output.
    """
    weights = np.array([targets.get(domain, 0) for domain in model.domains], float)
    if (
        not targets.keys() <= set(model.domains)
        or weights.min() < 0
        or not weights.any()
    ):
        raise ValueError(
            f"targets must be non-negative weights of {', '.join(model.domains)}"
        )
    memberships = save(_compute_domain_posteriors(documents, model), "memberships")
    fitted = _run_gradient_descent(
        memberships, weights / weights.sum(), token_budget, tolerance, max_steps
    )
    uniform_draw = pmod(xxhash64("key", lit(seed)), lit(1 << 32)) / (1 << 32)
    results = fitted.select(
        "key",
        "n_tokens",
        map_from_arrays(lit(list(model.domains)), "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + uniform_draw).alias("n_copies"),
    )
    return join_results(documents, results)


def resample(rates_df: DataFrame) -> DataFrame:
    """Replicate each row from ``fit_sampling_rates`` ``n_copies`` times, numbered by ``copy``."""
    sampled = rates_df.filter(col("n_copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), "n_copies")))


def _split_words() -> Column:
    return regexp_extract_all(ifnull("text", lit("")), lit(_WORD_PATTERN), 0)


def _compute_domain_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Compute each document's ``posteriors`` and ``mass`` (total tokens across duplicate rows)."""
    schema = "word string, weights array<double>"
    features = broadcast(
        constant_table(documents.sparkSession, model.weights.items(), schema)
    )
    tokenized = documents.select(
        document_key().alias("key"), _split_words().alias("words")
    )
    words = tokenized.select(
        "key",
        size("words").cast("long").alias("n_tokens"),
        posexplode_outer(array_distinct("words")).alias("position", "word"),
    )
    is_first = zeroifnull("position") == 0
    matched = words.join(features, "word", "left").filter(
        col("weights").isNotNull() | is_first
    )
    row_count = count_if(is_first)
    logits = (
        intercept + zeroifnull(F.sum(col("weights")[i])) / row_count
        for i, intercept in enumerate(model.intercepts)
    )
    token_mass = (row_count * col("n_tokens")).alias("mass")
    scored = matched.groupBy("key", "n_tokens").agg(
        token_mass, array(*logits).alias("scores")
    )
    return scored.withColumn("posteriors", softmax(col("scores"))).drop("scores")


def _run_gradient_descent(
    df: DataFrame,
    target_shares: np.ndarray,
    budget: float | None,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Add a ``rate`` column fitted by projected gradient descent.

    Residuals are preconditioned with the inverse of the domain overlap matrix, so a step size of 1
    is always stable and small domains converge as fast as large ones. Nesterov momentum compensates
    for documents whose rate is clipped to 0, and restarts when it overshoots.
    """
    posteriors = [col("posteriors")[i] for i in range(len(target_shares))]

    def sum_domain_tokens(input_df: DataFrame, *factors: Column) -> np.ndarray:
        sums = (
            F.sum(col("mass") * factor * p) for factor in factors for p in posteriors
        )
        return np.array(input_df.agg(*map(zeroifnull, sums)).first())

    overlap = sum_domain_tokens(df, *posteriors).reshape(len(target_shares), -1)
    totals = prev_totals = overlap.sum(axis=0)
    budget = totals.sum() if budget is None else budget
    target_totals = target_shares * budget
    preconditioner = np.linalg.pinv(
        overlap + _RIDGE * totals.sum() * np.eye(len(target_shares))
    )

    def compute_loss(domain_totals: np.ndarray) -> float:
        return (
            (domain_totals - target_totals)
            @ preconditioner
            @ (domain_totals - target_totals)
        )

    has_tokens = (col("mass") > 0).cast("double")
    best_df = df = df.withColumns({"rate": has_tokens, "last_rate": has_tokens})
    best_loss, steps_since_restart = math.inf, 0
    for step in range(max_steps + 1):
        if compute_loss(totals) < best_loss:
            best_df, best_loss = df, compute_loss(totals)
        stalled = (
            step > 0 and np.abs(totals - prev_totals).max() <= 1e-3 * tolerance * budget
        )
        if (
            stalled
            or step == max_steps
            or np.abs(totals - target_totals).max() <= tolerance * budget
        ):
            return best_df

        steps_since_restart = (
            0
            if compute_loss(totals) >= compute_loss(prev_totals)
            else steps_since_restart + 1
        )
        momentum = steps_since_restart / (steps_since_restart + 3)
        scaled_residuals = preconditioner @ (
            totals + momentum * (totals - prev_totals) - target_totals
        )
        gradient = sum(
            p * residual
            for p, residual in zip(posteriors, scaled_residuals.tolist(), strict=True)
        )
        lookahead_rate = col("rate") + momentum * (col("rate") - col("last_rate"))
        projected_rate = has_tokens * greatest(lookahead_rate - gradient, lit(0.0))
        df = df.withColumns({"rate": projected_rate, "last_rate": col("rate")})
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            df = save(df, "rates")
        totals, prev_totals = sum_domain_tokens(df, col("rate")), totals
    return best_df
