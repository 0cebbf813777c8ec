"""Identify languages by combining text with its declared language and host.

    P(language | all evidence) ~ P(text | language) P(declaration | language) P(language | host)

The text likelihood comes from a naive Bayes model of byte trigrams. The other two factors are
estimated from the whole corpus by summing the text-only posteriors per group. Priors are smoothed
hierarchically (host, domain, domain suffix, corpus), so a new host under ``.de`` inherits the
language distribution of other ``.de`` hosts. Each row is excluded from its own priors
(leave-one-out). The text likelihood dominates for long texts, and the metadata for short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    greatest,
    ifnull,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from playtally.functions.binding import bind_once
from playtally.llm.batches import concat_text_bytes, iter_text_chunks, iter_text_slices
from playtally.llm.frames import (
    document_key,
    join_results,
    sample_labelled_documents,
    save,
    softmax,
    total,
)
from playtally.llm.html_extraction import with_main_text
from playtally.llm.url_filter import url_host
from playtally.operators.joins import SkewedKeys

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65

_HASH_BITS = 18
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
_UNSEEN_PROBABILITY_MASS = 0.02
_SPACE = 0x20

# Prior probability that a declared language is correct, before observing the corpus.
_DECLARATION_ACCURACY = 0.9

# Hosts whose suffix has two labels: a generic one under a country code, such as ``co.uk``.
_TWO_LABEL_SUFFIX_PATTERN = (
    r"\.(ac|co|com|edu|go|gob|gouv|gov|ne|net|or|org)\.[a-z]{2}$"
)
_IPV4_PATTERN = r"^\d+\.\d+\.\d+\.\d+$"

# HTML language declarations: on the root element or in a meta element.
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed trigrams by language.

    The last language is ``und``, which has a uniform trigram distribution. It is the fallback for
    texts that match no other language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a row of log likelihoods per text, divided by 3 as each byte is in three trigrams."""
        buckets, offsets = _hash_trigrams(texts)
        sums = [
            np.add.reduceat(log_probs.take(buckets), offsets[:-1], dtype=float)
            for log_probs in self.weights
        ]
        return np.column_stack(sums) / 3


def train_trigram_model(
    documents: DataFrame, max_examples: int = 20_000, max_languages: int = 128
) -> TrigramModel:
    """Train a model for the most frequent ``lang`` values on up to ``max_examples`` full texts.

    The model uses 1 MB per language. If there is no labelled text, it contains only ``und``.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for label in chunk["label"].unique():
                buckets, _ = _hash_trigrams(
                    chunk["text"].filter(pc.equal(chunk["label"], label))
                )
                counts = np.bincount(buckets)[:_NUM_HASH_BUCKETS]
                seen_buckets = np.flatnonzero(counts)
                columns = [
                    pa.repeat(label, len(seen_buckets)),
                    seen_buckets,
                    counts[seen_buckets],
                ]
                yield pa.record_batch(columns, ["label", "cell", "count"])

    labels = documents.select("doc_id", _language_code(col("lang")).alias("label"))
    labels = labels.filter(~col("label").isin("", UNDETERMINED))
    top_labels = (
        labels.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_languages)
    )
    labels = labels.filter(col("label").isin([row.label for row in top_labels]))
    examples = sample_labelled_documents(documents, labels, max_examples).withColumn(
        "text", _valid_text()
    )
    partial_counts = examples.mapInArrow(
        count_trigrams, "label string, cell long, count long"
    )
    counts = (
        partial_counts.groupBy("label", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(counts["label"].unique().to_pylist())
    probs = np.full(
        (len(languages) + 1, _NUM_HASH_BUCKETS), 1 / _NUM_HASH_BUCKETS, np.float32
    )
    for index, language in enumerate(languages):
        language_counts = counts.filter(pc.field("label") == language)
        frequencies = (
            language_counts["count"].to_numpy()
            / pc.sum(language_counts["count"]).as_py()
        )
        probs[index] *= _UNSEEN_PROBABILITY_MASS
        probs[index, language_counts["cell"].to_numpy()] += (
            1 - _UNSEEN_PROBABILITY_MASS
        ) * frequencies
    return TrigramModel(
        (*languages, UNDETERMINED), np.pad(np.log(probs), ((0, 0), (0, 1)))
    )


def extract_page_signals(pages: DataFrame, key: Column) -> DataFrame:
    """Extract the main text, declared language and URL host of each web page."""
    declarations = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    host = regexp_replace(url_host(col("url")), r"^.*@|\.?(:\d*)?$", "")
    keyed_pages = pages.select(key.alias("key"), "html", host.alias("host"))
    return (
        with_main_text(keyed_pages)
        .withColumn("declared", coalesce(*declarations))
        .drop("html")
    )


def extract_document_signals(documents: DataFrame, key: Column) -> DataFrame:
    """Select each document's text, with ``lang`` as the declared language and ``source`` as the host."""
    declared = col("lang").alias("declared")
    host = col("source").alias("host")
    return documents.select(key.alias("key"), "text", declared, host)


def extract_suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """Return a host's suffix and domain. An IPv4 address has no suffix and is its own domain."""
    tld, last_two, last_three = (
        substring_index(host, ".", -num_labels) for num_labels in (1, 2, 3)
    )
    is_ipv4 = host.rlike(_IPV4_PATTERN)
    has_two_label_suffix = host.rlike(_TWO_LABEL_SUFFIX_PATTERN)
    suffix = when(is_ipv4, "").when(has_two_label_suffix, last_two).otherwise(tld)
    return suffix, when(is_ipv4, host).when(has_two_label_suffix, last_three).otherwise(
        last_two
    )


def identify_languages(
    signals: DataFrame,
    model: TrigramModel,
    min_confidence: float = MIN_CONFIDENCE,
    prior_strength: float = 5.0,
) -> DataFrame:
    """Predict the language of each (``key``, ``text``, ``declared``, ``host``) row.

    Returns the ``key``, the most probable ``language``, its posterior as ``confidence``, the
    text-only prediction as ``text_language``, and an ``accepted`` flag. A row is accepted if it has
    letters and a known language with at least ``min_confidence``. ``prior_strength`` is the
    pseudocount used to smooth each group's prior towards its parent's.

    Null declarations and hosts are ignored. A null or empty text is classified from its metadata
    alone and is never accepted. Texts are not truncated, and ties are broken by language name.
    Duplicate rows are each counted, and empty input produces no rows.
    """
    scored = save(_score_texts(signals, model), "text-scores")
    scored = scored.withColumn("has_letters", array_min("likelihoods") < 0)
    zeros = array_repeat(lit(0.0), len(model.languages))
    text_posterior = when(col("has_letters"), softmax(col("likelihoods"))).otherwise(
        zeros
    )
    df = _with_group_totals(
        scored.withColumn("own", text_posterior), len(model.languages)
    )

    languages = lit(list(model.languages))
    df = df.withColumn(
        "prior", transform(languages, lambda _: lit(1 / len(model.languages)))
    )
    for level in ("corpus", "suffix", "domain", "host"):
        df = df.withColumn(
            "prior",
            _smooth_with_prior(
                _leave_one_out_counts(level), col("prior"), prior_strength
            ),
        )
    declaration_likelihoods = _declaration_likelihoods(languages, prior_strength)
    metadata_log_probs = zip_with(
        "prior", declaration_likelihoods, lambda a, b: log(a) + log(b)
    )
    posterior = softmax(zip_with("likelihoods", metadata_log_probs, lambda a, b: a + b))
    df = df.select("key", "has_letters", "own", posterior.alias("posterior"))

    def get_top_language(col_name: str) -> Column:
        return element_at(
            languages, array_position(col_name, array_max(col_name)).cast("int")
        )

    language = get_top_language("posterior")
    confidence = array_max("posterior")
    is_accepted = (
        col("has_letters") & (language != UNDETERMINED) & (confidence >= min_confidence)
    )
    return df.select(
        "key",
        language.alias("language"),
        confidence.alias("confidence"),
        when(col("has_letters"), get_top_language("own"))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
        is_accepted.alias("accepted"),
    )


def filter_identified_documents(
    documents: DataFrame, model: TrigramModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the documents accepted by ``identify_languages``, unchanged.

    Rows with the same id and text are all kept if any of them is accepted.
    """
    predictions = identify_languages(
        extract_document_signals(documents, document_key()), model, min_confidence
    )
    accepted_by_key = predictions.groupBy("key").agg(
        bool_or("accepted").alias("accepted")
    )
    rejected_keys = save(
        accepted_by_key.filter(~col("accepted")).select("key"), "rejected"
    )
    return join_results(documents, rejected_keys, "left_anti")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's trigram hash bucket (a sentinel for non-letters) and the text offsets."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts), b" ")
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    padded = np.pad(
        np.where(is_letter, data, _SPACE), 1, constant_values=_SPACE
    ).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    return (
        np.where(
            is_letter, trigrams * 0x9E3779B1 >> (32 - _HASH_BITS), _NUM_HASH_BUCKETS
        ),
        offsets,
    )


def _valid_text() -> Column:
    return make_valid_utf8("text")


def _language_code(tag: Column) -> Column:
    """Normalize a language tag such as ``en-GB`` or ``EN`` to ``en``. Null becomes an empty string."""
    return regexp_extract(lower(ifnull(tag, lit(""))), r"^\s*([a-z]+)", 1)


def _score_texts(signals: DataFrame, model: TrigramModel) -> DataFrame:
    broadcast_weights = signals.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages

    @arrow_udf("array<double>")
    def log_likelihoods(texts: pa.Array) -> pa.Array:
        local_model = TrigramModel(languages, broadcast_weights.value)
        scores = np.concatenate(
            [
                local_model.log_likelihoods(texts[span])
                for span in iter_text_slices(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(languages), scores.ravel()
        )

    host = ifnull("host", lit("")).alias("host")
    site = struct(host, _language_code(col("declared")).alias("declared")).alias("site")
    return signals.select(
        "key", site, log_likelihoods(_valid_text()).alias("likelihoods")
    )


def _with_group_totals(df: DataFrame, num_languages: int) -> DataFrame:
    """Add a column per grouping level with the group's sum of text-only posteriors (``own``).

    Rows are pre-aggregated by site (host and declared language), so the input is joined only once.
    """

    def sum_posteriors(input_df: DataFrame, *keys: str) -> DataFrame:
        sums = array(*(zeroifnull(F.sum(col("own")[i])) for i in range(num_languages)))
        return input_df.groupBy(*keys).agg(
            sums.alias("own"), F.count("*").alias("count")
        )

    host = col("site.host")
    suffix, domain = extract_suffix_and_domain(host)
    # For each level: its grouping value, and the value at which it adds no information.
    levels = {
        "suffix": (suffix, lit("")),
        "domain": (domain, suffix),
        "host": (host, domain),
        "declaration": (col("site.declared"), lit("")),
    }
    group_keys = {
        level: concat(lit(f"{level} "), value) for level, (value, _) in levels.items()
    }

    sites = save(sum_posteriors(df, "site"), "sites")
    memberships = sites.select(
        explode(array(*group_keys.values())).alias("group"), "own"
    )
    groups = save(sum_posteriors(memberships, "group"), "groups")
    skewed_keys = SkewedKeys.of_counts(groups, "group")
    totals = sites.select("site")
    for level, (value, redundant_value) in levels.items():
        lookup = groups.select("group", col("own").alias(level))
        totals = skewed_keys.join(
            totals.withColumn("group", group_keys[level]), lookup, "group"
        ).drop("group")
        totals = totals.withColumn(level, when(value != redundant_value, col(level)))
    joined = SkewedKeys.of_counts(sites, "site").join(
        df, save(totals, "site-totals"), "site"
    )
    return joined.withColumn("corpus", lit(sum_posteriors(sites).first()["own"]))


def _leave_one_out_counts(level: str) -> Column:
    """Return the group's expected count per language, excluding the current row."""
    return zip_with(
        level,
        "own",
        lambda group_total, row_prob: greatest(group_total - row_prob, lit(0.0)),
    )


def _smooth_with_prior(counts: Column, prior: Column, strength: float) -> Column:
    """Normalize ``counts`` after adding ``strength`` pseudocounts distributed according to ``prior``."""
    smoothed_counts = zip_with(
        counts, prior, lambda count, prob: count + strength * prob
    )
    probs = bind_once(
        total(counts) + strength,
        lambda denom: transform(smoothed_counts, lambda x: x / denom),
    )
    return coalesce(probs, prior)


def _declaration_likelihoods(languages: Column, strength: float) -> Column:
    """Return the smoothed P(declaration | language) of the row's declaration for each language."""

    def get_prior(language: Column) -> Column:
        mismatch_prob = (1 - _DECLARATION_ACCURACY) / size(languages)
        return when(language == col("site.declared"), _DECLARATION_ACCURACY).otherwise(
            mismatch_prob
        )

    counts = zip_with(
        _leave_one_out_counts("declaration"),
        languages,
        lambda n, lang: n + strength * get_prior(lang),
    )
    likelihoods = zip_with(
        counts,
        _leave_one_out_counts("corpus"),
        lambda n, n_corpus: n / (n_corpus + strength),
    )
    return coalesce(likelihoods, transform(languages, lambda _: lit(1.0)))
