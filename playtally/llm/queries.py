"""Predefined queries over a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``pages``, ``embeddings``, ``benchmark``
and ``labels``, each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    floor,
    ifnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from playtally.functions.constants import constant_table
from playtally.llm import language_id, mixing, warc
from playtally.llm.decontamination import find_contamination
from playtally.llm.html_extraction import with_main_text
from playtally.llm.jaccard_join import cluster_near_duplicates
from playtally.llm.substring_dedup import remove_duplicate_substrings
from playtally.llm.token_counts import build_length_histogram
from playtally.llm.top_k_search import find_top_k_inner_products
from playtally.llm.url_filter import ALLOW, BLOCK, build_index, apply_url_rules
from playtally.storage.scratch import new_workspace_path

TOKENIZER = "byte_bpe_50k.tiktoken"

# Target fraction of tokens for each domain in the training mix.
DOMAIN_TARGETS = {"prose": 0.92, "junk": 0.06, "toxic": 0.02}

# The crawl's URL policy as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with the total tokens kept by truncating to each length."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return build_length_histogram(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )


def derive_quality_domains(labels: DataFrame) -> DataFrame:
    """Derive each labelled document's ``domain``, or null if a required label is missing."""
    quality = when(col("quality") == 1, "prose").when(col("quality") == 0, "junk")
    domain = when(col("toxic") == 1, "toxic").when(col("toxic") == 0, quality)
    return labels.select("doc_id", domain.alias("domain"))


def assign_sampling_rates(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a domain model on the quality labels and fit sampling rates to ``DOMAIN_TARGETS``."""
    model = mixing.train_domain_model(
        documents, derive_quality_domains(labels), tuple(DOMAIN_TARGETS)
    )
    return mixing.fit_sampling_rates(documents, model, DOMAIN_TARGETS)


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for the target mix of prose, junk and toxic text."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    posteriors = (
        col("posteriors")[domain].alias(f"p_{domain}") for domain in DOMAIN_TARGETS
    )
    rates_df = assign_sampling_rates(documents, labels)
    return rates_df.select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "n_copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(ifnull("text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document with a model trained on the documents."""
    documents, pages = (
        read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    null_id = lit(None).cast("long")
    page_signals = language_id.extract_page_signals(
        pages, struct(null_id.alias("doc_id"), "page_id")
    )
    doc_signals = language_id.extract_document_signals(
        documents, struct("doc_id", null_id.alias("page_id"))
    )
    model = language_id.train_trigram_model(documents)
    predictions = language_id.identify_languages(
        page_signals.unionByName(doc_signals), model
    )
    return predictions.select("key.*", *predictions.drop("key").columns)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, without menus, adverts, comments and markup."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and index them."""
    archive_dir = new_workspace_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = warc.build_capture_index(warc.read_archives(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five others by fixed-point inner product."""
    fixed_point = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(256 * x)),
    )
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", fixed_point.alias("embedding"))
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return find_top_k_inner_products(queries, vectors, k=5, exclude_own=True)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL policy and return each page's verdict and matching rule."""
    rules = constant_table(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), build_index(rules))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
