"""Exact token statistics from a histogram of document lengths.

Each text is tokenized once, and only (length, count) pairs are shuffled. A corpus of N tokens has
at most sqrt(2N) + 1 distinct lengths, so the histogram is small. Its suffix sums give totals,
quantiles and truncated totals for any context limit without rescanning the corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    when,
    zeroifnull,
)

from playtally.llm.batches import decode_texts
from playtally.llm.frames import save

# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on a piece of about a million characters. Texts above
# this limit are pre-tokenized separately, then encoded with a pattern that needs no backtracking.
_MAX_SAFE_CHARS = 400_000
_NO_SPLIT_PATTERN = "(?s).+"

_LENGTHS_PER_RANGE = 1024


def with_token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, or 0 if it is null or empty.

    ``tokenizer_file`` is a ``.tiktoken`` rank file, a tokenizers ``.json`` or a SentencePiece
    ``.model``, and only needs to exist on the driver. No special tokens are added, and
    special-token strings in the input are encoded as ordinary text.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _COUNTER_LOADERS:
        raise ValueError(f"{path.name} is none of {', '.join(_COUNTER_LOADERS)}")
    load_counter = _COUNTER_LOADERS[path.suffix]
    vocabulary = documents.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = load_counter(vocabulary.value)
        for texts in batches:
            yield pa.array(map(count_tokens, decode_texts(texts)), pa.int64())

    return documents.withColumn("n_tokens", encoded_length("text"))


def build_length_histogram(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, or no rows for empty input.

    Every input row counts as a document, including duplicates. The other columns are ``n_docs`` of
    exactly that length, the suffix sums ``docs_at_least`` and ``tokens_at_least``, the corpus-wide
    ``total_docs`` and ``total_tokens``, ``quantile`` (fraction of documents at or below this
    length) and ``truncated_tokens`` (total tokens if every document were truncated to this length).
    """
    lengths = with_token_counts(documents.select("text"), tokenizer_file)
    counts = save(
        lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")), "lengths"
    )
    histogram = _with_suffix_sums(counts)
    docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
    dropped_tokens = col("tokens_at_least") - col("n_tokens") * col("docs_at_least")
    return histogram.select(
        "*",
        (docs_at_most / col("total_docs")).alias("quantile"),
        (col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count the ``truncated_docs`` over it and the ``kept_tokens``."""
    limit = col("context_limit")
    exploded = histogram.withColumn("context_limit", explode(lit(list(limits))))
    exceeds_limit = col("n_tokens") > limit
    long_docs, long_doc_tokens = (
        F.max(when(exceeds_limit, col(name)).otherwise(0))
        for name in ("docs_at_least", "tokens_at_least")
    )
    kept_tokens = F.max("total_tokens") - long_doc_tokens + limit * long_docs
    return exploded.groupBy(limit).agg(
        long_docs.alias("truncated_docs"), kept_tokens.alias("kept_tokens")
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` with quantile >= share."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    candidates = exploded.filter(col("quantile") >= col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums, computed per length bucket and offset by the totals of all longer buckets.

    Bucketing avoids moving all rows into a single partition.
    """
    bucketed = counts.withColumns(
        {
            "range": floor(col("n_tokens") / _LENGTHS_PER_RANGE),
            "docs": col("n_docs"),
            "tokens": col("n_docs") * col("n_tokens"),
        }
    )
    measures = ("docs", "tokens")
    desc_window = Window.orderBy(desc("range"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed.groupBy("range").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = bucket_totals.select(
        "range",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"longer_{name}")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in measures),
    )
    bucket_window = Window.partitionBy("range").orderBy(desc("n_tokens"))
    suffix_sums = (
        (F.sum(name).over(bucket_window) + col(f"longer_{name}")).alias(
            f"{name}_at_least"
        )
        for name in measures
    )
    joined = bucketed.join(offsets, "range")
    return joined.select(
        "n_tokens", "n_docs", *suffix_sums, "total_docs", "total_tokens"
    )


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(text: str) -> int:
        if len(text) <= _MAX_SAFE_CHARS:
            return len(get_encoding(_PRETOKENIZER_PATTERN).encode_ordinary(text))
        pieces = regex.finditer(_PRETOKENIZER_PATTERN, text)
        return sum(
            len(get_encoding(_NO_SPLIT_PATTERN).encode_ordinary(piece[0]))
            for piece in pieces
        )

    return count_tokens


def _load_tokenizers_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_tokenizers_counter,
    ".model": _load_sentencepiece_counter,
}
