import math
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from playtally.llm import queries, token_counts
from tests.compare import assert_same_rows
from tests.llm.corpus import make_text, table, with_conflicting_columns

TEXTS = [
    None,
    "",
    " ",
    "tie",
    "tie",
    "<|endoftext|>",
    "naïve 😀\n\n  text",
    make_text(0, 2000),
] + [make_text(size, size) for size in range(0, 400, 7)]


def vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_counts(texts) -> list[int]:
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def brute_force_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in set(lengths)
    ]


def test_histogram_truncation_totals_and_quantiles_match_brute_force(spark):
    documents = with_conflicting_columns(
        table(spark, [(None, text) for text in TEXTS]), "n_tokens", "range"
    )
    histogram = token_counts.build_length_histogram(
        documents, vocabulary_path(queries.TOKENIZER)
    )
    lengths = sorted(reference_token_counts(TEXTS))
    assert_same_rows(histogram, brute_force_histogram(lengths))

    limits = [0, 1, 100, 1023, 1024, 2048, lengths[-1], 10**9]
    assert_same_rows(
        token_counts.compute_truncation_totals(histogram, limits),
        [
            (
                n,
                sum(length > n for length in lengths),
                sum(min(length, n) for length in lengths),
            )
            for n in limits
        ],
    )
    quantiles = [0.01, 0.5, 0.9, 1.0]
    assert_same_rows(
        token_counts.compute_length_quantiles(histogram, quantiles),
        [
            (quantile, lengths[math.ceil(quantile * len(lengths)) - 1])
            for quantile in quantiles
        ],
    )


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    texts = [
        row.text for row in queries.read_table(spark, small_data, "documents").collect()
    ]
    expected = brute_force_histogram(reference_token_counts(texts))
    assert_same_rows(queries.token_length_histogram(spark, small_data), expected)


def test_supported_and_unsupported_vocabulary_formats(spark):
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )
    expected = {
        "piece_bpe_32k.model": [len(sp_tokenizer.encode(text or "")) for text in TEXTS],
        "byte_bpe_50k.json": reference_token_counts(TEXTS),
    }
    for filename, lengths in expected.items():
        result = token_counts.with_token_counts(
            table(spark, enumerate(TEXTS)), vocabulary_path(filename)
        )
        assert_same_rows(result.drop("text"), enumerate(lengths))
    with pytest.raises(ValueError, match="none of"):
        token_counts.with_token_counts(table(spark, []), "words.txt")


def test_token_count_is_exact_for_million_consecutive_spaces(spark):
    texts = [f"before{' ' * 1_100_000}after, isn't it 42?"]
    documents = table(spark, enumerate(texts))
    result = token_counts.with_token_counts(
        documents, vocabulary_path(queries.TOKENIZER)
    )
    assert_same_rows(result.drop("text"), enumerate(reference_token_counts(texts)))


def test_empty_input(spark):
    assert token_counts.build_length_histogram(
        table(spark, []), vocabulary_path(queries.TOKENIZER)
    ).isEmpty()
