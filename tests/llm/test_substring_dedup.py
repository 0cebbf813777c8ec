import random

import pytest
from pyspark.sql.functions import trim

from playtally.llm.substring_dedup import (
    find_difference_cover,
    remove_duplicate_substrings,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    executed_plan,
    make_text,
    table,
    with_conflicting_columns,
    make_words,
)


def brute_force(rows, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, deduplicated_text, len(words), len(removed_positions)))
    return results


def run_substring_dedup(spark, rows, **options):
    result = remove_duplicate_substrings(table(spark, rows), **options)
    return result.select("doc_id", trim("text"), "n_words", "n_removed")


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_difference_covers_are_small_and_complete():
    assert find_difference_cover(13) == (0, 1, 3, 9)
    for period in [*range(1, 22), 31, 32, 33, 49, 50, 133]:
        cover = find_difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5 + 2


@pytest.mark.parametrize(
    "window, period, letters", [(12, None, "ab"), (7, 7, "abc"), (3, 1, "ab")]
)
def test_matches_brute_force_on_random_texts_with_partial_overlaps(
    spark, tiny_batches, window, period, letters
):
    rng = random.Random(window)
    rows = [
        (n - 20, " ".join(rng.choices(letters, k=rng.randrange(70)))) for n in range(60)
    ]
    assert_same_rows(
        run_substring_dedup(spark, rows, window=window, period=period),
        brute_force(rows, window),
    )


def test_minimum_match_length_boundary_at_all_offset_pairs(spark):
    rows = []
    for size in (19, 20, 21):
        for offsets in ((left, right) for left in range(13) for right in range(13)):
            for offset in offsets:
                words = make_words(len(rows), offset) + make_words(
                    (size, offsets), size
                )
                rows.append(
                    (len(rows), " ".join(words + make_words(-len(rows), offset % 3)))
                )
    assert_same_rows(run_substring_dedup(spark, rows), brute_force(rows, 20))


def test_handles_high_frequency_passage_and_very_long_texts(spark, as_if_large):
    texts = (
        f"{make_text(n, n % 17)} {make_text('hot', 25 + n % 9)} {make_text(-n, 5)}"
        for n in range(400)
    )
    rows = list(enumerate(texts))
    rows += [
        (400, make_text("long", 200_000)),
        (401, make_text("long", 250_000)),
        (402, "same " * 50_000),
    ]
    rows += [
        (403 + n, f"{'x' * 100}{n // 2} {make_text('tail', 19)}") for n in range(4)
    ]
    assert_same_rows(run_substring_dedup(spark, rows), brute_force(rows, 20))


def test_handles_edge_case_rows_and_preserves_whitespace(spark, as_if_large):
    text_with_repeats = " one\n\na b\tc\r\nzwei\xa0ü  a b c "
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, text_with_repeats),
        (2, text_with_repeats),
        (3, None),
        (4, ""),
    ]
    rows += [(None, "a b c"), (5, "p q a b c"), (5, "x y z")]
    documents = with_conflicting_columns(
        table(spark, rows), "context", "edge", "window", "spans", "record"
    )
    result = remove_duplicate_substrings(documents, window=3)
    assert set(result.columns) == {*documents.columns, "n_words", "n_removed"}
    assert_same_rows(
        result.select("doc_id", "text", "n_words", "n_removed", "spans"),
        [
            *[(1, "a b c", 3, 0, [])] * 2,
            *[(2, " one\n\nzwei\xa0ü  ", 8, 6, [(1, 4), (5, 8)])] * 2,
            (3, None, 0, 0, []),
            (4, "", 0, 0, []),
            (None, "a b c", 3, 0, []),
            (5, "p q ", 5, 3, [(2, 5)]),
            (5, "x y ", 3, 1, [(2, 3)]),
        ],
    )


def test_texts_are_shuffled_once(spark, small_data, as_if_large):
    documents = spark.read.parquet(f"{small_data}/documents.parquet")
    assert "ReusedExchange [doc_id" in executed_plan(
        remove_duplicate_substrings(documents)
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(table(spark, [])).isEmpty()


def test_query_matches_sql_on_sample_data(spark, medium_data):
    assert_query_matches_sql(spark, medium_data, "repeated_passages")
