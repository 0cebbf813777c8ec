"""Find benchmark passages in training documents, and remove the spans or the documents.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every document window probes
it, and matches are verified against the actual words to rule out hash collisions. Only matches
are shuffled. The implementation uses only built-in Spark expressions.

A word is a run of digits, letters and non-ASCII characters, with ASCII letters lowercased, so
differences in punctuation and whitespace do not prevent a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    ifnull,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from playtally.functions.binding import bind_once
from playtally.llm.frames import (
    ascii_lower,
    document_key,
    join_results,
    save,
    unique_column_name,
)

WINDOW_WORDS = 10
BROADCAST_THRESHOLD_BYTES = 128 << 20

# Listed individually: Java regex uses a lookup table for single characters but tests ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_ENTRY_BYTES = 96


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the (``item_id``, ``text``) benchmark.

    Adds ``n_words``, ``n_hit`` (words covered by a benchmark window), ``spans`` (zero-based word
    offsets ``start`` and exclusive ``stop``), the sorted ``item_ids`` and ``contaminated``.

    An item with fewer than ``window_size`` words forms a single window. Null and empty texts have
    no words and match nothing. Items with a null ID count as contamination but are omitted from
    ``item_ids``; duplicate items count once. Every document row gets a result regardless of its
    length, including duplicates and rows with a null ID. A benchmark larger than
    ``broadcast_bytes`` falls back to a sort-merge join.
    """
    return join_results(
        documents,
        _compute_contamination(documents, benchmark, window_size, broadcast_bytes),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving the rest unchanged."""
    contaminated = _compute_contamination(
        documents, benchmark, window_size, BROADCAST_THRESHOLD_BYTES
    ).filter("contaminated")
    return join_results(
        documents, save(contaminated.select("key"), "contaminated"), "left_anti"
    )


def cut_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all documents."""
    spans_column = unique_column_name(documents, "spans")
    contaminated = _compute_contamination(
        documents, benchmark, window_size, BROADCAST_THRESHOLD_BYTES
    ).filter("contaminated")
    with_spans = join_results(
        documents,
        save(contaminated.select("key", col("spans").alias(spans_column)), "spans"),
    )
    text, spans = col("text"), col(spans_column)
    cleaned_text = when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    return with_spans.withColumn("text", cleaned_text).drop(spans_column)


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int, broadcast_bytes: int
) -> DataFrame:
    benchmark_windows = save(
        _build_benchmark_windows(benchmark, window_size), "benchmark"
    )
    item_bytes = octet_length(col("items").cast("string")) + 16 * size("items")
    entry_bytes = _ENTRY_BYTES + octet_length("test_phrase") + item_bytes
    estimated_bytes, lengths = benchmark_windows.agg(
        zeroifnull(F.sum(entry_bytes)), collect_set("length")
    ).first()
    benchmark_windows = benchmark_windows.drop("length").hint(
        "broadcast" if estimated_bytes <= broadcast_bytes else "merge"
    )

    # Always keep the first window, so the same scan gives word counts for unmatched documents.
    joined = _build_document_windows(documents, sorted(lengths) or [window_size]).join(
        benchmark_windows, "hash", "left"
    )
    candidates = joined.filter(col("test_phrase").isNotNull() | (col("start") == 0))
    stop = col("start") + col("length")
    is_match = (col("phrase") == col("test_phrase")) & (stop <= col("n_words"))
    word_positions = sequence("start", stop - 1)
    per_document = candidates.groupBy("key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        _sorted_union(when(is_match, word_positions)).alias("hit"),
        _sorted_union(when(is_match, col("items"))).alias("item_ids"),
    )
    return per_document.select(
        "key",
        "n_words",
        size("hit").cast("long").alias("n_hit"),
        _positions_to_spans(col("hit")).alias("spans"),
        "item_ids",
        (size("hit") > 0).alias("contaminated"),
    )


def _split_words() -> Column:
    tokens = split(ascii_lower(ifnull("text", lit(""))), f"[{_SEPARATORS}]+")
    return array_remove(tokens, "")


def _hash_words() -> Column:
    """Hash each word once, so that overlapping windows can reuse the hash."""
    return transform("words", lambda word: xxhash64(word))


def _explode_window_starts(length: int) -> Column:
    return explode(sequence(lit(0), greatest(size("words") - length, lit(0))))


def _window_hash(max_length: int) -> Column:
    """Hash ``length`` words from ``start`` without copying them. ``xxhash64`` ignores nulls."""
    word_hashes = (
        get("word_hashes", col("start") + offset) for offset in range(max_length)
    )
    return xxhash64(
        *(when(col("length") > i, word_hash) for i, word_hash in enumerate(word_hashes))
    )


def _window_phrase() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ")


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return one row per distinct window, with the IDs of the ``items`` that contain it."""
    items = benchmark.select("item_id", _split_words().alias("words")).filter(
        size("words") > 0
    )
    hashed = items.withColumn("word_hashes", _hash_words())
    length = least(size("words"), lit(window_size))
    windows = hashed.select(
        "*", length.alias("length"), _explode_window_starts(window_size).alias("start")
    )
    by_phrase = windows.groupBy(
        _window_hash(window_size).alias("hash"),
        _window_phrase().alias("test_phrase"),
        "length",
    )
    return by_phrase.agg(collect_set("item_id").alias("items"))


def _build_document_windows(documents: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode documents into windows of each length. Codegen builds ``phrase`` only on a hash hit."""
    tokenized = documents.select(
        document_key().alias("key"), _split_words().alias("words")
    )
    hashed = tokenized.withColumn("word_hashes", _hash_words())
    starts = hashed.withColumn("start", _explode_window_starts(min(lengths)))
    windows = starts.withColumn("length", explode(lit(list(lengths))))
    return windows.select(
        "key",
        size("words").alias("n_words"),
        "start",
        "length",
        _window_hash(max(lengths)).alias("hash"),
        _window_phrase().alias("phrase"),
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into half-open spans of consecutive values."""
    padded = concat(lit([-2]), positions, lit([-2]))

    def build_spans(padded_positions: Column) -> Column:
        run_starts = F.filter(
            positions, lambda pos, index: padded_positions[index] != pos - 1
        )
        run_ends = F.filter(
            positions, lambda pos, index: padded_positions[index + 2] != pos + 1
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
        )

    return bind_once(padded, build_spans)


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched_tokens(tokens: Column) -> Column:
        starts = concat(lit([0]), spans["stop"])
        stops = concat(spans["start"], array(size(tokens)))
        segments = zip_with(
            starts, stops, lambda start, stop: F.slice(tokens, start + 1, stop - start)
        )
        return array_join(flatten(segments), "")

    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words_with_separators = regexp_extract_all(
        text, lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )
    return concat(
        leading_separators, bind_once(words_with_separators, concat_unmatched_tokens)
    )
