import re

import pytest
from pyspark.sql.functions import col

from playtally.llm import decontamination as decon
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    executed_plan,
    make_text,
    table,
    with_conflicting_columns,
    make_words,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = make_words("passage", 15)
ITEMS = [
    (2, " ".join(PASSAGE)),
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[3:14]).upper()),
    (3, "Élan, vital!"),
    (4, None),
    (5, "?!"),
    (None, "item without id"),
]
DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, make_text(3, 30)),
    (4, f"Start: {'_'.join(PASSAGE)}. End"),
    (4, f"Start: {'_'.join(PASSAGE)}. End"),
    (4, "another text under the same id"),
    (5, " ".join(PASSAGE[:9])),
    (6, "\n".join(PASSAGE[:10] + ["gap"] + PASSAGE[5:])),
    (7, "élan vital but ÉLAN VITAL"),
    (8, "Élan"),
    (9, f"{make_text(9, 60_000)} Élan vital"),
    (None, "an Item without ID"),
]


def tokenize(text) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(doc_id, text) -> tuple:
    tokens, hit_positions, item_ids = tokenize(text), set(), set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in ITEMS
    ):
        size = min(len(item_tokens), 10)
        ngrams = [
            item_tokens[start : start + size]
            for start in range(len(item_tokens) - size + 1)
            if size
        ]
        for start in (
            pos for pos in range(len(tokens)) if tokens[pos : pos + size] in ngrams
        ):
            hit_positions |= set(range(start, start + size))
            item_ids |= {item_id} - {None}
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    spans = list(
        zip(
            starts,
            sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions),
            strict=True,
        )
    )
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        spans,
        sorted(item_ids),
        bool(hit_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [decon.BROADCAST_THRESHOLD_BYTES, 0])
def test_matches_brute_force_with_and_without_broadcast(spark, broadcast_bytes):
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS), "key", "words", "n_hit", "item_id"
    )
    benchmark = with_conflicting_columns(
        table(spark, ITEMS, ITEM_SCHEMA), "words", "length"
    )
    contamination = decon.find_contamination(
        documents, benchmark, broadcast_bytes=broadcast_bytes
    )
    assert contamination.columns[:6] == [
        "doc_id",
        "text",
        "key",
        "words",
        "item_id",
        "a.b c",
    ]
    results = contamination.select("doc_id", *contamination.columns[6:])
    assert_same_rows(results, [brute_force(*row) for row in DOCUMENTS])
    plan = executed_plan(results)
    assert bool(re.search(r"BroadcastHashJoin \[hash", plan)) == (broadcast_bytes > 0)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_splits_words_only_on_ascii_punctuation_and_whitespace(spark):
    chars = [*map(chr, range(256)), "\u2028", "\u212a", "\U0001f600"]
    texts = [
        None,
        "",
        *chars,
        *(f"{char}Élan{char}{char}VITAL{char}" for char in chars),
    ]
    rows = [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    contamination = decon.find_contamination(
        table(spark, rows), table(spark, ITEMS, ITEM_SCHEMA)
    )
    results = contamination.select("text", *contamination.drop("text").columns)
    assert_same_rows(
        results, [(text, *brute_force(doc_id, text)) for doc_id, text in rows]
    )


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # Synthetic corrupted texts.
    rows = [(1, b"\xff item without id \xc3"), (2, b"item\xe2 without id")]
    documents = table(spark, rows, "doc_id long, text binary")
    documents = documents.withColumn("text", col("text").cast("string"))
    contamination = decon.find_contamination(
        documents, table(spark, ITEMS, ITEM_SCHEMA)
    )
    assert_same_rows(
        contamination.select("doc_id", "n_words", "n_hit"), [(1, 5, 3), (2, 3, 0)]
    )


def test_text_is_split_once_without_regex_character_ranges(spark):
    contamination = decon.find_contamination(
        table(spark, DOCUMENTS), table(spark, ITEMS, ITEM_SCHEMA)
    )
    plan = executed_plan(contamination)
    (separators,) = re.findall(r"split\(translate\(.*?\), \[(.*?)\]\+", plan)
    assert "-" not in separators and "regexp_extract_all" not in plan


def test_words_are_hashed_once_before_exploding_windows(spark):
    contamination = decon.find_contamination(
        table(spark, DOCUMENTS), table(spark, ITEMS, ITEM_SCHEMA)
    )
    per_window_plan, _, per_text_plan = executed_plan(contamination).partition(
        "Generate explode(sequence"
    )
    assert (
        "word_hashes#" in per_window_plan and "transform(words#" not in per_window_plan
    )
    assert per_text_plan.count("transform(words#") == 1


def test_removes_contaminated_documents_or_spans(spark):
    documents = with_conflicting_columns(table(spark, DOCUMENTS), "spans", "key")
    benchmark = table(spark, ITEMS, ITEM_SCHEMA)
    clean_rows = [row for row in DOCUMENTS if not brute_force(*row)[-1]]
    assert_same_rows(
        decon.drop_contaminated(documents, benchmark).select("doc_id", "text"),
        clean_rows,
    )

    decontaminated = decon.cut_contaminated_spans(documents, benchmark)
    trimmed_rows = [(4, "Start: End")] * 2 + [
        (6, "gap\n"),
        (7, "élan vital but "),
        (None, "an "),
    ]
    trimmed_rows.append((9, f"{make_text(9, 60_000)} "))
    assert decontaminated.columns == documents.columns
    assert_same_rows(
        decontaminated.select("doc_id", "text"), [*clean_rows, *trimmed_rows]
    )


def test_empty_inputs(spark):
    contamination = decon.find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(contamination, [(1, "a b", 2, 0, [], [], False)])
    assert decon.find_contamination(
        table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)
    ).isEmpty()


def test_query_matches_sql_on_sample_data(spark, medium_data):
    assert_query_matches_sql(spark, medium_data, "benchmark_contamination")
