from pyspark.sql.functions import count_distinct

import corpus_pipeline
from playtally.llm.frames import save
from playtally.llm.queries import read_table
from tests.llm.corpus import make_text, table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_reference_tables(spark, data_dir, items, labels) -> None:
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    labels = table(spark, labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    # "rude" and "spam" are synthetic placeholders for toxic and low-quality text.
    categories = {n: ("fine", "fine", "spam", "rude")[n % 4] for n in range(100, 180)}
    texts = {
        n: f"{category} {make_text(n, 60)}" for n, category in categories.items()
    } | {
        1: None,
        2: "",
        3: "совсем другой язык " * 9,
        4: make_text("long", 30_000),
        None: make_text("no id", 60),
        200: f"fine {make_text(100, 60)}",
        201: f"fine {make_text(101, 60)} more",
        202: f"{make_text(202, 90)}\n{make_text(104, 55)}",
        203: " ".join(make_text("long", 300).split()[100:]),
        204: f"{make_text(204, 40)} {make_text('item', 12)}",
    }
    rows = [
        (n, text, "xx" if n and n > 4 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    labels = [
        (n, int(category != "spam"), int(category == "rude"))
        for n, category in categories.items()
        if n < 160
    ]
    write_reference_tables(
        spark, tmp_path, [(1, make_text("item", 12))], [*labels, (4, None, None)]
    )
    docs = table(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)
    docs = input_docs = with_conflicting_columns(
        docs, "row", "key", "n_words", "spans", "rate"
    )

    def run_stage(stage_index: int) -> dict:
        nonlocal docs
        docs = save(
            corpus_pipeline.STAGES[stage_index][1](spark, docs, str(tmp_path)), "stage"
        )
        output_rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes
        assert all(
            row.n_chars == len(row.text) and row.n_words == "extra"
            for row in output_rows
        )
        return {row.doc_id: row.text for row in output_rows}

    def drop_from_expected(*doc_ids: int) -> dict:
        for doc_id in doc_ids:
            del texts[doc_id]
        return texts

    assert run_stage(0) == drop_from_expected(1, 2, 3)
    assert run_stage(1) == drop_from_expected(200, 201) and docs.count() == len(texts)
    texts[202] = f"{make_text(202, 90)}\n"
    assert run_stage(2) == drop_from_expected(203)
    assert run_stage(3) == drop_from_expected(204)
    mixed_rows = corpus_pipeline.mix_to_targets(
        spark, docs.filter("doc_id > 4"), str(tmp_path)
    ).collect()
    first_words = [row.text.split()[0] for row in mixed_rows]
    assert first_words.count("fine") > 60 and first_words.count("rude") < 6


def test_empty_corpus(spark, tmp_path):
    write_reference_tables(spark, tmp_path, [], [])
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_deduplicates_sample_corpus_and_retains_most_documents(spark, small_data):
    result = corpus_pipeline.run(spark, small_data)
    n_distinct_ids, n_distinct_texts = result.agg(
        count_distinct("doc_id"), count_distinct("text")
    ).first()
    assert (
        read_table(spark, small_data, "documents").count() / 2
        < n_distinct_ids
        == n_distinct_texts
    )
