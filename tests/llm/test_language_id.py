import pytest
from pyspark.sql.functions import avg, col, count, count_distinct, lit, xxhash64

from playtally.llm import language_id, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EVIDENCE_SCHEMA = "key string, text string, declared string, host string"

# Two synthetic languages with the same structure and only one word in common.
XX = "kala mala kala lama oro"
YY = "tiri firi tiri rifi oro"
BOTH = "oro"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, XX, "xx", None),
        (2, YY, "YY-Latn", None),
        (3, None, "zz", None),
        (4, XX, None, ""),
    ]
    return language_id.train_trigram_model(table(spark, rows, DOCUMENT_SCHEMA))


def test_each_metadata_signal_resolves_ambiguous_text(spark, model, as_if_large):
    prior_rows = [("", XX, "xx", f"site{n}.xa") for n in range(15)] + [
        ("", XX, "xx", "a.one.com")
    ] * 15
    prior_rows += [("", YY, "yy", f"site{n}.ya") for n in range(15)] + [
        ("", YY, "yy", "a.two.com")
    ] * 15
    cases = {
        "declaration": (BOTH, "yy-YY", None, "yy", True),
        "suffix": (BOTH, None, "new.ya", "yy", True),
        "domain": (BOTH, None, "new.two.com", "yy", True),
        "host": (BOTH, None, "a.one.com", "xx", True),
        "tie": (BOTH, None, None, "xx", False),
        "long text against all else": (f"{XX} " * 50_000, "yy", "a.two.ya", "xx", True),
        "its mirror image": (f"{YY} " * 50_000, "xx", "a.one.xa", "yy", True),
        "unknown script": ("совсем другой язык " * 9, "xx", "a.one.com", "und", False),
        "no letters": ("12 + 34", "xx", "a.one.com", "xx", False),
        "empty": ("", None, "a.two.com", "yy", False),
        "null": (None, None, "a.two.com", "yy", False),
    }
    rows = prior_rows + [(name, *case[:3]) for name, case in cases.items()]
    signals = with_conflicting_columns(
        table(spark, rows, EVIDENCE_SCHEMA), "site", "own", "language"
    )
    predictions = language_id.identify_languages(signals, model).collect()
    assert model.languages == ("xx", "yy", "und")
    assert len(predictions) == len(rows)
    predictions_by_case = {
        row.key: (row.language, row.accepted) for row in predictions if row.key
    }
    assert predictions_by_case.pop("tie")[1] is False
    assert predictions_by_case == {
        name: case[3:] for name, case in cases.items() if name != "tie"
    }


def test_extracts_declared_language_and_host_from_pages(spark):
    pages = [
        (
            1,
            "http://me@WWW.Site.DE:80/",
            '<HTML class=x Lang="de-AT"><nav>menu</nav><p>Text.',
        ),
        (2, "no address", '<html><meta content="fr" http-equiv="Content-Language">'),
        (3, None, None),
    ]
    pages = table(spark, pages, "page_id long, url string, html string")
    signals = language_id.extract_page_signals(
        with_conflicting_columns(pages, "text", "host"), col("page_id")
    )
    assert_same_rows(
        signals.select("key", "text", "declared", "host"),
        [(1, "Text.", "de", "www.site.de"), (2, "", "fr", ""), (3, "", None, "")],
    )


def test_extracts_suffix_and_registered_domain_from_host(spark):
    cases = [
        ("news.site.co.uk", "co.uk", "site.co.uk"),
        ("news.site.de", "de", "site.de"),
        ("www.co.com", "com", "co.com"),
        ("10.0.0.1", "", "10.0.0.1"),
        ("books", "books", "books"),
        ("", "", ""),
    ]
    hosts = table(spark, [case[:1] for case in cases], "host string")
    suffix, domain = language_id.extract_suffix_and_domain(col("host"))
    assert_same_rows(
        hosts.select("host", suffix.alias("suffix"), domain.alias("domain")), cases
    )


def test_filter_drops_rejected_documents_and_preserves_accepted(spark, model):
    accepted_rows = [
        (1, XX, "xx", "a"),
        (1, XX, "xx", "a"),
        (None, YY, None, None),
        (2, YY, "xx", "a"),
    ]
    rejected_rows = [
        (3, None, "xx", "a"),
        (None, "", None, None),
        (2, "完全不同的语言" * 9, "xx", "a"),
    ]
    documents = with_conflicting_columns(
        table(spark, accepted_rows + rejected_rows, DOCUMENT_SCHEMA), "key", "accepted"
    )
    filtered = language_id.filter_identified_documents(documents, model)
    assert_same_rows(
        filtered, [(*row, "extra", "extra", "extra") for row in accepted_rows]
    )


def test_empty_input(spark):
    documents = table(spark, [], DOCUMENT_SCHEMA)
    assert language_id.filter_identified_documents(
        documents, language_id.train_trigram_model(documents)
    ).isEmpty()


def test_held_out_accuracy_without_declared_language(spark, medium_data):
    documents = queries.read_table(spark, medium_data, "documents")
    is_held_out = xxhash64("text") % 2 == 0
    model = language_id.train_trigram_model(
        documents.filter(~is_held_out), max_examples=200
    )
    signals = language_id.extract_document_signals(
        documents.filter(is_held_out), col("lang")
    )
    predictions = language_id.identify_languages(
        signals.withColumn("declared", lit("")), model
    )
    is_correct = col("accepted") & (col("language") == col("key"))
    assert predictions.agg(avg(is_correct.cast("int"))).first()[0] > 0.97


def test_query_classifies_every_page_and_document(spark, small_data):
    predictions = queries.corpus_languages(spark, small_data)
    input_counts = [
        queries.read_table(spark, small_data, name).count()
        for name in ("documents", "pages")
    ]
    count_exprs = (count_distinct("doc_id"), count_distinct("page_id"), count("*"))
    assert list(predictions.agg(*count_exprs).first()) == [
        *input_counts,
        sum(input_counts),
    ]
