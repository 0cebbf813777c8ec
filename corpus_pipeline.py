"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the ``benchmark`` and ``labels`` tables. All stages
except the last preserve the input columns, including any extra ones. Every stage processes the
full document text and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from playtally.llm import language_id, mixing
from playtally.llm.decontamination import drop_contaminated
from playtally.llm.frames import save, unique_column_name
from playtally.llm.jaccard_join import drop_near_duplicates
from playtally.llm.queries import assign_sampling_rates, read_table
from playtally.llm.substring_dedup import remove_duplicate_substrings


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus languages.

    A null ``lang`` or ``source`` alone does not exclude a row. Duplicate rows get the same result.
    """
    return language_id.filter_identified_documents(
        docs, language_id.train_trigram_model(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Rows with no words or a null id are not clustered and pass through unchanged.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings, update ``n_chars``, and drop rows that lose every word.

    Rows with nothing removed pass through, including duplicates and rows with a null id or text.
    """
    temp_names = {
        name: unique_column_name(docs, name)
        for name in ("n_words", "n_removed", "spans")
    }
    renamed_docs = docs.withColumnsRenamed(temp_names)
    is_unchanged = col("n_removed") == 0
    deduped_docs = remove_duplicate_substrings(renamed_docs).filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_docs.withColumn("n_chars", n_chars)
        .to(renamed_docs.schema.toNullable())
        .toDF(*docs.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to each domain's target token share, dropping those with no words.

    Adds ``n_tokens``, ``posteriors``, ``rate``, ``n_copies`` and ``copy``, overwriting any existing
    columns with those names.
    """
    return mixing.resample(
        assign_sampling_rates(docs, read_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared storage and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
