"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    exp,
    lit,
    struct,
    transform,
    translate,
    xxhash64,
)

from playtally.functions.binding import bind_once
from playtally.operators.decode import evaluate_once
from playtally.storage.scratch import new_workspace_path, materialize_to_parquet

# Shuffle files are not needed once a table is written, so clean them up immediately. Keep Arrow
# batches small, because several copies of each are held outside the executor's heap.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, so losing an executor only recomputes one step."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            conf.set(name, value)
        return materialize_to_parquet(df, new_workspace_path(df.sparkSession, label))
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents even with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def join_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``results``, whose ``key`` must hold unique ``document_key`` values."""
    join_key = unique_column_name(documents, "key")
    keyed = documents.withColumn(join_key, document_key()).drop(
        *results.drop("key").columns
    )
    return keyed.join(results.withColumnRenamed("key", join_key), join_key, how).drop(
        join_key
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once even if they are used in filters."""
    temp_column = unique_column_name(df, "record")
    with_struct = evaluate_once(df, temp_column, struct_expr)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``sample_size`` of the (``doc_id``, ``label``) rows.

    The rows with the smallest hashes are selected, so the sample does not depend on partitioning.
    Null IDs, labels and texts are dropped, and duplicate label rows count once.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    # Without this prefilter, every task would send its top ``sample_size`` rows to a single task.
    candidates = valid_labels.filter(
        hash_fraction * valid_labels.count() <= 2 * sample_size + 100
    )
    sampled_labels = (
        candidates.orderBy(hash_fraction, "label").limit(sample_size).distinct()
    )
    texts = documents.select("doc_id", "text").dropna()
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "label")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def softmax(scores: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def exponentiate(values: Column) -> Column:
        return bind_once(
            array_max(values),
            lambda max_value: transform(values, lambda x: exp(x - max_value)),
        )

    def normalize(weights: Column) -> Column:
        return bind_once(
            total(weights),
            lambda weight_sum: transform(weights, lambda x: x / weight_sum),
        )

    return bind_once(bind_once(scores, exponentiate), normalize)
