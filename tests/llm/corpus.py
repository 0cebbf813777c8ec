"""Helpers for building small synthetic corpora and checking queries against the sample tables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm import queries, sql
from tests.compare import assert_same_rows

TEXT_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "a.b c")))


def make_words(seed: object, count: int) -> list[str]:
    """Generate synthetic words that are deterministic per seed and distinct across seeds."""
    rng = random.Random(str(seed))
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def make_text(seed: object, count: int) -> str:
    return " ".join(make_words(seed, count))


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_query_matches_sql(spark: SparkSession, data_dir: str, name: str) -> None:
    with duckdb.connect() as connection:
        for view in ("documents", "pages", "embeddings", "benchmark"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        expected = connection.sql(sql.get_statement(name))
        actual = getattr(queries, name)(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
