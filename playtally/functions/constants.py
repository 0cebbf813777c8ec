"""Embed small collections as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def constant_array(values: Iterable, element_type: DataType) -> Column:
    """Build an array from JSON-serializable values, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(list(values))), ArrayType(element_type))


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame of literal rows. Unlike ``createDataFrame``, it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.tvf.inline(constant_array(records, schema))


def empty_table(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return constant_table(spark, [], schema_ddl).limit(0)
