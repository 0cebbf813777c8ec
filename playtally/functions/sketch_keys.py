"""ID hashing for Spark's distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when, xxhash64


def sketch_key(id_column: str) -> Column:
    """Hash a non-null ID to 64 bits, since sketches skip empty strings, which are valid IDs."""
    return when(col(id_column).isNotNull(), xxhash64(id_column))
