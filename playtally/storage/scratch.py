"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for one job run's output and progress."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of the aggregate ``metric``."""
    materialized = materialize(df)
    return materialized, materialized.agg(metric).first()[0]


def materialize_iteration(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a loop that joins the previous iteration's result more than once.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. After a dozen
    iterations the estimate has millions of digits and query planning stalls. Writing to Parquet
    resets it to the actual file size.
    """
    return materialize_to_parquet(df, new_workspace_path(df.sparkSession, "step"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions in a ``with`` block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
