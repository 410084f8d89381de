"""Intermediate tables in the folder that all executors share.

A written table cuts lineage: an executor lost later costs a reread, not a recomputation.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.sources.storage import shared_root


_BATCH_CONF, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Bounds the bytes that Spark hands to Python functions at once, unless the session sets a bound itself.

    Spark's default is 64 MB, and a batch is held several times over on its way.
    """
    if spark.conf.get(_BATCH_CONF, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_CONF, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_CONF)


def bound_batches(spark: SparkSession) -> None:
    """Bounds the bytes that Spark hands to Python functions at once for the rest of the session, unless it has a bound.

    This is for results that are computed only when the caller writes them.
    """
    if spark.conf.get(_BATCH_CONF, None) is None:
        spark.conf.set(_BATCH_CONF, _BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared folder and returns the reread table."""
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with _small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Marks a stored table of ids for broadcast if it has at most ``rows`` rows; a larger one is joined by shuffle."""
    return F.broadcast(table) if table.count() <= rows else table
