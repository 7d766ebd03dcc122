"""Staging of intermediate results, so that each operator step survives executor loss and frees its disk space."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wattshed.session import session_settings
from wattshed.workspace import StageFn, scratch_tables

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def staging(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function that writes a DataFrame to a scratch table in shared storage.

    Spark deletes a step's shuffle files as soon as its table is written.
    """
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_tables(spark) as stage:
        yield stage


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
