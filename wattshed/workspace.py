"""Helpers for storing intermediate results that survive executor loss and for running writes concurrently."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattshed.sinks.folders import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

StageFn = Callable[[DataFrame], DataFrame]


def is_local_session(spark: SparkSession) -> bool:
    """Check whether the session runs in ``local`` mode, where all tasks share the same disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it out, and gets a temporary one."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_session(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return (root or _create_local_temp_dir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is accessible to all executors."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back to snapshot its rows and truncate its lineage."""
    return _read_materialized(df, new_temp_path(df.sparkSession, prefix))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with HadoopFolder(spark, get_shared_root(spark)).scratch() as scratch_dir:
        yield lambda df: _read_materialized(
            df, f"{scratch_dir.path}/{uuid.uuid4().hex}"
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse by several actions within the context. Lost blocks are recomputed from lineage."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wattshed-")


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
