"""Partitioned Parquet tables with upsert support.

Plain Parquet has no ``MERGE``, so an update reads the partitions affected by the batch, computes their new
contents with DataFrame operators, and replaces only those with Spark's dynamic partition overwrite. The new
data is staged first: if the application stops during the overwrite, the next writer completes it from staging.

Tables are partitioned by time. To scale with the number of areas, ``spark.wattshed.areaBuckets`` also buckets new
tables by area, so that a revision rewrites only its own bucket. The bucket count is fixed at table creation.

A table supports one writer at a time. Every operation except a plain append is idempotent.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, nvl, xxhash64
from pyspark.sql.types import StructType

from wattshed.operators.filters import in_key_range
from wattshed.operators.revisions import (
    filter_not_superseded,
    upsert_by_key,
    anti_join_null_safe,
)
from wattshed.sinks.folders import HadoopFolder
from wattshed.workspace import cached, run_concurrently

AREA_BUCKETS_SETTING = "spark.wattshed.areaBuckets"

# Without concurrent output writers, Spark sorts each task's rows by partition before writing any of them.
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32

# A row group is read by one task. Hourly rows compress so well that a default-sized group would hold millions.
ROWS_PER_GROUP = 250_000

# Partition spec for tables with no time column in their key: bucket by area only, with the bucket count
# multiplied by the factor below.
PARTITION_BY_AREA: Mapping[str, str] = {}
_NON_TEMPORAL_SPLIT_FACTOR = 4

_log = logging.getLogger(__name__)

# Markers in the table directory and in each staging directory. Readers skip names with a leading underscore.
_OWNED = "_TABLE"
_SEEDED = "_SEEDED"
_STAGING = "_staging"
_STAGED, _PUBLISHED = "_STAGED", "_PUBLISHED"


def partition_by_day(column: str) -> dict[str, str]:
    return {"part_day": f"CAST({column} AS DATE)"}


def partition_by_week(column: str) -> dict[str, str]:
    """Return a weekly partition spec. This suits hourly tables, since loads fetch about a week at a time."""
    return {"part_week": f"trunc(CAST({column} AS DATE), 'week')"}


def partition_by_feed_and_week(column: str) -> dict[str, str]:
    """Return a feed and week partition spec. Feed names come from the data, so they are sanitized for paths."""
    return {
        "part_feed": "concat('feed_', regexp_replace(feed, '[^a-z_]', ''))",
        **partition_by_week(column),
    }


@dataclass(frozen=True)
class Table:
    """A table definition: directory name, DDL schema, and the SQL expression for each partition column.

    Rows with the same key must be in the same partition, so partition values must be determined by the key.
    """

    name: str
    columns: str
    partitions: Mapping[str, str]

    @cached_property
    def types(self) -> dict[str, str]:
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.columns)
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns by name to match the table schema. A missing column raises an error."""
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.types.items()
            ]
        )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table under ``root``, returning an empty DataFrame if it was never written."""
        return StoredTable(self, spark, root).read()

    def open(self, spark: SparkSession, root: str) -> StoredTable:
        """Open the table for writing, creating it or recovering interrupted writes as needed."""
        stored_table = StoredTable(self, spark, root)
        stored_table.prepare()
        return stored_table


class StoredTable:
    """A :class:`Table` bound to a storage location. Use :meth:`Table.open` to get one for writing."""

    def __init__(self, table: Table, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, f"{root}/{table.name}")
        self._partitions = {**table.partitions, **self._area_buckets(table)}
        self._conform = table.conform
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in table.types.items()
        )
        self._no_rows = spark.sql(f"SELECT {null_columns} WHERE false")
        self._schema_on_disk = self._partitioned(self._no_rows).schema

    def prepare(self) -> None:
        """Initialize or validate the table directory, then publish any changes left staged by an earlier writer."""
        layout = json.dumps(self._partitions)
        if not self._folder.has(_OWNED):
            if self._folder.names():
                raise FileExistsError(
                    f"{self._folder.path} holds other files and is not used as a table"
                )
            self._folder.mark(_OWNED, layout)
        # With a different layout, key lookups would read the wrong partition and create duplicates.
        elif (
            stored_layout := self._folder.text_of(_OWNED)
        ) and stored_layout != layout:
            raise ValueError(
                f"{self._folder.path} is partitioned by {stored_layout}, not by {layout}"
            )
        staging_dir = self._folder.child(_STAGING)
        for attempt_dir in map(staging_dir.child, staging_dir.names()):
            if attempt_dir.has(_STAGED) and not attempt_dir.has(_PUBLISHED):
                _log.warning("finishing the interrupted change %s", attempt_dir.path)
                self._publish(attempt_dir)

    def read(self) -> DataFrame:
        """Read the current rows. Call again after a write, which may replace the underlying files."""
        return (
            self._no_rows if self._is_new() else self._conform(self._scan(self._folder))
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the stored partitions that the rows of ``df`` belong to."""
        return (
            self._no_rows
            if self._is_new()
            else self._read_partitions(self._partitions_of(df))
        )

    def seed(self, df: DataFrame) -> None:
        """Load the initial history once. Later calls are no-ops, so expired rows are not reinserted."""
        if not self._folder.has(_SEEDED):
            self._overwrite_partitions(self._clustered(df))
            self._folder.mark(_SEEDED)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates. Unlike the other operations, this is not idempotent."""
        _log.info("appending to %s", self._folder.path)
        self._writer(self._clustered(df)).mode("append").parquet(self._folder.path)

    def insert_new(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not stored yet. Key matching is null-safe; existing rows are never updated."""
        if self._is_new():
            self.append(batch)
            return
        with cached(self._conform(batch)) as incoming:
            self.append(anti_join_null_safe(incoming, self.read_around(incoming), keys))

    def insert_new_groups(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Like :meth:`insert_new`, for multi-row keys that an interrupted append could leave partially written."""
        self.merge(
            anti_join_null_safe(batch, self.read_around(batch), keys),
            DataFrame.unionByName,
        )

    def replace(
        self, batch: DataFrame, keys: Sequence[str], version: Sequence[str] = ()
    ) -> None:
        """Upsert ``batch`` by ``keys``, keeping existing rows that have a higher ``version``."""
        self.merge(
            batch,
            lambda existing, incoming: upsert_by_key(existing, incoming, keys, version),
        )

    def replace_over(
        self,
        history: DataFrame,
        batch: DataFrame,
        keys: Sequence[str],
        version: Sequence[str],
    ) -> None:
        """Upsert like :meth:`replace`, and backfill missing keys from ``history`` in the same write.

        In an empty table only the batch can supersede history, so rows outside its key range skip the join.
        """
        with cached(self._conform(batch)) as incoming:
            history_df = self._conform(history)
            may_overlap = in_key_range(incoming, keys) if self._is_new() else lit(True)
            backfill = filter_not_superseded(
                history_df.filter(may_overlap),
                self.read_around(history).unionByName(incoming),
                keys,
            )
            self.replace(
                backfill.unionByName(history_df.filter(~may_overlap)).unionByName(
                    incoming
                ),
                keys,
                version,
            )

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``batch`` with ``merge_fn(existing, batch)``.

        If the table is empty, the batch is written as is.
        """
        if self._is_new():
            self._overwrite_partitions(self._clustered(batch))
            return
        with cached(self._conform(batch)) as incoming:
            affected_partitions = self._partitions_of(incoming)
            if affected_partitions:
                with self._staged(
                    merge_fn(self._read_partitions(affected_partitions), incoming)
                ) as attempt_dir:
                    self._publish(attempt_dir)

    def refresh(self, scope: DataFrame, keys: Sequence[str], df: DataFrame) -> None:
        """Replace all rows for the keys in ``scope`` with ``df``. Keys with no rows in ``df`` are deleted."""
        if self._is_new():
            self._overwrite_partitions(self._clustered(df))
        else:
            self.rewrite(
                scope,
                lambda existing: anti_join_null_safe(existing, scope, keys).unionByName(
                    self._conform(df)
                ),
            )

    def rewrite(
        self, scope: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``scope`` with ``transform(existing)``, which may delete rows.

        ``scope`` needs only the columns that the table is partitioned by. Rows added by ``transform`` must
        belong to the same partitions. Staging is skipped for an empty table, which has no data to lose.
        """
        affected_partitions = self._partitions_of(scope)
        if not affected_partitions:
            return
        if self._is_new():
            self._overwrite_partitions(self._clustered(transform(self._no_rows)))
            return
        with self._staged(
            transform(self._read_partitions(affected_partitions)), in_folders=True
        ) as attempt_dir:
            non_empty_partitions = set(
                filter(attempt_dir.child("rows").has, affected_partitions)
            )
            self._publish(attempt_dir)
        # Dynamic overwrite only replaces partitions that still have rows, so truncate the others explicitly.
        stale_paths = [
            self._folder.child(name).path
            for name in sorted(affected_partitions - non_empty_partitions)
            if self._folder.has(name)
        ]
        run_concurrently(
            self._spark,
            [
                partial(self._no_rows.write.mode("overwrite").parquet, path)
                for path in stale_paths
            ],
        )

    def _area_buckets(self, table: Table) -> dict[str, str]:
        if self._folder.has(_OWNED) and (stored_layout := self._folder.text_of(_OWNED)):
            return {
                name: expr
                for name, expr in json.loads(stored_layout).items()
                if name == "part_bucket"
            }
        num_buckets = int(self._spark.conf.get(AREA_BUCKETS_SETTING, "1")) * (
            1 if table.partitions else _NON_TEMPORAL_SPLIT_FACTOR
        )
        is_bucketed = num_buckets > 1 and "area_id" in table.types
        return (
            {"part_bucket": f"pmod(xxhash64(area_id), {num_buckets})"}
            if is_bucketed
            else {}
        )

    def _is_new(self) -> bool:
        return all(name.startswith(("_", ".")) for name in self._folder.names())

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self._partitions.items()}
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns; AQE splits large partitions and coalesces small ones."""
        return self._partitioned(self._conform(df)).hint("rebalance", *self._partitions)

    def _partition_path(self) -> Column:
        segments = [
            concat(
                lit(f"{name}="),
                nvl(col(name).cast("string"), lit("__HIVE_DEFAULT_PARTITION__")),
            )
            for name in self._partitions
        ]
        return concat_ws("/", *segments)

    def _partitions_of(self, df: DataFrame) -> set[str]:
        """Collect partition paths such as ``part_day=2025-01-03``. The date range and bucket count keep the set small."""
        return {
            row[0]
            for row in self._partitioned(df)
            .select(self._partition_path())
            .distinct()
            .collect()
        }

    def _scan(self, folder: HadoopFolder) -> DataFrame:
        return self._spark.read.schema(self._schema_on_disk).parquet(folder.path)

    def _read_partitions(self, partitions: set[str]) -> DataFrame:
        if self._is_new():
            return self._no_rows
        return self._conform(
            self._scan(self._folder).filter(
                self._partition_path().isin(sorted(partitions))
            )
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Leave the setting in place: unsetting it would break a write that another thread has planned without a sort.
        if df.sparkSession.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
            df.sparkSession.conf.set(MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
        return df.write.option(
            "parquet.block.row.count.limit", ROWS_PER_GROUP
        ).partitionBy(*self._partitions)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        _log.info("writing partitions of %s", self._folder.path)
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self._folder.path)

    @contextmanager
    def _staged(
        self, df: DataFrame, in_folders: bool = False
    ) -> Iterator[HadoopFolder]:
        """Write ``df`` to a staging directory and yield that directory.

        With ``in_folders``, the output is partitioned like the table, so its partitions can be listed without a scan.
        """
        with self._folder.child(_STAGING).scratch() as attempt_dir:
            clustered = self._clustered(df)
            writer = self._writer(clustered) if in_folders else clustered.write
            writer.parquet(attempt_dir.child("rows").path)
            attempt_dir.mark(_STAGED)
            yield attempt_dir

    def _publish(self, attempt_dir: HadoopFolder) -> None:
        self._overwrite_partitions(self._scan(attempt_dir.child("rows")))
        attempt_dir.mark(_PUBLISHED)


class PrepartitionedTable(StoredTable):
    """A stored table that skips the shuffle on write because the caller has already repartitioned the rows."""

    def partition_hash(self) -> Column:
        """A number that the rows of a partition share, made from the columns that the table is partitioned by."""
        return xxhash64(*map(F.expr, self._partitions.values()))

    def _clustered(self, df: DataFrame) -> DataFrame:
        return self._partitioned(self._conform(df))
