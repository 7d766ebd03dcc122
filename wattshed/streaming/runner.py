"""Read input tables as file streams and run this package's stream writers.

Every streaming job takes a streaming DataFrame and an output location and returns a configured writer.
Start the writer to process new files continuously, or pass it to :func:`run_available_now` to process the backlog
and stop. State is kept in tables rather than in Spark's state store, so late rows are never dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wattshed.sinks.folders import HadoopFolder
from wattshed.sinks.table import StoredTable, Table
from wattshed.sources.tables import SCHEMAS, read_table, table_path
from wattshed.workspace import new_temp_path

# By default, a file source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream."""
    schema = StructType.fromDDL(SCHEMAS[name])
    parent, _, leaf = table_path(input_dir, name).rpartition("/")
    if not HadoopFolder(spark, parent).has(leaf):
        raise FileNotFoundError(f"there is no {leaf} in {parent}")
    # A glob pattern lets the path be a single file, or a directory whose partitions are only created later.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(f"{parent}/{{{leaf}}}").select(*schema.names)


def replay_table(
    spark: SparkSession, input_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a static table as a stream of roughly ``num_batches`` micro-batches.

    Micro-batches consist of whole files, so the table is first split into enough files in the shared directory.
    """
    df = read_table(spark, input_dir, name)
    replay_dir = new_temp_path(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        table_path(replay_dir, name)
    )
    return read_stream(
        spark,
        replay_dir,
        name,
        max(len(read_table(spark, replay_dir, name).inputFiles()) // num_batches, 1),
    )


def build_table_writer(
    stream: DataFrame,
    table: Table,
    output_dir: str,
    process_batch: Callable[[StoredTable, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(table, batch)`` per micro-batch and checkpoints under ``output_dir``.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(table.open(batch.sparkSession, output_dir), batch)

    checkpoint_dir = f"{output_dir}/_checkpoints/{table.name}"
    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
