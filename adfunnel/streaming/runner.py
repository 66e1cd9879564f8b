"""Helpers for reading tables as streams and processing each micro-batch exactly once."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adfunnel.sources import files
from adfunnel.sources.output import Output
from adfunnel.sources.scratch import cached
from adfunnel.sources.tables import VERSIONED, TableFiles, find_table

# Default limit on the total size of the input files read per micro-batch.
BATCH_BYTES = 8 << 30
# Minimum batch count, and splits per batch, when streaming a single-file table.
MIN_BATCHES = 3
SPLITS_PER_BATCH = 3

# There is no watermark, so state never expires. Use RocksDB to keep it on disk, off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A foreachBatch callback, which takes the micro-batch DataFrame and its batch id.
BatchHandler = Callable[[DataFrame, int], object]


def read_stream(
    output: Output, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream with its declared schema.

    A directory is read in place, with up to ``batch_bytes`` of new files per batch. The file
    source can't split a file across batches or track its changes, so a single-file table is first
    split into files in the output directory. Later runs raise if the source file has changed.
    """
    spark = output.spark
    table = find_table(spark, data_dir, table_name)
    rate_limit = {"maxBytesPerTrigger": batch_bytes}
    if table.file_format == VERSIONED:
        raise ValueError(
            f"a stream reads arriving files, but {table.path} is a job's table"
        )
    if not files.is_folder(spark, table.path):
        table = _split_into_files(output, table, table_name, batch_bytes)
        rate_limit = {"maxFilesPerTrigger": SPLITS_PER_BATCH}
    reader = spark.readStream.options(**table.options, **rate_limit)
    return reader.load(table.path, table.file_format, table.schema)


def _split_into_files(
    output: Output, table: TableFiles, name: str, batch_bytes: int
) -> TableFiles:
    spark = output.spark
    report_name = f"{name}_pieces"
    fingerprint = files.fingerprint(spark, table.path)
    if not output.last_report(report_name):
        df = table.read(spark)
        split_dir = output.path(f"{report_name}/{uuid.uuid4().hex}")
        n_batches = max(
            MIN_BATCHES, math.ceil(files.size_in_bytes(spark, table.path) / batch_bytes)
        )
        rows_per_file = math.ceil(df.count() / (n_batches * SPLITS_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(split_dir)
        output.report(report_name, folder=split_dir, source=fingerprint)
    split_report = output.last_report(report_name)
    if split_report["source"] != fingerprint:
        raise ValueError(
            f"{table.path} has changed since a stream into {output.folder} read it; deliver new"
            " rows as new files in a folder of that name, or start over in a new output folder"
        )
    return TableFiles(split_report["folder"], "parquet", table.schema)


def start_stream(
    stream: DataFrame,
    apply_batch: BatchHandler,
    output: Output,
    name: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` per micro-batch, resuming from the last checkpoint.

    On restart, Spark replays the unfinished batch with the same batch id, so passing that id to
    table writes makes them exactly-once. With a trigger interval ``every`` (e.g. "30 seconds"),
    the query runs until stopped; otherwise it ends after processing all available data.

    A stateful stream must fully evaluate each batch exactly once, even if its writes are skipped.
    Use ``single_write`` or ``computed_once`` to ensure this.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(apply_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _state_defaults(output.spark):
        return writer.start(checkpointLocation=output.path(f"checkpoints/{name}"))


def run_stream(
    stream: DataFrame,
    apply_batch: BatchHandler,
    output: Output,
    name: str,
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Call ``start_stream`` and await termination, stopping the query if interrupted."""
    query = start_stream(stream, apply_batch, output, name, every, mode)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def single_write(write: Callable[[DataFrame, int], bool]) -> BatchHandler:
    """Wrap a single-pass write so that an already committed batch is evaluated via a noop sink."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    return apply_batch


def computed_once(action: BatchHandler) -> BatchHandler:
    """Cache each batch so that it is computed once, however many times ``action`` reads it."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            action(batch_df, batch_id)

    return apply_batch


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
