"""Store intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adfunnel.session import runs_locally


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adfunnel-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/adfunnel-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str, **parquet_options: str) -> DataFrame:
    """Write rows to Parquet and read them back to truncate lineage and get accurate size stats."""
    path = scratch_folder(rows.sparkSession, prefix)
    rows.write.options(**parquet_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage.

    Much cheaper than ``materialize`` for large arrays, but the size remains an estimate.
    """
    checkpoint_dir = checkpoint_root(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed.

    Caching is eager, so joins are planned with accurate size statistics.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
