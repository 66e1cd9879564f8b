"""Size checks for broadcasting, collecting and repartitioning DataFrames."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Target rows per task. Sorting this many narrow rows takes about 100 MB.
TASK_ROWS = 1_000_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes.

    The estimate is based on file sizes and tends to be too high after joins and aggregations. It
    ignores rows added by generators or Python functions, so materialize such DataFrames first.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since size estimates are unreliable for rows with large arrays."""
    return rows.hint("merge")


def collect_within_limit(rows: DataFrame, limit: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if there are more than ``limit``."""
    collected = rows.limit(limit + 1).toArrow()
    return collected if collected.num_rows <= limit else None


def num_tasks_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Return a task count that bounds the rows per task, or 1 for small inputs."""
    n_tasks = math.ceil(n_rows / TASK_ROWS)
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else 1


def repartition_by_key(rows: DataFrame, n_tasks: int, key: str) -> DataFrame:
    """Repartition by key into ``n_tasks`` partitions (see ``num_tasks_for_rows``).

    If ``n_tasks`` is 1, adaptive query execution chooses the partition count.
    """
    return rows.repartition(n_tasks, key) if n_tasks > 1 else rows.repartition(key)
