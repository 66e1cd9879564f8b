"""Aggregation of an arbitrarily large DataFrame into a single small matrix."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    df: DataFrame,
    matrix_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``matrix_fn`` to each Arrow batch of ``df`` and sum the resulting matrices."""

    def sum_partition(batches):
        values = sum(map(matrix_fn, filter(len, batches)), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(values), "value": values[values != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    indices, sums = partial_sums.groupBy("cell").agg(F.sum("value")).toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total
