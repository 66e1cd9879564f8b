"""Apply kernels to a text column in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.kernels.ragged import slice_by_size
from adfunnel.llm.spans import sanitize_text
from adfunnel.operators.matrices import sum_over_batches

Tool = TypeVar("Tool")

# A kernel's memory usage is tens of times the size of its input text.
CHUNK_BYTES = 2 << 20


def chunk_texts(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), n_bytes)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text_col: Column | str, return_type: str
) -> Column:
    """Apply a kernel as an Arrow UDF that returns one value per text.

    The kernel receives complete, non-null texts. Other columns are not sent to the Python worker.
    """

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                kernel(texts[chunk].cast(pa.string())) for chunk in chunk_texts(texts)
            )

    # Mark as nondeterministic so the optimizer won't duplicate it in later filters and projections.
    return apply_kernel.asNondeterministic()(sanitize_text(text_col))


def sum_over_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply a kernel to each chunk of a DataFrame with a ``text`` column and sum the results."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(kernel(batch[chunk]) for chunk in chunk_texts(batch["text"]))

    return sum_over_batches(
        df.withColumn("text", sanitize_text("text")), sum_batch, shape
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Broadcast ``build`` and return a getter that calls it once per worker and caches the result.

    Everything ``build`` captures is broadcast with it, so it must be of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_resource() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = pickle.loads(broadcast.value["build"])()
        return broadcast.value["tool"]

    return get_resource
