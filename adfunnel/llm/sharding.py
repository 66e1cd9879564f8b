"""Split a corpus into equal-sized shards, stratified by source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.ordering import with_global_index, with_group_rank
from adfunnel.sources.scratch import materialize

PHASE_BITS = 52


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    source_column: str = "source",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position in its shard), both consecutive from 0.

    Each source is shuffled by a seeded hash of the ``identity`` columns, and its n rows get the
    fractional ranks (0 + p) / n, (1 + p) / n and so on. The seeded phase p in [0, 1) keeps small
    sources from clustering in the middle. Sorting by fractional rank interleaves the sources
    proportionally, so every shard and every long run of slots matches the overall source
    distribution. Shard sizes differ by at most one row; with fewer rows than shards, some are empty.

    No rows are dropped. Null is treated as its own source, and rows with equal identity keep their
    input order. Only keys are sorted, using range partitioning, so no single task has to process
    an entire source or shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed_df = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_column).alias("source"),
        F.xxhash64(F.lit(seed), *identity).alias("draw"),
        F.monotonically_increasing_id().alias("serial"),
    )
    staged_df = materialize(keyed_df, "sharding")
    ranked_df = with_group_rank(staged_df.drop("doc"), ["source"], ["draw", "serial"])
    phase = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 64 - PHASE_BITS)
        / 2**PHASE_BITS
    )
    fraction = ((F.col("rank") + phase) / F.col("group_size")).alias("fraction")
    sort_keys = ["fraction", "source", "rank"]
    interleaved_df = with_global_index(
        ranked_df.select(fraction, "source", "rank", "serial"), sort_keys
    )

    n_rows = max(staged_df.count(), 1)
    shard_sql = f"index * {n_shards} DIV {n_rows}"
    shard_start_sql = f"({shard_sql} * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    doc_columns = [
        F.col("doc")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return staged_df.join(interleaved_df.select("serial", "index"), "serial").select(
        *doc_columns,
        F.expr(f"INT({shard_sql}) AS shard"),
        F.expr(f"index - {shard_start_sql} AS slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory. File names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
