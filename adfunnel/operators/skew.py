"""Join and repartitioning helpers that keep partitions balanced under key skew."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from adfunnel.functions.numbers import all_not_null
from adfunnel.session import shuffle_partitions
from adfunnel.sizes import estimated_bytes, is_broadcastable, num_tasks_for_rows

SALT = "_salt"

# Fraction of rows sampled to detect hot keys. Affects partitioning only, never results.
SKEW_SAMPLE_FRACTION = 0.02
# Salt buckets are sized so that this many add up to an average shuffle partition.
GROUPS_PER_PARTITION = 4

LOOKUP_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class Salting:
    """Splits each hot key into salt buckets in proportion to its row count.

    With a target bucket size of 1/N of the rows, at most N keys need salting, into at most 2N
    buckets. N is a small multiple of the required task count or the shuffle partition count,
    whichever is larger. This bounds the bucket size and limits the hot key list to a few per task.
    """

    # Number of salt buckets for a row's key.
    n_groups: Column
    # Estimated row counts: in total, and for the most frequent key.
    n_rows: float = 0
    n_hottest: float = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect hot keys from a sample of the rows. Triggers a Spark job."""
        spark = df.sparkSession
        min_buckets = GROUPS_PER_PARTITION * shuffle_partitions(spark)
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        sampled_keys = (
            df.select(*keys)
            .sample(SKEW_SAMPLE_FRACTION, seed=0)
            .selectExpr(f"{key_hash} AS key")
        )
        key_frequencies = sampled_keys.rollup("key").count().orderBy(F.desc("count"))
        counts = dict(key_frequencies.take(min_buckets + 1))
        n_sampled = counts.pop(None, 0)
        target_buckets = max(
            min_buckets,
            GROUPS_PER_PARTITION
            * num_tasks_for_rows(spark, n_sampled / SKEW_SAMPLE_FRACTION),
        )
        bucket_size = n_sampled / target_buckets
        if len(counts) == min_buckets and min(counts.values()) > bucket_size:
            counts = dict(key_frequencies.dropna().take(target_buckets))
        # Round bucket counts up to powers of two so there are only a few IN lists, each a fast lookup.
        tiers = defaultdict(list)
        for key, count in counts.items():
            if count > bucket_size:
                tiers[2 ** math.ceil(math.log2(count / bucket_size))].append(f"{key}L")
        cases = [
            f"WHEN {key_hash} IN ({', '.join(hot_keys)}) THEN {n}"
            for n, hot_keys in tiers.items()
        ]
        n_groups = F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)
        n_hottest = max(counts.values(), default=0)
        return cls(
            n_groups, n_sampled / SKEW_SAMPLE_FRACTION, n_hottest / SKEW_SAMPLE_FRACTION
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The hash includes the input partition id so that duplicate rows are distributed too. Unlike
        a random salt, or one derived from floating-point sums, it is stable across task retries.
        """
        integral_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        return df.withColumn(
            SALT,
            F.pmod(F.hash(F.spark_partition_id(), *integral_columns), self.n_groups),
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), self.n_groups - 1)))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into hot-key rows and all other rows."""
        return df.filter(self.n_groups > 1), df.filter(self.n_groups == 1)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    count_table: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one or a few rows per key.

    Broadcasts the lookup table if it is small enough, and otherwise falls back to ``salted_join``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    _validate_join(fact_df, lookup_df, keys, how)
    if is_broadcastable(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), keys, how)
    return salted_join(fact_df, lookup_df, keys, how, origin, count_table)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    count_table: bool = False,
) -> DataFrame:
    """Perform a shuffle join, salting the fact table's hot keys. Null keys never match.

    Detecting hot keys scans ``fact_df``. If it is expensive to compute, pass its upstream
    DataFrame as ``origin`` to sample the join keys available there instead.

    ``count_table`` also counts the lookup table, to bound the lookup rows per task. An all-numeric
    lookup table can then use a shuffle hash join, which avoids sorting the fact table.
    """
    _validate_join(fact_df, lookup_df, keys, how)
    origin = fact_df if origin is None else origin
    if how in ("inner", "left_semi"):
        fact_df = fact_df.filter(all_not_null(*keys))
    salting = Salting.of(origin, [key for key in keys if key in origin.columns])
    sides, spark = (
        salting.scatter(fact_df),
        salting.replicate(lookup_df),
    ), fact_df.sparkSession
    n_rows = salting.n_rows + (lookup_df.count() if count_table else 0)
    if (n_tasks := num_tasks_for_rows(spark, n_rows)) > 1:
        # Adaptive query execution (AQE) never adds partitions, and coalesces them by compressed size.
        n_tasks = max(n_tasks, shuffle_partitions(spark))
        sides = [side.repartition(n_tasks, *keys, SALT) for side in sides]
        if count_table and all(
            isinstance(field.dataType, NumericType) for field in lookup_df.schema
        ):
            sides[1] = sides[1].hint("shuffle_hash")
    return sides[0].join(sides[1], [*keys, SALT], how).drop(SALT)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so null keys match each other.

    A null-safe join never shares its partitioning with an upstream or downstream aggregation,
    so AQE is free to split skewed partitions.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _validate_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> None:
    if how not in LOOKUP_JOINS:
        raise ValueError(f"a lookup can't be a {how} join; use one of {LOOKUP_JOINS}")
    if any(
        fact_df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys
    ):
        raise TypeError(f"{keys} must have the same types on both sides of a lookup")


def prune_lookup_table(
    batch_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Filter a lookup table to a micro-batch's keys, or return it as is if pruning wouldn't help.

    Broadcasting a small batch's keys avoids shuffling a large lookup table for every batch.
    """
    batch_keys = batch_df.select(key)
    if is_broadcastable(lookup_df) or not is_broadcastable(batch_keys):
        return lookup_df
    return lookup_df.join(F.broadcast(batch_keys.distinct()), key, "left_semi")


def repartition_by_size(df: DataFrame, key: str, bytes_per_task: int) -> DataFrame:
    """Repartition a DataFrame for compute-intensive work. ``key`` must be unique.

    The partition count is explicit because AQE would coalesce partitions based on size alone.
    """
    spark = df.sparkSession
    n_partitions = min(shuffle_partitions(spark), estimated_bytes(df) // bytes_per_task)
    return df.repartition(max(spark.sparkContext.defaultParallelism, n_partitions), key)
