"""Ranking and numbering rows within groups of any size."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators.skew import Salting, null_safe_join
from adfunnel.session import shuffle_partitions
from adfunnel.sizes import is_broadcastable, num_tasks_for_rows
from adfunnel.sources.scratch import materialize

BANDS_PER_PARTITION = 4
# ``monotonically_increasing_id`` stores the row number in these low bits, the partition id above.
ROW_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank as ``place``.

    Spark pushes a ``row_number`` limit down to each input partition before the shuffle (for
    ``n`` up to 1000), so a skewed group never ends up entirely in one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_n_distinct_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Like ``top_n_per_group``, but deduplicated. Only duplicate rows may tie in ``order_by``.

    Sorting makes duplicates adjacent, so they are dropped without a hash table of all rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_first = F.row_number().over(window) == F.rank().over(window)
    ranked = df.withColumns(
        {"place": F.dense_rank().over(window), "_is_first": is_first}
    )
    return ranked.filter((F.col("place") <= n) & F.col("_is_first")).drop("_is_first")


@dataclass(frozen=True)
class RankingTasks:
    """A plan for partitioning groups so that task size stays constant as the table grows."""

    key: str
    count: int
    # Set if some group is too large for one task.
    salting: Salting | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "RankingTasks":
        """Build a plan for ``df`` or data derived from it. Triggers a job if ``df`` is large."""
        if is_broadcastable(df):
            return cls(key, 1)
        spark = df.sparkSession
        salting = Salting.of(df, [key])
        groups_fit = num_tasks_for_rows(spark, salting.n_hottest) == 1
        return cls(
            key,
            num_tasks_for_rows(spark, salting.n_rows),
            None if groups_fit else salting,
        )

    def deal(
        self, df: DataFrame, order_by: Sequence[Column | str], n: int
    ) -> DataFrame:
        """Repartition by key, first truncating skewed groups with ``top_n_distinct_per_group``."""
        if self.salting:
            hot, non_hot = self.salting.split(df)
            df = non_hot.union(
                top_n_distinct_per_group(hot, [self.key], order_by, n).drop("place")
            )
        return df.repartition(self.count, self.key) if self.count > 1 else df


def collect_ranked(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect ``top_n_per_group`` output into one rank-ordered array of ``fields`` per group."""
    sorted_structs = F.sort_array(F.collect_list(F.struct("place", *fields)))
    entries = F.arrays_zip(*[F.col(output_col)[field].alias(field) for field in fields])
    return (
        df.groupBy(*keys)
        .agg(sorted_structs.alias(output_col))
        .withColumn(output_col, entries)
    )


def collect_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Collect the ``fields`` of each group's top ``n`` rows into the array ``output_col``."""
    return collect_ranked(
        top_n_per_group(df, keys, order_by, n), keys, fields, output_col
    )


def explode_ranked(df: DataFrame, array_col: str, rank_col: str) -> DataFrame:
    """Explode an array of structs into rows of its fields, with a 1-based ``rank_col``."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, F.posexplode(array_col).alias("_position", "_element")
    )
    return exploded.select(
        *other_cols, (F.col("_position") + 1).alias(rank_col), "_element.*"
    )


def with_quantile_bands(df: DataFrame, column: str) -> DataFrame:
    """Add ``band``, the ascending index of a numeric column's approximate quantile bucket."""
    n_bands = BANDS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    probabilities = [band / n_bands for band in range(1, n_bands)]
    quantiles = df.approxQuantile(column, probabilities, 0.25 / n_bands)
    splits = sorted({-float("inf"), 0.0, *quantiles, float("inf")})
    bucketizer = Bucketizer(
        splits=splits, inputCol=column, outputCol="band", handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn("band", F.col("band").cast("int"))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 0, ordered by ``bucket`` and then by ``order_by``.

    Rows are numbered within their bucket and offset by the row count of the preceding buckets.
    A task therefore sorts one bucket, never a whole group. Keys and buckets must not be null.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("count").over(preceding), F.lit(0))
    offsets = (
        df.groupBy(*keys, bucket).count().select(*keys, bucket, offset.alias("_start"))
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(*keys, bucket).orderBy(*order_by)
    )
    numbered = df.withColumn("_inside", row_in_bucket).join(offsets, [*keys, bucket])
    return numbered.select(
        *df.columns, (F.col("_start") + F.col("_inside") - 1).alias(output_col)
    )


def with_global_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``index``, the row's 0-based position in the global sort order.

    Range partitions are sorted in parallel and materialized, so executor loss can't change their
    bounds. Only one count per partition is collected. ``order_by`` should avoid large ties.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn("index", F.monotonically_increasing_id()), "ranges"
    )
    partition_id = F.shiftright("index", ROW_BITS)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        partition_id.cast("int")
    ]
    return indexed.withColumn("index", offset + F.col("index") % (1 << ROW_BITS))


def with_group_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``rank``, the row's 0-based position within its group, and ``group_size``.

    A large group spans multiple range partitions, so no task holds all of it.
    """
    indexed = with_global_index(df, [*keys, *order_by])
    groups = indexed.groupBy(*keys).agg(
        F.min("index").alias("first_index"), F.count("*").alias("group_size")
    )
    rank = F.col("index") - F.col("first_index")
    return (
        null_safe_join(indexed, groups, keys)
        .withColumn("rank", rank)
        .drop("index", "first_index")
    )
