"""Table-backed key-value and set stores with upsert, insert-if-absent and merge.

Files are sorted by key, and large folders are split into ``bucket=N`` partitions by a hash of the
first key column. Key lookups read only the matching buckets, and use Parquet statistics to skip
pages within them.
"""

import dataclasses
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.functions.literals import literal
from adfunnel.sizes import collect_within_limit, estimated_bytes, is_broadcastable
from adfunnel.sources import files
from adfunnel.sources.scratch import cached
from adfunnel.sources.versioned import Manifest, Packed, VersionedTable

BUCKET_BYTES = 64 << 20
# Per-bucket and total limits on the values of the first key column pushed down as an IN filter.
# Larger filters would skip little data, so those lookups rely on the join alone.
MAX_FILTER_KEYS_PER_BUCKET = 1000
MAX_NAMED_KEYS = 20_000

# Each patch slows down reads, so patches are compacted into one at MAX_PATCHES. The whole table is
# rewritten only if they have also reached MAX_PATCH_RATIO of the base size.
MAX_PATCHES = 12
MAX_PATCH_RATIO = 0.25


class KeyedTable(VersionedTable):
    """A versioned table with one row per key. Key comparisons are null-safe.

    Updates write only the affected rows. Input rows must have unique keys.
    A set store is a keyed table in which every column is part of the key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest row for each key, merging base rows and upsert patches on read."""
        manifest = self._written_manifest(version)
        base = self._scan(manifest, manifest.segments)
        if not manifest.patches:
            return base
        patches = self._patch_rows(manifest)
        if _is_below_patch_threshold(patches, base) and is_broadcastable(
            patches.select(self.keys)
        ):
            # Few keys have changed, so a broadcast anti join avoids shuffling the base rows.
            return self._join_keys(base, patches, "left_anti").unionByName(
                self._newest(patches)
            )
        return self._newest(_union_base_and_patches(base, patches))

    def read_keys(
        self, lookup_keys: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_keys`` on the key columns it contains.

        The first key column is required. Passing only that column reads whole sets from a set store.
        """
        manifest = self._written_manifest(version)
        scan = self._scanner_for(manifest, lookup_keys)
        base = scan(manifest.segments)
        if not manifest.patches:
            return self._join_keys(base, lookup_keys, "left_semi")
        all_rows = _union_base_and_patches(
            base, _union_numbered_patches(scan([name]) for name in manifest.patches)
        )
        return self._newest(self._join_keys(all_rows, lookup_keys, "left_semi"))

    def read_above(self, column: str, threshold: int) -> DataFrame:
        """Return the rows where ``column`` exceeds ``threshold``.

        The column must be non-decreasing for each key. The filter is pushed down to the scan, so
        excluded rows aren't shuffled during deduplication.
        """
        manifest = self._written_manifest(None)
        base = self._scan(manifest, manifest.segments)
        is_above = F.col(column) > threshold
        if not manifest.patches:
            return base.filter(is_above)
        return self._newest(
            _union_base_and_patches(base, self._patch_rows(manifest)).filter(is_above)
        )

    def upsert(self, rows: DataFrame, batch: int | None = None) -> bool:
        """Insert or replace rows by key, leaving other keys unchanged."""
        current = self.manifest()
        if current.version == 0:
            return self.replace(rows, batch)
        if current.has_batch(batch):
            return False
        self._check_columns(current, rows)
        patches = [*current.patches, self._write(rows)]
        self._commit(current, rows, batch, None, patches=patches)
        if len(patches) >= MAX_PATCHES:
            self._fold_patches()
        return True

    def insert_absent(self, rows: DataFrame, batch: int | None = None) -> bool:
        """Insert the rows whose keys don't exist yet. On a set store this is a union."""
        manifest = self.manifest()
        if manifest.version and not manifest.has_batch(batch):
            # Collecting keys for pushdown recomputes the input, so only do it for bucketed tables.
            names = [*manifest.segments, *manifest.patches]
            scan = partial(self._scan, manifest)
            if max(map(_n_buckets, names)) > 1:
                scan = self._scanner_for(manifest, rows)
            rows = self._join_keys(rows, scan(names), "left_anti")
        return self.append(rows, batch)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> bool:
        """Union the input with stored rows for the same keys, apply ``combine`` and upsert."""
        if not self.exists():
            return self.replace(rows, batch)
        if self.manifest().has_batch(batch):
            return False
        with cached(rows):
            return self.upsert(combine(self.read_keys(rows).unionByName(rows)), batch)

    def _fold_patches(self) -> None:
        current = self.manifest()
        base = self._scan(current, current.segments)
        patches = self._patch_rows(current)
        if _is_below_patch_threshold(patches, base):
            self._commit(
                current, base, None, None, patches=[self._write(self._newest(patches))]
            )
        else:
            self.compact()

    def _write(self, rows: DataFrame | Packed) -> str:
        """Write the rows to measure their size, then rewrite them into buckets if needed.

        Packed rows are bucketed in a single write. The bucket count is encoded in the folder name.
        """
        if isinstance(rows, Packed):
            bucket = F.pmod(F.hash(self.keys[0]), F.lit(rows.n_buckets))
            partition_cols = {"bucket": bucket} if rows.n_buckets > 1 else {}
            sort_cols = [
                *partition_cols,
                *(key for key in self.keys if key != rows.listed),
            ]
            sorted_df = rows.rows.withColumns(partition_cols).sortWithinPartitions(
                sort_cols
            )
            return self._write_packed(
                dataclasses.replace(rows, rows=sorted_df), list(partition_cols)
            )
        name = super()._write(rows.sortWithinPartitions(self.keys))
        n_buckets = math.ceil(
            files.size_in_bytes(self.spark, self._folder(name)) / BUCKET_BYTES
        )
        if n_buckets <= 1:
            return name
        staged_df = self.spark.read.schema(rows.schema).parquet(self._folder(name))
        bucketed_df = staged_df.withColumn(
            "bucket", F.pmod(F.xxhash64(self.keys[0]), F.lit(n_buckets))
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        name = f"{uuid.uuid4().hex}-{n_buckets}"
        sorted_df.write.partitionBy("bucket").parquet(self._folder(name))
        return name

    def _scanner_for(
        self, manifest: Manifest, lookup_keys: DataFrame
    ) -> Callable[[Sequence[str]], DataFrame]:
        """Return a scan function, with bucket pruning and predicate pushdown for small key sets."""
        key = self.keys[0]
        key_type = StructType.fromJson(manifest.schema)[key].dataType
        distinct_keys = lookup_keys.select(F.col(key).cast(key_type)).distinct()
        n_buckets = max(map(_n_buckets, [*manifest.segments, *manifest.patches]))
        limit = min(MAX_NAMED_KEYS, MAX_FILTER_KEYS_PER_BUCKET * n_buckets)
        collected_keys = collect_within_limit(
            distinct_keys.select(key, F.xxhash64(key), F.hash(key)), limit
        )
        if collected_keys is None:
            return partial(self._scan, manifest)

        in_list = (
            ", ".join(map(literal, collected_keys[0].drop_null().to_pylist())) or "NULL"
        )
        key_filter = f"`{key}` IN ({in_list})" + (
            f" OR `{key}` IS NULL" if collected_keys[0].null_count else ""
        )

        def prune_buckets(name: str) -> list[str]:
            if _n_buckets(name) == 1:
                return [name]
            hashes = collected_keys[2 if "-packed" in name else 1].to_pylist()
            buckets = {
                f"{name}/bucket={key_hash % _n_buckets(name)}" for key_hash in hashes
            }
            return [
                bucket
                for bucket in buckets
                if files.exists(self.spark, self._folder(bucket))
            ]

        def scan(names: Sequence[str]) -> DataFrame:
            buckets = [bucket for name in names for bucket in prune_buckets(name)]
            return self._scan(manifest, buckets).filter(key_filter)

        return scan

    def _patch_rows(self, manifest: Manifest) -> DataFrame:
        return _union_numbered_patches(
            self._scan(manifest, [name]) for name in manifest.patches
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = [name for name in rows.columns if name != "_patch"]
        latest_values = [
            F.max_by(name, "_patch").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return (
            rows.groupBy(self.keys).agg(F.max("_patch"), *latest_values).select(columns)
        )

    def _join_keys(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        join_keys = [key for key in self.keys if key in other.columns]
        other_keys = other.select(
            [F.col(key).alias(f"_other_{key}") for key in join_keys]
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in join_keys
        ]
        return rows.join(other_keys, join_condition, how)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table at ``path``, as a ``KeyedTable`` if its manifest has key columns."""
    table = VersionedTable(spark, path)
    keys = table.manifest().keys
    return KeyedTable(spark, path, keys) if keys else table


def _n_buckets(folder_name: str) -> int:
    return int(folder_name.split("-")[1]) if "-" in folder_name else 1


def _union_numbered_patches(patches: Iterable[DataFrame]) -> DataFrame:
    numbered = [
        patch.withColumn("_patch", F.lit(index)) for index, patch in enumerate(patches)
    ]
    return reduce(DataFrame.unionByName, numbered)


def _is_below_patch_threshold(patches: DataFrame, base: DataFrame) -> bool:
    return estimated_bytes(patches) < MAX_PATCH_RATIO * estimated_bytes(base)


def _union_base_and_patches(base: DataFrame, patches: DataFrame) -> DataFrame:
    """Union the base and patch rows, treating the base as the oldest patch."""
    return base.withColumn("_patch", F.lit(-1)).unionByName(patches)
