"""Versioned tables with atomic commits.

Every write goes to a new folder under ``data/``. A numbered manifest under ``_versions/`` then
lists the folders that make up the table. Readers see only committed folders, so an interrupted
write has no effect, and existing DataFrames keep reading a consistent snapshot after later commits.
Data is never deleted. Each table supports one writer at a time.
"""

import dataclasses
import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from adfunnel.session import create_small_df
from adfunnel.sources import files

# Once a table reaches MAX_SEGMENTS, appends compact small segments into files of about FILE_BYTES.
MAX_SEGMENTS = 16
FILE_BYTES = 128 << 20

# Parquet v2 uses delta encoding, which stores ascending ids compactly.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


@dataclasses.dataclass(frozen=True)
class Packed:
    """A large DataFrame to write as compact Parquet in a single pass, without a shuffle.

    ``listed`` names an array column that is stored as is and exploded on read.
    Keyed tables write ``n_buckets`` buckets, with one file each if the rows are already
    hash-partitioned by the first key column into that many partitions.
    """

    rows: DataFrame
    listed: str = ""
    n_buckets: int = 1

    @property
    def schema(self) -> StructType:
        """The schema that readers see, with the array column exploded."""
        return _unpack(self.rows, self.listed).schema


@dataclasses.dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 is the table before its first write."""

    version: int = 0
    schema: dict | None = None
    # Base data folders, unioned on read.
    segments: Sequence[str] = ()
    # Upsert folders, oldest first, whose rows replace earlier rows with the same key.
    patches: Sequence[str] = ()
    # Committed batch ids, as inclusive [first, last] ranges.
    batches: Sequence[Sequence[int]] = ()
    # Metadata committed atomically with the rows, such as model parameters.
    info: dict = dataclasses.field(default_factory=dict)
    # Primary key columns of a keyed table.
    keys: Sequence[str] = ()

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and any(
            first <= batch <= last for first, last in self.batches
        )

    def batches_with(self, batch: int | None) -> Sequence[Sequence[int]]:
        if batch is None:
            return self.batches
        if self.batches and self.batches[-1][1] == batch - 1:
            return [*self.batches[:-1], [self.batches[-1][0], batch]]
        return [*self.batches, [batch, batch]]


class VersionedTable:
    """A table that supports atomic overwrites and appends.

    A write is skipped if its ``batch`` id is already committed, which gives exactly-once semantics
    across retries and stream restarts. Writes return True if committed and False if skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self.keys: list[str] = []

    def version(self) -> int:
        """Return the latest version. Versions are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while files.exists(self.spark, self._manifest_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def exists(self) -> bool:
        return files.exists(self.spark, self._manifest_path(1))

    def manifest(self, version: int | None = None) -> Manifest:
        version = self.version() if version is None else version
        if version == 0:
            return Manifest()
        return Manifest(**files.read_json(self.spark, self._manifest_path(version)))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the table, defaulting to the latest."""
        manifest = self._written_manifest(version)
        return self._scan(manifest, manifest.segments)

    def read_lists(self, array_col: str) -> DataFrame:
        """Read a table that was packed on ``array_col``, without exploding the arrays."""
        manifest = self._written_manifest(None)
        return self._scan_stored(manifest, manifest.segments, array_col)

    def folders(self) -> list[str]:
        """Return the latest version's data folders, for tools that read the files directly."""
        manifest = self.manifest()
        return [self._folder(name) for name in (*manifest.segments, *manifest.patches)]

    def obsolete_folders(self) -> list[str]:
        """Return folders left by old versions and failed writes, for a retention job to expire."""
        all_folders = {
            self._folder(name)
            for name in files.list_names(self.spark, f"{self.path}/data")
        }
        return sorted(all_folders - set(self.folders()))

    def check_writable(self, overwrite: bool) -> None:
        """Raise FileExistsError if the table exists and ``overwrite`` is False."""
        if not overwrite and self.exists():
            raise FileExistsError(
                f"{self.path} exists; pass overwrite=True to replace it"
            )

    def replace(
        self,
        rows: DataFrame | Packed,
        batch: int | None = None,
        info: dict | None = None,
    ) -> bool:
        """Overwrite the table with ``rows``. ``info`` is saved in the same commit."""
        current = self.manifest()
        if current.has_batch(batch):
            return False
        self._commit(
            current, rows, batch, info, segments=[self._write(rows)], patches=[]
        )
        return True

    def append(
        self,
        rows: DataFrame | Packed,
        batch: int | None = None,
        info: dict | None = None,
    ) -> bool:
        """Append rows, which must match the table schema. ``info`` is saved in the same commit."""
        current = self.manifest()
        if current.has_batch(batch):
            return False
        self._check_columns(current, rows)
        self._commit(
            current, rows, batch, info, segments=[*current.segments, self._write(rows)]
        )
        if len(current.segments) + 1 >= MAX_SEGMENTS:
            self._fold_segments()
        return True

    def replace_partitions(
        self, rows: DataFrame, partition_values: Sequence[str], info: dict
    ) -> None:
        """Overwrite a table that has a single partition column.

        ``partition_values`` must cover every value in that column and need no path escaping.
        Each partition is written separately, so tasks don't have to sort their rows.
        """
        current, name, (partition_col,) = (
            self.manifest(),
            uuid.uuid4().hex,
            self.partition_by,
        )
        for value in partition_values:
            writer = (
                rows.filter(F.col(partition_col) == value).drop(partition_col).write
            )
            folder = self._folder(f"{name}/{partition_col}={value}")
            writer.format(self.file_format).options(**self._options()).save(folder)
        self._commit(current, rows, None, info, segments=[name], patches=[])

    def compact(self) -> None:
        """Rewrite the table as a single segment to consolidate many small writes."""
        self.replace(self.read())

    def _fold_segments(self) -> None:
        """Compact the smallest segments, stopping at one larger than all smaller ones combined.

        A row's segment roughly doubles in size with each rewrite, which limits write amplification.
        """
        current = self.manifest()
        sizes = {
            name: files.size_in_bytes(self.spark, self._folder(name))
            for name in current.segments
        }
        small_segments, n_bytes = [], 0
        for name in sorted(sizes, key=sizes.get):
            if len(small_segments) >= 2 and sizes[name] > n_bytes:
                break
            small_segments.append(name)
            n_bytes += sizes[name]
        compacted_df = self._scan(current, small_segments).coalesce(
            max(1, math.ceil(n_bytes / FILE_BYTES))
        )
        remaining_segments = [
            name for name in current.segments if name not in small_segments
        ]
        reordered_df = compacted_df.select(StructType.fromJson(current.schema).names)
        self._commit(
            current,
            reordered_df,
            None,
            None,
            segments=[*remaining_segments, self._write(compacted_df)],
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _options(self) -> dict[str, str]:
        return {"header": "true"} if self.file_format == "csv" else {}

    def _written_manifest(self, version: int | None) -> Manifest:
        manifest = self.manifest(version)
        if manifest.version == 0:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return manifest

    def _check_columns(self, current: Manifest, rows: DataFrame | Packed) -> None:
        input_schema = rows.schema.simpleString()
        table_schema = (
            StructType.fromJson(current.schema).simpleString()
            if current.schema
            else input_schema
        )
        if input_schema != table_schema:
            raise ValueError(f"{self.path} holds {table_schema}, not {input_schema}")

    def _scan(self, manifest: Manifest, names: Sequence[str]) -> DataFrame:
        dfs = []
        for array_col in sorted(set(map(_parse_packed_column, names))) or [""]:
            matching_names = [
                name for name in names if _parse_packed_column(name) == array_col
            ]
            dfs.append(
                _unpack(
                    self._scan_stored(manifest, matching_names, array_col), array_col
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def _scan_stored(
        self, manifest: Manifest, names: Sequence[str], array_col: str
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if array_col:
            schema[array_col].dataType = ArrayType(schema[array_col].dataType)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self._options())
        )
        folders = [self._folder(name) for name in names]
        if not self.partition_by:
            return reader.option("recursiveFileLookup", "true").load(folders)
        # Partition discovery handles one root path at a time, and finds nothing in an empty root.
        dfs = [df for df in map(reader.load, folders) if df.inputFiles()]
        return reduce(
            DataFrame.unionByName, dfs, create_small_df(self.spark, [], schema.toDDL())
        )

    def _write(self, rows: DataFrame | Packed) -> str:
        if isinstance(rows, Packed):
            return self._write_packed(rows, self.partition_by)
        name = uuid.uuid4().hex
        writer = rows.write.format(self.file_format).options(**self._options())
        writer.partitionBy(self.partition_by).save(self._folder(name))
        return name

    def _write_packed(self, packed: Packed, partition_by: Sequence[str]) -> str:
        """Write packed rows to a folder whose name encodes the bucket count and array column."""
        name = f"{uuid.uuid4().hex}-{packed.n_buckets}-packed-{packed.listed}".rstrip(
            "-"
        )
        writer = packed.rows.write.options(**COMPACT_PARQUET)
        writer.partitionBy(partition_by).parquet(self._folder(name))
        return name

    def _commit(
        self,
        current: Manifest,
        rows: DataFrame | Packed,
        batch: int | None,
        info: dict | None,
        **folders,
    ) -> None:
        next_manifest = dataclasses.replace(
            current,
            version=current.version + 1,
            schema=rows.schema.jsonValue(),
            batches=current.batches_with(batch),
            info=current.info if info is None else info,
            keys=self.keys,
            **folders,
        )
        path = self._manifest_path(next_manifest.version)
        files.create_json(self.spark, path, dataclasses.asdict(next_manifest))


def _parse_packed_column(folder_name: str) -> str:
    return folder_name.partition("/")[0].partition("-packed-")[2]


def _unpack(rows: DataFrame, array_col: str) -> DataFrame:
    return rows.withColumn(array_col, F.explode(array_col)) if array_col else rows
