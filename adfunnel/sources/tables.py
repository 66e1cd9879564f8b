"""Read input tables from a data folder using their declared schemas.

``data_dir`` may be a comma-separated list of folders, searched in order. With "run,data", tables
that earlier jobs wrote to "run" take precedence over those in "data".
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel.sources import files
from adfunnel.sources.keyed import open_table
from adfunnel.sources.schemas import SCHEMAS
from adfunnel.sources.versioned import VersionedTable

# Format name for tables written by a job.
VERSIONED = "versioned"

# Header names are ignored and columns are matched by position. Malformed fields become null.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "escape": '"',
}

# (stored type, declared type) pairs that the Parquet reader can widen.
TYPE_WIDENINGS = {("int", "bigint"), ("smallint", "int"), ("tinyint", "int")}


@dataclass(frozen=True)
class TableFiles:
    """A table's path, file format and declared schema."""

    path: str
    file_format: str
    schema: StructType

    @property
    def options(self) -> dict[str, str]:
        return CSV_OPTIONS if self.file_format == "csv" else {}

    def read(self, spark: SparkSession) -> DataFrame:
        if self.file_format == VERSIONED:
            return self.read_as_stored(spark).select(self.schema.names)
        return spark.read.load(self.path, self.file_format, self.schema, **self.options)

    def read_as_stored(self, spark: SparkSession) -> DataFrame:
        """Read the table with its stored schema instead of the declared one."""
        if self.file_format == VERSIONED:
            return open_table(spark, self.path).read()
        return spark.read.load(self.path, self.file_format, **self.options)


def find_table(spark: SparkSession, data_dir: str, name: str) -> TableFiles:
    """Locate a versioned table ``<name>``, or the file or folder ``<name>.parquet`` or ``.csv``."""
    for folder in str(data_dir).split(","):
        path = f"{folder}/{name}"
        if VersionedTable(spark, path).exists():
            return TableFiles(path, VERSIONED, SCHEMAS[name])
        for file_format in ("parquet", "csv"):
            if files.exists(spark, f"{path}.{file_format}"):
                return TableFiles(f"{path}.{file_format}", file_format, SCHEMAS[name])
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return find_table(spark, data_dir, name).read(spark)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def validate_table_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Fail fast with an error listing every input that doesn't match its declared schema.

    Reading with a declared schema would otherwise silently fill missing columns with nulls.
    """
    errors = [
        f"{name}: {error}"
        for name in names
        for error in _find_schema_errors(spark, find_table(spark, data_dir, name))
    ]
    if errors:
        raise ValueError("inputs don't fit their schemas; " + "; ".join(errors))


def _find_schema_errors(spark: SparkSession, table: TableFiles) -> list[str]:
    stored_types = dict(table.read_as_stored(spark).dtypes)
    if table.file_format == "csv":
        field_count_matches = len(stored_types) == len(table.schema)
        return (
            []
            if field_count_matches
            else [f"{len(stored_types)} fields instead of {len(table.schema)}"]
        )
    errors = []
    for field in table.schema:
        actual = stored_types.get(field.name, "missing")
        expected = field.dataType.simpleString()
        if actual != expected and (actual, expected) not in TYPE_WIDENINGS:
            errors.append(f"{field.name} is {actual} instead of {expected}")
    return errors
