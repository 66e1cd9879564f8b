"""Output directory for a job's tables and reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adfunnel.sources import files
from adfunnel.sources.keyed import KeyedTable
from adfunnel.sources.scratch import scratch_folder
from adfunnel.sources.versioned import VersionedTable

logger = logging.getLogger("adfunnel")


class Output:
    """Resolves a job's tables under ``out_dir``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(out_dir).rstrip("/") if out_dir else scratch_folder(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, file_format: str = "parquet", partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), file_format, partition_by)

    def keyed(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def report(self, report_name: str, **metrics) -> None:
        """Log run metrics and save them as the report's next numbered JSON file."""
        logger.info("%s: %s", report_name, metrics)
        folder = self.path(f"reports/{report_name}")
        last_number = int(
            max(files.list_names(self.spark, folder), default="0").removesuffix(".json")
        )
        files.create_json(self.spark, f"{folder}/{last_number + 1:08d}.json", metrics)

    def last_report(self, report_name: str) -> dict:
        """Return the report's latest metrics, or an empty dict if there are none."""
        folder = self.path(f"reports/{report_name}")
        names = files.list_names(self.spark, folder)
        return files.read_json(self.spark, f"{folder}/{max(names)}") if names else {}
