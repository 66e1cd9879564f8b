"""Track which delivered files have been ingested into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.sources.versioned import VersionedTable

FILE_KEYS = ["delivery_id", "file_name"]


class FileLedger:
    """Ensures each delivered file is ingested exactly once across retries and restarts.

    New files are first registered under a batch id, and the caller then writes their rows to the
    table with the same id. A file counts as ingested only once that write commits, so entries
    left by an interrupted run are ignored.
    """

    def __init__(self, table: VersionedTable):
        self.table = table
        self.offers = VersionedTable(table.spark, f"{table.path}/offers")

    def offer(self, files: DataFrame) -> tuple[int, DataFrame]:
        """Register the ``files`` (one row per file) that haven't been ingested yet.

        Return the new batch id, starting at 1, and the registered files.
        """
        batch = self.offers.version() + 1
        new_files = (
            files.join(self.taken(), FILE_KEYS, "left_anti") if batch > 1 else files
        )
        self.offers.append(
            new_files.select(*files.columns, F.lit(batch).alias("batch"))
        )
        return batch, self.offers.read().filter(F.col("batch") == batch).drop("batch")

    def taken(self) -> DataFrame:
        """Return the ingested files, each with its ``batch`` id."""
        committed_ranges = self.table.manifest().batches
        predicates = [
            f"batch BETWEEN {first} AND {last}" for first, last in committed_ranges
        ]
        return self.offers.read().filter(" OR ".join(predicates) or "false")
