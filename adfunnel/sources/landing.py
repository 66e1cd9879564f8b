"""Read CSV files from the landing zone as numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.operators.skew import lookup_join
from adfunnel.sources import files
from adfunnel.sources.ledger import FILE_KEYS
from adfunnel.sources.scratch import materialize
from adfunnel.sources.tables import find_table, read_table


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``landing_lines`` table, falling back to the lines of its CSV files."""
    try:
        return read_table(spark, folder, "landing_lines")
    except FileNotFoundError:
        return read_delivered_files(spark, folder)


def landing_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the table or folder that ``read_landing`` reads."""
    try:
        return find_table(spark, folder, "landing_lines").path
    except FileNotFoundError:
        return folder


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all ``*.csv`` files under a folder into the ``landing_lines`` schema.

    A file's delivery name is its parent path relative to ``folder``, or the name of ``folder`` for
    top-level files. The digits in that name form the delivery id: 7 for ``delivery_id=7/``, and
    20170512 for ``2017-05-12/`` or ``2017/05/12/``. A name without a valid number gets a negative
    hash, so it sorts before numbered deliveries. Raises ValueError if two files have the same
    delivery id and file name.

    A first pass counts the lines in each input split to compute line number offsets, which avoids
    shuffling the lines.
    """
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.csv")
    delivery_id = _delivery_id(files.path_depth(spark, folder))
    file_metadata = reader.format("binaryFile").load(folder).select("_metadata.*")
    paths = file_metadata.groupBy(delivery_id, "file_name").agg(
        F.min("file_path").alias("one"), F.max("file_path").alias("other")
    )
    if duplicate := paths.filter("one != other").first():
        raise ValueError(
            f"{duplicate.one} and {duplicate.other} are both in delivery {duplicate.delivery_id}"
        )

    split_keys = ["file_path", "file_block_start"]
    read_order = F.monotonically_increasing_id().alias("read_order")
    lines = reader.text(folder).select(
        "_metadata.*", read_order, F.col("value").alias("line_text")
    )
    split_stats = lines.groupBy(*split_keys, "file_name").agg(
        F.min("read_order").alias("first"), F.count("*").alias("n_lines")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offset = (cumulative_lines - F.col("n_lines") - F.col("first") + 1).alias("shift")
    split_offsets = materialize(
        split_stats.select(*split_keys, delivery_id, offset), "splits"
    )
    line_no = (F.col("read_order") + F.col("shift")).alias("line_no")
    return lookup_join(lines, split_offsets, split_keys).select(
        *FILE_KEYS, line_no, "line_text"
    )


def _delivery_id(root_depth: int) -> Column:
    parent_path = F.regexp_replace("file_path", "^[^/]*(//[^/]*)?/|/[^/]*$", "")
    folders = F.split(parent_path, "/")
    delivery_folders = F.slice(
        folders, F.least(F.lit(root_depth + 1), F.size(folders)), F.size(folders)
    )
    delivery_name = F.url_decode(F.array_join(delivery_folders, "/"))
    parsed_id = F.regexp_replace(delivery_name, "[^0-9]", "").try_cast("bigint")
    return F.coalesce(parsed_id, F.xxhash64(delivery_name).bitwiseOR(-(2**63))).alias(
        "delivery_id"
    )
