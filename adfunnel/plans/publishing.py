"""Publish the logs and count tables as plain Parquet and CSV directories for external tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import DAY, ITEM_KINDS, ItemKind
from adfunnel.functions.numbers import period_index
from adfunnel.operators import deliveries
from adfunnel.operators.ordering import union_all
from adfunnel.operators.ratings import count_actions
from adfunnel.session import run_concurrently
from adfunnel.sources import files
from adfunnel.sources.landing import read_landing
from adfunnel.sources.output import Output
from adfunnel.sources.schemas import SCHEMAS, count_schema
from adfunnel.sources.tables import read_table

# Log name -> predicate for the rows counted in its ``n_hits`` control total.
CONVERSION_PREDICATES = {"behavior_log": "btag = 'buy'", "raw_sample": "clk = 1"}
# Pending deliveries are appended in this many batches, so a failure loses only part of the work.
APPEND_STEPS = 2


def publish_plain_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Append new deliveries to the stored logs, and publish logs and counts at fixed paths.

    ``published/behavior_log`` and ``published/raw_sample`` are Parquet, partitioned by ``day_no``
    with few files per partition. ``published/cate_count`` and ``published/brand_count`` are CSV
    with headers. All four are staged and then moved into place together; any previous version is
    archived under ``retired/``. Returns control totals per table and day, read back from the
    published files.
    """
    output = Output(spark, out_dir)
    published = output.path("published")
    staging = output.path(f"drafts/{uuid.uuid4().hex}")
    if not overwrite and files.exists(spark, published):
        raise FileExistsError(f"{published} exists; pass overwrite=True to replace it")
    lines = read_landing(spark, landing_dir or data_dir)

    def write_log(name: str) -> None:
        log = _append_to_log(output, name, read_table(spark, data_dir, name), lines)
        by_day = log.withColumn("day_no", period_index(F.col("time_stamp"), DAY))
        by_day.hint("rebalance", "day_no").write.partitionBy("day_no").parquet(
            f"{staging}/{name}"
        )

    def write_counts(kind: ItemKind) -> None:
        log = output.table("logs/behavior_log").read()
        counts = count_actions(log, ["user_id", kind.id_column])
        counts.write.csv(f"{staging}/{kind.name}_count", header=True)

    run_concurrently(spark, write_log, CONVERSION_PREDICATES)
    run_concurrently(spark, write_counts, ITEM_KINDS)
    if files.exists(spark, published):
        files.move(spark, published, output.path(f"retired/{uuid.uuid4().hex}"))
    files.move(spark, staging, published)
    return _control_totals(spark, published)


def _append_to_log(
    output: Output, name: str, history: DataFrame, lines: DataFrame
) -> DataFrame:
    """Idempotently append the history and delivered files to the stored log, and return it."""
    log = output.table(f"logs/{name}")
    schema = SCHEMAS[name]
    log.append(history, batch=0)
    table_lines = deliveries.filter_table_lines(lines, name)
    for step in range(APPEND_STEPS):
        batch_lines = table_lines.filter(F.pmod("delivery_id", APPEND_STEPS) == step)
        batch, new_lines = deliveries.get_unprocessed_lines(batch_lines, log)
        log.append(
            deliveries.parse_lines(new_lines, schema).select(schema.names), batch
        )
    return log.read()


def _control_totals(spark: SparkSession, folder: str) -> DataFrame:
    dfs = []
    for name, predicate in CONVERSION_PREDICATES.items():
        schema = f"{SCHEMAS[name].toDDL()}, day_no long"
        df = spark.read.schema(schema).parquet(f"{folder}/{name}")
        dfs.append(
            df.selectExpr(f"'{name}'", "day_no", "user_id", f"bigint({predicate})")
        )
    for kind in ITEM_KINDS:
        df = spark.read.csv(
            f"{folder}/{kind.name}_count", count_schema(kind), header=True
        )
        dfs.append(
            df.selectExpr(f"'{kind.name}_count'", "bigint(NULL)", "user_id", "buy")
        )
    combined = union_all(
        df.toDF("table_name", "day_no", "user_id", "hits") for df in dfs
    )
    return combined.groupBy("table_name", "day_no").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.zeroifnull(F.sum("hits")).alias("n_hits"),
    )


JOBS = (publish_plain_tables,)
