"""Streaming jobs that ingest CSV deliveries and feature writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import deliveries
from adfunnel.operators.feature_store import (
    WRITE_HISTORY,
    FeatureStore,
    filter_keyless_writes,
    read_stores,
    update_stores,
    sortable_write_struct,
)
from adfunnel.operators.ordering import union_all
from adfunnel.session import run_concurrently
from adfunnel.sources.keyed import KeyedTable
from adfunnel.sources.output import Output
from adfunnel.sources.schemas import DELIVERED_TABLES, SCHEMAS
from adfunnel.streaming.runner import (
    BATCH_BYTES,
    computed_once,
    read_stream,
    run_stream,
)


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest incoming CSV deliveries into the four typed tables, loading each line exactly once.

    Lines from other files go to ``unknown_lines``. Returns row and id counts by table and delivery.
    """
    output = Output(spark, out_dir)
    tables = {name: output.table(f"delivered/{name}") for name in DELIVERED_TABLES}
    is_known_file = F.col("file_name").isin([f"{name}.csv" for name in tables])

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        def load_table(name: str) -> None:
            parsed = deliveries.parse_lines(
                deliveries.filter_table_lines(lines, name), SCHEMAS[name]
            )
            tables[name].append(
                parsed.select(*SCHEMAS[name].names, "delivery_id"), batch_id
            )

        run_concurrently(spark, load_table, tables)
        output.table("unknown_lines").append(lines.filter(~is_known_file), batch_id)

    def read_ids(name: str) -> DataFrame:
        id_col = F.col(SCHEMAS[name].names[0]).alias("id")
        table_name = F.lit(name).alias("table_name")
        return tables[name].read().select(table_name, "delivery_id", id_col)

    stream = read_stream(output, data_dir, "landing_lines", batch_bytes)
    run_stream(stream, load_batch, output, "delivered", every)
    return (
        union_all(map(read_ids, tables))
        .groupBy("table_name", "delivery_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("id").isNull()).alias("n_without_id"),
            F.count_distinct("id").alias("n_ids"),
        )
    )


def _summarize_writes(writes: DataFrame) -> DataFrame:
    """Return the earliest write, latest write and total write count for each entity."""
    return writes.groupBy("entity_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_writes").alias("n_writes"),
    )


def stream_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track the earliest and latest feature document per key, allowing out-of-order writes.

    The stores are saved under ``write_history``, along with a quarantine table for keyless writes.
    """
    output = Output(spark, out_dir)
    history = Output(spark, output.path(WRITE_HISTORY))

    @computed_once
    def apply_writes(writes: DataFrame, batch_id: int) -> None:
        def merge(store: FeatureStore, table: KeyedTable) -> None:
            summary_cols = {
                "first": sortable_write_struct(),
                "last": sortable_write_struct(),
                "n_writes": F.lit(1),
            }
            table.merge(
                _summarize_writes(store.writes(writes).withColumns(summary_cols)),
                _summarize_writes,
                batch_id,
            )

        update_stores(history, merge)
        history.table("keyless_writes").append(filter_keyless_writes(writes), batch_id)

    stream = read_stream(output, data_dir, "feature_writes", batch_bytes)
    run_stream(
        stream.dropDuplicates(["write_id"]), apply_writes, output, WRITE_HISTORY, every
    )
    return read_stores(history).selectExpr(
        "store_name",
        "entity_id",
        "first.write_id AS first_write_id",
        "first.doc AS first_doc",
        "last.write_id AS last_write_id",
        "last.doc AS last_doc",
        "n_writes",
    )


JOBS = (stream_landing_ingest, stream_feature_store)
