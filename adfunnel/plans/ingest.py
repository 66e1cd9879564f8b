"""Jobs that ingest, validate and export delivered CSV files.

``data_dir`` holds either a ``landing_lines`` table or the delivered files themselves.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import deliveries
from adfunnel.operators.families import explode_family_cells, to_column_family
from adfunnel.operators.ordering import union_all
from adfunnel.session import run_concurrently
from adfunnel.sources.landing import read_landing
from adfunnel.sources.ledger import FILE_KEYS, FileLedger
from adfunnel.sources.output import Output
from adfunnel.sources.schemas import SCHEMAS
from adfunnel.sources.tables import read_table

# Source table -> (row key, column family).
COLUMN_FAMILIES = {
    "raw_sample": ("user_id", "click_info"),
    "behavior_log": ("user_id", "behavior_info"),
    "ad_feature": ("adgroup_id", "base_info"),
    "user_profile": ("user_id", "base_info"),
}


def ingest_lines(lines: DataFrame, table: str, output: Output) -> DataFrame:
    """Append unprocessed files to ``typed/<table>``, flagging malformed rows as ``damaged``.

    Returns the full table, and reports its total and malformed row counts.
    """
    schema = SCHEMAS[table]
    target = output.table(f"typed/{table}")
    batch, new_lines = deliveries.get_unprocessed_lines(lines, target)
    target.append(
        deliveries.parse_lines(new_lines, schema).select(*schema.names, "damaged"),
        batch,
    )
    df = target.read()
    n_lines, n_malformed = df.agg(F.count("*"), F.count_if("damaged")).first()
    output.report(table, n_lines=n_lines, n_damaged=n_malformed)
    return df


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str
) -> DataFrame:
    lines = deliveries.filter_table_lines(read_landing(spark, data_dir), table)
    return ingest_lines(lines, table, Output(spark, out_dir))


def ingest_behavior_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered behaviour logs into a typed table, keeping and flagging malformed lines."""
    return _ingest(spark, data_dir, out_dir, "behavior_log")


def ingest_sample_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered impression logs into a typed table, keeping and flagging malformed lines."""
    return _ingest(spark, data_dir, out_dir, "raw_sample")


def ingest_ad_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered ad files into a typed table, keeping and flagging malformed lines."""
    return _ingest(spark, data_dir, out_dir, "ad_feature")


def ingest_profile_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered user profiles into a typed table, keeping and flagging malformed lines."""
    return _ingest(spark, data_dir, out_dir, "user_profile")


def replace_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ad files, mapping the literal NULL to -1 to tell missing from unparseable values."""
    lines = deliveries.filter_table_lines(read_landing(spark, data_dir), "ad_feature")
    return deliveries.parse_with_placeholders(lines, SCHEMAS["ad_feature"])


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's blank, short, long and duplicate lines before loading it."""
    return deliveries.audit_files(read_landing(spark, data_dir))


def upsert_ad_catalogue(lines: DataFrame, ads: DataFrame, output: Output) -> DataFrame:
    """Upsert the ad lines into the ``ad_feature`` table, which is initialized from ``ads``.

    Each ad stores its delivery id and line number, so late-arriving older files can't overwrite it.
    """
    schema = SCHEMAS["ad_feature"]
    lines = deliveries.filter_table_lines(lines, "ad_feature")
    parsed = deliveries.parse_lines(lines, schema)
    quarantine = output.keyed("ad_quarantine", *FILE_KEYS, "line_no")
    quarantine.insert_absent(parsed.filter("adgroup_id IS NULL").select(lines.columns))

    catalogue = output.table("ad_feature")
    null_lineage = dict.fromkeys(["delivery_id", "line_no"], F.lit(None).cast("long"))
    existing = catalogue.read() if catalogue.exists() else ads.withColumns(null_lineage)
    line = F.struct(
        "delivery_id", "line_no", F.struct(*schema.names[1:]).alias("values")
    )
    latest_lines = parsed.groupBy("adgroup_id").agg(F.max(line).alias("new"))
    merged = (
        existing.select("adgroup_id", line.alias("old"))
        .join(latest_lines.filter("adgroup_id IS NOT NULL"), "adgroup_id", "full")
        .withColumn("line", F.greatest("old", "new"))
    )
    update_status = F.when(
        F.col("line.values") != F.col("old.values"), "updated"
    ).otherwise("unchanged")
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .otherwise(update_status)
        .alias("outcome")
    )
    catalogue.replace(
        merged.select(
            "adgroup_id", "line.values.*", "line.delivery_id", "line.line_no", outcome
        )
    )
    return catalogue.read().drop("line_no")


def ad_catalog_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered ad files into the catalogue, and quarantine lines without a valid id.

    The ad_feature table in ``out_dir`` is initialized from the input table. An ad's latest line, by
    delivery id and line number across all runs, replaces its whole row. ``outcome`` records whether
    this run inserted the row, updated it or left it unchanged.
    """
    lines = read_landing(spark, data_dir)
    ads = read_table(spark, data_dir, "ad_feature")
    return upsert_ad_catalogue(lines, ads, Output(spark, out_dir))


def export_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export delivered files as untyped JSON documents, with one collection per file name.

    No file is exported twice. A file and its status appear in ``exported_files`` only after its
    documents are committed, so an interrupted export is retried when the file is next submitted.
    """
    output = Output(spark, out_dir)
    lines = read_landing(spark, data_dir)
    collections = output.table("collections", "text", partition_by=["collection"])
    ledger = FileLedger(collections)

    batch, new_files = ledger.offer(deliveries.get_export_status(lines))
    partition_col = F.url_encode("collection_name").alias("collection")
    collections.append(
        deliveries.to_documents(lines, new_files).select("doc", partition_col), batch
    )
    files = output.publish("exported_files", ledger.taken())
    output.report("exported_files", **dict(files.groupBy("status").count().collect()))

    record = F.from_json("doc", "map<string, string>")
    return collections.read().select(
        F.coalesce(F.url_decode("collection"), F.lit("")).alias("collection_name"),
        F.map_keys(record).alias("field_names"),
        F.map_values(record).alias("field_values"),
        "doc",
    )


def column_family_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the four source tables by row key and column family, with three versions per cell."""
    output = Output(spark, out_dir)

    def publish_table(name: str) -> DataFrame:
        row_key, family = COLUMN_FAMILIES[name]
        wide_df = to_column_family(read_table(spark, data_dir, name), row_key, family)
        cells = explode_family_cells(
            output.publish(f"families/{name}", wide_df), family
        )
        return cells.select(F.lit(name).alias("table_name"), "*")

    return union_all(run_concurrently(spark, publish_table, COLUMN_FAMILIES))


JOBS = (
    ingest_behavior_csv,
    ingest_sample_csv,
    ingest_ad_csv,
    ingest_profile_csv,
    replace_null_tokens,
    landing_file_audit,
    ad_catalog_merge,
    export_documents,
    column_family_tables,
)
