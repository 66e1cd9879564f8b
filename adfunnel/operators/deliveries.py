"""Parse, validate and export the lines of delivered CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.domain import MISSING
from adfunnel.functions.csv_fields import (
    NULL_TOKEN,
    get_field,
    is_blank,
    split_fields,
    cast_field,
)
from adfunnel.functions.documents import to_document
from adfunnel.functions.numbers import total
from adfunnel.operators.skew import lookup_join
from adfunnel.sources.ledger import FILE_KEYS, FileLedger
from adfunnel.sources.versioned import VersionedTable

EXPORTED = "exported"


def is_data_line() -> Column:
    return (F.col("line_no") != 1) & ~is_blank(F.col("line_text"))


def filter_table_lines(lines: DataFrame, table_name: str) -> DataFrame:
    return lines.filter(F.col("file_name") == f"{table_name}.csv")


def get_unprocessed_lines(
    lines: DataFrame, table: VersionedTable
) -> tuple[int, DataFrame]:
    """Return the batch id for the table's next write and the lines of files not yet ingested."""
    batch_id, files = FileLedger(table).offer(lines.select(FILE_KEYS).distinct())
    return batch_id, lookup_join(lines, files, FILE_KEYS, "left_semi")


def _extract_named_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split data lines into one string column per schema field, by position; add ``n_fields``."""
    split = lines.filter(is_data_line()).withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    raw_fields = [
        get_field(F.col("fields"), i).alias(name) for i, name in enumerate(schema.names)
    ]
    return split.select(*lines.columns, F.size("fields").alias("n_fields"), *raw_fields)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data lines into typed columns and flag malformed lines as ``damaged``.

    A field that fails to cast becomes null and the row is kept. A line is malformed if it has the
    wrong number of fields, or if a value that is neither empty nor the null token fails to cast.
    """
    typed = [
        cast_field(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    parsed = _extract_named_fields(lines, schema).withColumn("typed", F.struct(*typed))
    is_malformed = F.col("n_fields") != len(schema)
    for name in schema.names:
        is_malformed |= (F.col(name) != NULL_TOKEN) & F.col(f"typed.{name}").isNull()
    return parsed.select(
        *lines.columns, "typed.*", is_malformed.eqNullSafe(True).alias("damaged")
    )


def parse_with_placeholders(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data lines, replacing null tokens with -1 and counting them in ``n_replaced``."""
    is_null_token = {name: F.col(name).eqNullSafe(NULL_TOKEN) for name in schema.names}
    typed = [
        cast_field(
            F.when(is_null_token[field.name], str(MISSING)).otherwise(
                F.col(field.name)
            ),
            field.dataType,
        ).alias(field.name)
        for field in schema
    ]
    n_replaced = total([flag.cast("int") for flag in is_null_token.values()])
    return _extract_named_fields(lines, schema).select(
        *typed, n_replaced.alias("n_replaced")
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line, if any, as raw ``header`` and parsed ``field_names``."""
    first_lines = lines.filter(F.col("line_no") == 1).withColumnRenamed(
        "line_text", "header"
    )
    return first_lines.select(
        *FILE_KEYS, "header", split_fields(F.col("header")).alias("field_names")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the data, blank, short, long, repeated-header and duplicate lines in each file."""
    # Group by text first to count duplicates before the shuffle and split each distinct line once.
    line_counts = lines.groupBy(*FILE_KEYS, "line_text").agg(
        F.count_if(F.col("line_no") != 1).alias("n")
    )
    text, n = F.col("line_text"), F.col("n")
    field_count_diff = F.size(split_fields(text)) - F.array_size("field_names")
    with_headers = lookup_join(
        line_counts, extract_headers(lines), FILE_KEYS, "left"
    ).withColumn("surplus", field_count_diff)
    is_data = ~is_blank(text) & (n > 0)

    def sum_if(condition: Column, amount: Column = n) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    return with_headers.groupBy(FILE_KEYS).agg(
        F.max(F.array_size("field_names")).alias("header_fields"),
        sum_if(is_data).alias("n_lines"),
        sum_if(is_blank(text)).alias("n_blank"),
        sum_if(is_data & (F.col("surplus") < 0)).alias("n_short"),
        sum_if(is_data & (F.col("surplus") > 0)).alias("n_long"),
        sum_if(is_data & (text == F.col("header"))).alias("n_header_again"),
        sum_if(is_data, n - 1).alias("n_repeated"),
    )


def get_export_status(lines: DataFrame) -> DataFrame:
    """Return each file's ``field_names`` and ``status``: 'exported' or a header error code."""
    names = F.col("field_names")
    status = (
        F.when(names.isNull(), "no_header")
        .when(F.array_contains(names, ""), "empty_name")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_name")
        .otherwise(EXPORTED)
    )
    header = F.max(F.when(F.col("line_no") == 1, F.col("line_text"))).alias("header")
    files = lines.groupBy(FILE_KEYS).agg(header)
    parsed_headers = files.select(
        *FILE_KEYS, split_fields(F.col("header")).alias("field_names")
    )
    return parsed_headers.withColumn("status", status)


def to_documents(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Convert data lines of exportable ``files`` to (collection_name, doc) with string values."""
    exportable = files.filter(F.col("status") == EXPORTED).select(
        *FILE_KEYS, "field_names"
    )
    fields = F.slice(split_fields(F.col("line_text")), 1, F.size("field_names"))
    values = F.zip_with("field_names", fields, lambda _, text: F.when(text != "", text))
    return lookup_join(lines.filter(is_data_line()), exportable, FILE_KEYS).select(
        F.left("file_name", F.length("file_name") - len(".csv")).alias(
            "collection_name"
        ),
        to_document(F.map_from_arrays("field_names", values)).alias("doc"),
    )
