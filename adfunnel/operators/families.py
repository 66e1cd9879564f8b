"""Wide-column layout: one row per row key, with a column family of versioned cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegralType, StringType

from adfunnel.functions.numbers import all_not_null, total
from adfunnel.operators.ordering import explode_ranked
from adfunnel.operators.skew import SALT, Salting

MAX_VERSIONS = 3

# The output column name and SQL type for each qualifier data type.
VALUE_COLUMNS = (
    ("int_value", "bigint", IntegralType),
    ("float_value", "float", FloatType),
    ("text_value", "string", StringType),
)


def to_column_family(
    df: DataFrame, key: str, family: str, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Return ``row_key`` and a ``family`` struct of the latest (time_stamp, value) pairs per column.

    Null values are skipped. Ties within a second resolve to the largest value. A table without
    ``time_stamp`` must have one row per key, and its values get timestamp 0.
    """
    qualifiers = [name for name in df.columns if name not in (key, "time_stamp")]

    def to_version(name: str) -> Column:
        return F.when(
            F.col(name).isNotNull(), F.struct("time_stamp", F.col(name).alias("value"))
        )

    if "time_stamp" not in df.columns:
        cells = [
            F.array_compact(F.array(to_version(name))).alias(name)
            for name in qualifiers
        ]
        timestamped = df.filter(all_not_null(key)).withColumn(
            "time_stamp", F.lit(0).cast("bigint")
        )
        return timestamped.select(
            F.col(key).alias("row_key"), F.struct(*cells).alias(family)
        )

    def collect_latest(name: str) -> Column:
        return F.slice(
            F.sort_array(F.collect_list(to_version(name)), False), 1, max_versions
        ).alias(name)

    df = df.filter(all_not_null(key, "time_stamp"))
    latest_per_salt = _get_latest_versions(
        Salting.of(df, [key]).scatter(df), [key, SALT], qualifiers, max_versions
    )
    max_values = [F.max(name).alias(name) for name in qualifiers]
    deduplicated = latest_per_salt.groupBy(key, "time_stamp").agg(*max_values)
    by_key = _get_latest_versions(
        deduplicated, [key], qualifiers, max_versions
    ).groupBy(F.col(key).alias("row_key"))
    return by_key.agg(F.struct(*map(collect_latest, qualifiers)).alias(family))


def _get_latest_versions(
    df: DataFrame, keys: Sequence[str], qualifiers: Sequence[str], n: int
) -> DataFrame:
    """Keep the rows with the latest n distinct timestamps per group and qualifier null mask.

    These always include each cell's n latest versions. Spark pushes the limit below the shuffle.
    """
    null_mask = total(
        [F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(qualifiers)]
    )
    rank = F.dense_rank().over(
        Window.partitionBy(*keys, null_mask).orderBy(F.desc("time_stamp"))
    )
    return df.withColumn("_age", rank).filter(F.col("_age") <= n).drop("_age")


def explode_family_cells(df: DataFrame, family: str) -> DataFrame:
    """Explode a family into one row per cell version, with the value in the column for its type."""
    typed_cells = []
    for qualifier in df.schema[family].dataType:
        value_type = qualifier.dataType.elementType["value"].dataType
        values = ", ".join(
            f"{sql_type}({'v.value' if isinstance(value_type, type_class) else 'NULL'}) AS {name}"
            for name, sql_type, type_class in VALUE_COLUMNS
        )
        versions = (
            f"transform({family}.{qualifier.name}, v -> struct(v.time_stamp, {values}))"
        )
        typed_cells.append(
            F.struct(
                F.lit(qualifier.name).alias("qualifier"),
                F.expr(versions).alias("versions"),
            )
        )
    cells = df.select(
        "row_key", F.lit(family).alias("family"), F.inline(F.array(typed_cells))
    )
    return explode_ranked(cells, "versions", "version_no")
