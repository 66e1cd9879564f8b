"""Split CSV lines and cast their fields.

``from_csv`` doesn't expose a line's field count or why a value became null. Ingestion needs both
to distinguish malformed records from explicit nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, StringType

from adfunnel.functions.numbers import finite_or_null

# Marks an explicit null in the source files.
NULL_TOKEN = "NULL"

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields. Fully quoted fields are unquoted and keep any commas."""
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_split, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def get_field(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    field = F.get(fields, index)
    return F.when(field != "", field)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, or return null if invalid. Integers may not contain spaces."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, FloatType):
        return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("float")))
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type.simpleString()))
