"""Serialize JSON documents with nulls preserved, and parse numeric fields from untrusted JSON."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_document(record: Column) -> Column:
    """Serialize a struct or map to a JSON object, keeping null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def parse_numeric_fields(doc: Column, names: Sequence[str]) -> Column:
    """Parse a JSON document into an ``is_object`` column and one double column per name.

    A value is null unless the entire input is a single valid JSON object and the field is a
    top-level number. Duplicate keys resolve to the last value. Use this directly in a ``select``.
    """
    # from_json ignores trailing content. To detect it, wrap the document in an array followed by
    # a sentinel that the document can't contain, then check that the sentinel is the next element.
    sentinel = F.xxhash64(doc)
    wrapped = F.concat(
        F.lit("["), doc, F.lit(',{"_end":'), sentinel.cast("string"), F.lit("}]")
    )
    fields_ddl = "".join(f"`{name}`: variant, " for name in names)
    parsed = F.from_json(
        wrapped, f"array<struct<{fields_ddl}_end: bigint>>", _STRICT_JSON
    )

    def extract_fields(pair: Column) -> Column:
        body = F.get(pair, 0)
        is_object = body.isNotNull() & F.get(pair, 1)["_end"].eqNullSafe(sentinel)
        numbers = [
            F.when(is_object, _parse_number(body[name])).alias(name) for name in names
        ]
        return F.struct(is_object.alias("is_object"), *numbers)

    # Use a generator so that parsing runs once per row and isn't inlined into downstream filters.
    return F.inline(F.transform(F.array(parsed), extract_fields))


def _parse_number(value: Column) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))
