"""Export stores as bulk-load files for a Redis-compatible server, one inline command per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters to escape in a double-quoted argument. Backslash comes first to avoid double escaping.
_ESCAPE_SEQUENCES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}


def hash_commands(
    entries: DataFrame, store_name: str, keep_existing: bool = False
) -> DataFrame:
    """Build commands that write (id, text) rows to the Redis hash ``store_name``."""
    key_col, value_col = entries.columns
    command = "HSETNX" if keep_existing else "HSET"
    return _build_commands(
        entries,
        store_name,
        F.lit(f"{command} {store_name}"),
        F.col(key_col),
        _quote(F.col(value_col)),
    )


def set_commands(members: DataFrame, store_name: str) -> DataFrame:
    """Build commands that add (owner id, member id) rows to one Redis set per owner.

    Emitting one command per member avoids aggregating whole sets and keeps lines short.
    """
    return _build_commands(
        members, store_name, F.lit("SADD"), *map(F.col, members.columns)
    )


def _build_commands(df: DataFrame, store_name: str, *tokens: Column) -> DataFrame:
    return df.select(
        F.lit(store_name).alias("store_name"),
        F.concat_ws(" ", *tokens).alias("command"),
    )


def _quote(text: Column) -> Column:
    for char, escaped in _ESCAPE_SEQUENCES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.concat(F.lit('"'), text, F.lit('"'))
