"""Test helpers for writing input tables, querying them with DuckDB, and comparing results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from adfunnel.sources.schemas import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return _sorted_rows(df.toArrow())


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def executed_nodes(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute a DataFrame and return the description and metrics of each node in its final plan."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            metrics = {
                entry._1(): entry._2().value()
                for entry in _scala_seq_to_list(node.metrics().toSeq())
            }
            nodes.append((node.simpleString(100), metrics))
            stack += _scala_seq_to_list(node.children())
    return nodes


def sum_scan_metric(df: DataFrame, metric: str = "numOutputRows") -> int:
    """Execute a DataFrame and sum a metric across its file scans."""
    return sum(
        metrics[metric]
        for description, metrics in executed_nodes(df)
        if "FileScan" in description
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total shuffle records written."""
    return sum(
        metrics.get("shuffleRecordsWritten", 0) for _, metrics in executed_nodes(df)
    )


def count_shuffled_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return the total shuffle bytes written."""
    return sum(
        metrics.get("shuffleBytesWritten", 0) for _, metrics in executed_nodes(df)
    )


def records_written(folder: str) -> int:
    """Count the records in all Parquet files under a directory, including obsolete ones."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def max_partition_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the row count of its largest partition."""
    partition_ids = df.selectExpr("spark_partition_id() AS task").toPandas().task
    return partition_ids.value_counts().max()


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(n) for n in range(sequence.size())]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the given input tables to a data directory and return its path."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def _sort_key(value) -> tuple:
    if isinstance(value, tuple | list):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
