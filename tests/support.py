"""Helpers for building small input tables and comparing Spark results against DuckDB."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_input_df(table_name: str, *rows: Mapping) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    )


def append_input_files(data_dir: Path | str, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named input table and return the input directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def link_tables(source_dir: str, data_dir: Path, without: str) -> None:
    """Symlink every input table except ``without`` from ``source_dir`` into ``data_dir``."""
    for name in INPUT_SCHEMAS.keys() - {without}:
        (data_dir / f"{name}.parquet").symlink_to(
            Path(source_dir, f"{name}.parquet").resolve()
        )


def make_call(call_id: int, routine: str, **overrides) -> dict:
    """Build a ``routine_calls`` row. Calls share a default timestamp, so ``call_id`` determines their order."""
    return {
        "call_id": call_id,
        "called_at": datetime(2023, 10, 10, 12),
        "call_name": routine,
        **overrides,
    }


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def evaluate(
    column_fn: Callable[[Column], Column], texts: Iterable[str | None]
) -> dict:
    """Apply a column function to each string and return a mapping from input to output."""
    return dict(
        make_df("text string", zip(texts))
        .select("text", column_fn(F.col("text")))
        .collect()
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql)


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        f"{value:.12g}" if isinstance(value, float) else value for value in row
    )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    cursor = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower()))
        for name, duckdb_type, *_ in cursor.description
    ]
    assert df.dtypes == expected_dtypes
    actual = list(map(_normalize_row, df.collect()))
    expected = list(map(_normalize_row, cursor.fetchall()))
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (list(extra)[:3], list(missing)[:3]) == (
        [],
        [],
    ), f"extra and missing rows on {data_dir}"
    if ordered:
        assert actual == expected


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Run a query and return the number of records written by each shuffle, in descending order."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    df.collect()
    return sorted(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan()),
        reverse=True,
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows read by its file scan. The query must not shuffle."""
    fresh_df = df.select("*")
    fresh_df.collect()
    scan = fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
