"""Helpers for building small source tables and comparing job output with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.session import build_session
from starloom.sources.schema import TABLES
from starloom.sources.tables import Sources

# Small datasets run fastest with few partitions, the parallel garbage collector and no checksum files.
TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}

Rows = Iterable[Mapping]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def start_spark() -> SparkSession:
    """Start the SparkSession shared by all tests."""
    return build_session("starloom-tests", TEST_SETTINGS)


def get_data_folder(scale_factor: str) -> str:
    """Return the sample data folder for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _to_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    rows, columns = list(rows), TABLES[table_name].columns
    assert all(set(row) <= set(columns) for row in rows)
    schema = pa.schema(
        [
            (column, _ARROW_TYPES.get(dtype, pa.string()))
            for column, dtype in columns.items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def create_source_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with a source table's raw schema from dictionaries. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLES[table_name].delivered_schema
    )


def create_sources(spark: SparkSession, **tables: Rows) -> Sources:
    """Create ``Sources`` from the given rows. Unspecified tables are empty."""
    return Sources(
        spark,
        lambda table_name: create_source_df(
            spark, table_name, tables.get(table_name, [])
        ),
    )


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows of a source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables to a folder as Parquet and return its path. Unspecified tables are empty."""
    for table_name in TABLES:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting the given SQL expressions first."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows column by column, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's source tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
        )
    return connection


def query_duckdb(query: str, folder: str) -> list[tuple]:
    """Run a DuckDB query over the folder's source tables and return the sorted rows."""
    with connect_duckdb(folder) as connection:
        return sort_rows(connection.sql(query).fetchall())


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's columns, types and rows, allowing for floating-point rounding."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(query)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
        expected = sort_rows(result.fetchall())
    actual = collect_sorted(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        differences = {
            name: pair
            for name, *pair in zip(df.columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"{differences} in the row that starts with {actual_row[:2]}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
