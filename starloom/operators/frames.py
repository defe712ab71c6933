"""Helpers for creating, unioning and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows without requiring a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(
    rows: DataFrame, by: str | Sequence[str], /, **measures: str
) -> DataFrame:
    """Group by one or more columns and compute named SQL aggregates, such as ``lines="count(*)"``."""
    return rows.groupBy(by if isinstance(by, str) else list(by)).agg(
        *map(expr, alias_exprs(**measures))
    )


def alias_exprs(**expressions: str) -> list[str]:
    """Build aliased SQL expressions for ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def in_predicate(column: str, values: Collection[int]) -> str:
    """Build a SQL ``IN`` predicate over integers. On a partition column it enables partition pruning."""
    return f"{column} IN ({', '.join(map(str, values))})" if values else "false"


def sum_exprs(*columns: str) -> dict[str, str]:
    """Build sum expressions keyed by column name, for rolling an aggregate up to a coarser grain."""
    return {column: f"sum({column})" for column in columns}
