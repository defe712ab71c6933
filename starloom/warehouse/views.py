"""Temporary views and functions for querying the warehouse with Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.functions import readings
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import RECORD_TABLES

_PARSERS = (
    readings.text,
    readings.integer,
    readings.identifier,
    readings.money,
    readings.rate,
    readings.measurement,
    readings.day,
    readings.moment,
    readings.flag,
)


def register_views(warehouse: Warehouse) -> None:
    """Register the currently released tables as temporary views in the session.

    Star schema tables keep their names (e.g. ``fact_sale``). Source tables are prefixed with ``oltp_``
    (e.g. ``oltp_invoices``) and run metadata tables with ``etl_`` (e.g. ``etl_step_log``).
    """
    for schema, prefix in (("olap", ""), ("oltp", "oltp_")):
        for name, df in warehouse.tables_in(schema).items():
            df.createOrReplaceTempView(prefix + name)
    for name in RECORD_TABLES:
        warehouse.records.read(name).createOrReplaceTempView(f"etl_{name}")


def register_parsers(spark: SparkSession) -> None:
    """Register the column parsers as temporary SQL functions: ``read_text``, ``read_money``, ``read_day``, etc."""
    for parser in _PARSERS:
        signature = f"read_{parser.__name__}(written STRING)"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {parser('written')}"
        )
