"""Jobs that read, clean and export source data without accessing a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions import readings
from starloom.sources import layouts, line_files
from starloom.sources.delimited import read_extract, write_extract
from starloom.sources.tables import Sources
from starloom.storage.scratch import generate_shared_path


def _read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources.in_folder(spark, source_dir).raw("extract_lines")


def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed, deduplicated order lines. Invalid values become null and their rows are kept."""
    return Sources.in_folder(spark, source_dir).clean_text("order_lines")


def customer_transactions_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse well-formed customer transaction records into typed rows."""
    return line_files.parse_typed_rows(
        _read_extract_lines(spark, source_dir), layouts.CUSTOMER_TRANSACTIONS
    )


def stock_transactions_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse well-formed stock transaction records, with integer quantities and microsecond timestamps."""
    return line_files.parse_typed_rows(
        _read_extract_lines(spark, source_dir), layouts.STOCK_ITEM_TRANSACTIONS
    )


def vehicle_temperatures_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse well-formed vehicle sensor records, keeping their full payloads with the quoting removed."""
    return line_files.parse_typed_rows(
        _read_extract_lines(spark, source_dir), layouts.VEHICLE_TEMPERATURES
    )


def source_file_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate keys and records with a missing or unparseable key for each source file type."""
    return line_files.check_keys(_read_extract_lines(spark, source_dir))


def invoice_extract_round_trip(
    spark: SparkSession, source_dir: str, extract_dir: str | None = None
) -> DataFrame:
    """Write the invoices as extract files to a new directory and read the delivery details back by header name."""
    extract_dir = extract_dir or generate_shared_path(spark, "invoices")
    write_extract(Sources.in_folder(spark, source_dir).raw("invoices"), extract_dir)
    column_parsers = {
        "invoice_id": readings.key,
        "order_id": readings.key,
        "invoice_date": readings.day,
        "delivery_instructions": readings.text,
        "confirmed_delivery_time": readings.moment,
        "confirmed_received_by": readings.text,
    }
    return read_extract(spark, extract_dir).selectExpr(
        *(f"{parser(name)} AS {name}" for name, parser in column_parsers.items())
    )
