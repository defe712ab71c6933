"""Test delimited extracts, both as files and as landed raw lines. Malformed records are synthetic."""

from __future__ import annotations

import itertools
import re

import pytest

from starloom.operators.frames import create_literal_df
from starloom.plans.jobs import source_file_ingest, source_overlay_reload
from starloom.sources import line_files
from starloom.sources.delimited import (
    MALFORMED,
    read_csv,
    read_extract,
    read_header,
    write_csv,
    write_extract,
)
from starloom.sources.layouts import (
    CUSTOMER_TRANSACTIONS,
    OPTIONAL_FILES,
    VEHICLE_TEMPERATURES,
    WAREHOUSE_FILES,
)
from tests.shop import file_lines
from tests.support import collect_sorted, settings, create_source_df, write_tables

EDGE_CASE_TEXTS = list(
    enumerate(map("".join, itertools.product('a;,"\\\r\n é', repeat=3)))
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size, however often they run.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(params=[2**27, 1500], ids=["one block per file", "files split"])
def block_bytes(request, spark):
    """Run with the default input split size and with one so small that many records cross split boundaries."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(request.param)}):
        yield request.param


def test_all_order_system_files_have_layouts():
    assert len({file.file_name for file in (*WAREHOUSE_FILES, *OPTIONAL_FILES)}) == 29


def test_extract_round_trips_arbitrary_text(spark, tmp_path, block_bytes):
    extra_values = [
        None,
        "long;" * 5000,
        'many\r\n\r\n"lines"\r\n' * 1000,
        'a\0";\0',
        "a\uffff\u2028\x1a\x85b",
    ]
    rows = [*EDGE_CASE_TEXTS, *enumerate(extra_values, start=len(EDGE_CASE_TEXTS))]
    write_extract(
        create_literal_df(spark, rows, "id int, note string").repartition(3),
        str(tmp_path / "notes"),
    )
    assert (
        collect_sorted(read_extract(spark, str(tmp_path / "notes")), "int(id)", "note")
        == rows
    )


def test_report_export_round_trips_arbitrary_text(spark, tmp_path):
    write_csv(
        create_literal_df(spark, EDGE_CASE_TEXTS, "id int, note string"),
        str(tmp_path / "notes"),
    )
    assert (
        collect_sorted(read_csv(spark, str(tmp_path / "notes")), "int(id)", "note")
        == EDGE_CASE_TEXTS
    )


def test_empty_extract_has_header(spark, tmp_path):
    write_extract(
        create_literal_df(spark, [], "id int, note string"), str(tmp_path / "notes")
    )
    assert read_header(spark, str(tmp_path / "notes")).names == ("id", "note")
    assert read_extract(spark, str(tmp_path / "notes")).collect() == []


def test_read_extract_skips_bom_and_flags_wrong_field_counts(
    spark, tmp_path, block_bytes
):
    (tmp_path / "notes.csv").write_text(
        'Note;ID\n"x\n";1\ny\n\nz;3;4\nNULL;5\n', encoding="utf-8-sig"
    )
    records = read_extract(spark, str(tmp_path / "notes.csv"))
    assert collect_sorted(records, "Note", "ID", f"{MALFORMED} IS NULL") == [
        (None, "5", True),
        ("x\n", "1", True),
        ("y", None, False),
        ("z", "3", False),
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path, block_bytes):
    (tmp_path / "notes.csv").write_text("ID;Note\n" + '1;"a;b"\n' * 2000)
    records = read_extract(spark, str(tmp_path / "notes.csv"))
    rows = collect_sorted(records, "spark_partition_id()", "Note")
    assert [note for _, note in rows] == ["a;b"] * 2000
    assert (len(set(rows)) > 1) == (block_bytes == 1500)


@pytest.mark.parametrize(
    ("records", "good", "malformed"),
    [
        ('1;"open\n2;b\n3;c\n', [("2", "b"), ("3", "c")], 1),
        ('1;5" nail\n', [], 1),
        ('1;5"\n2;b\n3;7"\n4;d\n', [("2", "b"), ("4", "d")], 2),
        ('1;"NULL"\n2;NULL\n3;""\n', [("1", "NULL"), ("2", None), ("3", "")], 0),
        ('1;"open\n2;"b"\n3;"c\n""\nd"\n', [("2", "b"), ("3", 'c\n"\nd')], 1),
        ('1;"open\n' + "2;b\n" * 999, [("2", "b")] * 999, 1),
    ],
    ids=[
        "unclosed",
        "stray",
        "two strays",
        "quoted null word",
        "unclosed before quoted",
        "unclosed before many",
    ],
)
def test_invalid_quote_does_not_corrupt_other_records(
    spark, tmp_path, block_bytes, records, good, malformed
):
    (tmp_path / "notes.csv").write_text(f"ID;Note\n{records}")
    rows = collect_sorted(read_extract(spark, str(tmp_path / "notes.csv")))
    assert [row[:2] for row in rows if row[2] is None] == good
    assert len(rows) == len(good) + malformed


def test_read_extract_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("ID;Note\n1;x\n")
    (tmp_path / "second.csv").write_text("Note;ID\nx;1\n")
    with pytest.raises(ValueError, match="another header"):
        read_extract(spark, str(tmp_path))


def test_parse_typed_rows_drops_malformed_lines(spark):
    valid_lines = ['1;V;1;2016-01-01;"4,5";"a;""b""\nc"', '"2";;;;;']
    malformed_lines = [
        "3;V;1;;",
        "4;V;1;;;;",
        '5;V"x;1;;;',
        '6;"V"x;1;;;',
        '7;V;1;;;"open',
        "8;V;1;;;bare\nbreak",
    ]
    lines = create_source_df(
        spark,
        "extract_lines",
        file_lines(VEHICLE_TEMPERATURES, *valid_lines, *malformed_lines),
    )
    parsed_df = line_files.parse_typed_rows(lines, VEHICLE_TEMPERATURES)
    assert collect_sorted(
        parsed_df, "vehicle_temperature_id", "temperature", "full_sensor_data"
    ) == [
        (1, 4.5, 'a;"b"\nc'),
        (2, None, None),
    ]


def test_failure_message_lists_all_file_errors(spark):
    invalid_header = ";".join(VEHICLE_TEMPERATURES.columns).replace(
        "RecordedWhen", "recordedwhen"
    )
    lines = file_lines(VEHICLE_TEMPERATURES, header=invalid_header) + file_lines(
        CUSTOMER_TRANSACTIONS, header=""
    )
    messages = line_files.build_failure_messages(
        line_files.get_file_statuses(create_source_df(spark, "extract_lines", lines))
    )
    assert messages.first().message == (
        "Sales.CustomerTransactions.csv: empty; Warehouse.StockItemTransactions.csv: missing; "
        "Warehouse.VehicleTemperatures.csv: columns_not_found: RecordedWhen"
    )


def test_reingest_overwrites_tables_and_appends_to_log(spark, warehouse, tmp_path):
    lines = file_lines(CUSTOMER_TRANSACTIONS, "1" + ";NULL" * 11) + file_lines(
        VEHICLE_TEMPERATURES, "1;NULL;;;;"
    )
    folder = write_tables(tmp_path / "tables", {"extract_lines": lines})
    for _ in range(2):
        source_file_ingest(spark, folder, warehouse.root)
    assert collect_sorted(
        warehouse.source("customer_transactions").read(), "customer_id"
    ) == [(None,)]
    assert collect_sorted(
        warehouse.source("vehicle_temperatures").read(), "vehicle_registration"
    ) == [("NULL",)]
    assert warehouse.records.read("ingestion_log").count() == 4


def test_overlay_reload_preserves_other_deliveries(spark, warehouse, tmp_path):
    lines = [
        *file_lines(VEHICLE_TEMPERATURES, "1;;;;;", "2;;;;;"),
        *file_lines(VEHICLE_TEMPERATURES, "9;;;;;", folder="batch2"),
        *file_lines(VEHICLE_TEMPERATURES, "5;;;;;", drop_id=2),
        *file_lines(
            VEHICLE_TEMPERATURES, "6;;;;;", drop_id=2, folder="batch2", header="Other"
        ),
    ]
    active_files = source_overlay_reload(
        spark,
        write_tables(tmp_path / "tables", {"extract_lines": lines}),
        warehouse.root,
    )
    assert collect_sorted(
        active_files, "drop_id", "folder", "rows_loaded", "max_key"
    ) == [(1, "batch2", 1, 9), (2, "base", 1, 5)]
    assert collect_sorted(
        warehouse.source("vehicle_temperatures").added_since(1), "drop_id"
    ) == [(1,)]
