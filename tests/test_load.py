"""End-to-end load tests, from source files to exported reports, mostly run through the CLI."""

from __future__ import annotations

import csv
import shutil
from datetime import date
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.reports.sales import top_products
from starloom.sources.layouts import VEHICLE_TEMPERATURES
from starloom.warehouse.star import StoredStar
from tests.shop import file_lines, make_shop_tables
from tests.support import collect_sorted, write_tables


def read_exported_records(folder: Path) -> list[dict]:
    files = sorted(folder.glob("*.csv"))
    return [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]


def test_load_infers_missing_customer_without_failing_coverage_check(
    warehouse, tmp_path
):
    tables = make_shop_tables()
    tables["invoices"][0]["customer_id"] = 77
    folder = write_tables(tmp_path / "tables", tables)
    assert (
        main(
            [
                "load",
                warehouse.root,
                "--tables",
                folder,
                "--infer-customers",
                "--gate",
                "record",
            ]
        )
        == 0
    )
    failed_checks = warehouse.records.read("dq_results").filter("status = 'FAIL'")
    assert collect_sorted(failed_checks, "check_name") == [
        ("fact_sale.city_key_resolves_to_dimension",),
        ("fk_customer_id",),
    ]
    assert collect_sorted(StoredStar(warehouse).sales("invoice_id", "customer_key"))[
        0
    ] == (1, 4)


def test_commands_log_unmet_preconditions(warehouse, caplog):
    assert main(["load", warehouse.root, "--number", "2", "--skip-ingest"]) == 1
    assert main(["report", warehouse.root, "top_products"]) == 1
    assert "needs the date" in caplog.text and "no table is stored" in caplog.text
