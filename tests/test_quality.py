"""Test that each type of invalid data triggers only the corresponding data quality check."""

from __future__ import annotations

from datetime import date

import pytest
from starloom.quality.batches import compute_batch_quality
from starloom.sources.schema import CHANGES
from starloom.warehouse.build import build_star
from tests.shop import make_change, make_shop_tables
from tests.support import collect_sorted, create_sources

TODAY = date(2017, 7, 1)


def get_failed_checks(warehouse, run) -> list[tuple]:
    failed_checks = warehouse.records.read("dq_results", run.run_id).filter(
        "status IN ('FAIL', 'WARN')"
    )
    return collect_sorted(failed_checks, "check_name", "table_name", "failed_rows")


@pytest.mark.parametrize(("faulty", "status"), [(0, "PASS"), (1, "WARN"), (2, "FAIL")])
def test_batch_fails_only_when_error_rate_exceeds_ten_percent(spark, faulty, status):
    quantities = [0] * faulty + [1] * (10 - faulty) + [None] * 20
    changes = [
        make_change(key, key, batch=1, minute=0, quantity=quantity)
        for key, quantity in enumerate(quantities)
    ]
    sources = create_sources(spark, **make_shop_tables(), **{CHANGES: changes})
    quality = compute_batch_quality(sources.clean(CHANGES), sources)
    assert collect_sorted(quality, "checked", "failed", "status") == [
        (10, faulty, status)
    ]
