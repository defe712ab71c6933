"""Test physical plan properties that determine whether a correct job also scales on a cluster."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from starloom.analytics import jobs as analytics
from starloom.analytics.predictions import with_shortage_history
from starloom.operators.joins import named_by
from starloom.operators.numbering import dense_numbers
from starloom.quality import jobs as quality
from starloom.reports import jobs as reports
from starloom.sources.schema import CUSTOMERS, TABLES, TRANSACTIONS
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize
from starloom.warehouse import facts
from starloom.warehouse.star import DerivedStar
from tests.shop import make_customer, make_shop_tables
from tests.support import collect_sorted, settings, create_sources

HOT_KEY_ROWS = 2000
NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_hot_key_tables() -> dict[str, list[dict]]:
    """Build orders, invoices and lines that all reference the same customer, product, order and invoice."""
    tables = {name: rows[:1] for name, rows in make_shop_tables().items()} | {
        CUSTOMERS: [make_customer(1)]
    }
    for table in TRANSACTIONS:
        tables[table] = [
            {**tables[table][0], TABLES[table].key[0]: row_id}
            for row_id in range(HOT_KEY_ROWS)
        ]
    return tables


def assert_no_skew(df, value_expr: str, expected: int | None) -> None:
    partition_counts = Counter(collect_sorted(df, "spark_partition_id()", value_expr))
    assert {actual for _, actual in partition_counts} == {
        expected
    } and partition_counts.total() == HOT_KEY_ROWS
    assert max(partition_counts.values()) < HOT_KEY_ROWS / 3


def fact_order(spark, folder):
    return DerivedStar.in_folder(spark, folder).orders(*facts.ORDER_COLUMNS)


def fact_sale(spark, folder):
    return DerivedStar.in_folder(spark, folder).sales(*facts.SALE_COLUMNS)


@pytest.mark.parametrize(
    "job",
    [
        fact_order,
        fact_sale,
        quality.dq_rule_violations,
        analytics.order_fulfilment_milestones,
    ],
)
def test_plan_has_no_broadcast_single_partition_cartesian_or_python_operators(
    spark, awkward_dir, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.findall(
            "Broadcast|SinglePartition|Cartesian|Python",
            get_executed_plan(job(spark, awkward_dir)),
        )


@pytest.mark.parametrize(
    ("build", "key", "expected"),
    [
        (facts.invoice_headers, "customer_key", 1),
        (facts.invoice_headers, "bill_to_customer_key", 1),
        (facts.sale_fact, "stock_item_key", 1),
        (facts.order_headers, "picker_key", None),
        (facts.sale_fact, "customer_key", 1),
        (facts.order_fact, "customer_key", 1),
    ],
)
def test_hot_keys_do_not_skew_partitions_without_aqe(spark, build, key, expected):
    star = DerivedStar(create_sources(spark, **make_hot_key_tables()), dense_numbers)
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        assert_no_skew(build(star.sources, star.dimension, [key]), key, expected)


def test_shortage_history_avoids_skew_on_hot_item_and_customer_keys(spark):
    lines = spark.range(HOT_KEY_ROWS).selectExpr(
        "id AS order_line_id",
        "1L AS stock_item_id",
        "1L AS customer_id",
        "double(id < 5) AS label",
    )
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        assert_no_skew(
            with_shortage_history(materialize(lines)),
            "stock_item_id_short + customer_id_full",
            HOT_KEY_ROWS,
        )


def test_ranking_uses_only_broadcast_hash_joins(spark, awkward_dir):
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        plan = get_executed_plan(analytics.order_value_ranking(spark, awkward_dir))
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_report_prunes_unused_columns(spark, awkward_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(reports.days_to_invoice(spark, awkward_dir)),
    )
    assert sorted(re.sub(r"#\w+", "", columns) for columns in scans) == [
        "invoice_id,order_id,invoice_date,confirmed_delivery_time",
        "invoice_line_id,invoice_id",
        "order_id,order_date",
    ]


def test_incremental_key_filter_is_pushed_below_deduplication(spark, awkward_dir):
    sources = Sources.in_folder(spark, awkward_dir)
    filtered_df = named_by(
        sources.clean("invoices"), sources.raw("invoice_line_changes"), "invoice_id"
    )
    operators = re.findall(
        "Exchange hashpartitioning|BroadcastHashJoin",
        get_executed_plan(filtered_df.select("invoice_date")),
    )
    assert operators[:2] == ["Exchange hashpartitioning", "BroadcastHashJoin"]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        Sources.in_folder(spark, awkward_dir).clean_text("invoices")
    )
    assert re.findall("HashAggregate|Exchange", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
