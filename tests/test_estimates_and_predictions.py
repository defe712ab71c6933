"""Check approximate results against exact counts, and evaluate predictions on holdout data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starloom.analytics import estimates, jobs, predictions
from starloom.crosscheck import QueryLibrary
from starloom.operators.frames import create_literal_df
from starloom.sources.tables import Sources
from tests.shop import make_shop_tables
from tests.support import collect_sorted, create_sources, query_duckdb

STATEMENTS = QueryLibrary()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def in_calendar(day: date | None) -> bool:
    return day is not None and 2012 <= day.year <= 2030


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, folder):
    join_sql = f"({STATEMENTS['distinct_invoices']}) JOIN ({STATEMENTS['distinct_orders']}) USING (order_id)"
    lags_by_year = defaultdict(list)
    for invoice_date, order_date in query_duckdb(
        f"SELECT invoice_date, order_date FROM {join_sql}", folder
    ):
        if in_calendar(invoice_date) and in_calendar(order_date):
            lags_by_year[f"FY{invoice_date.year + (invoice_date.month >= 11)}"].append(
                (invoice_date - order_date).days
            )
            lags_by_year["All years"].append((invoice_date - order_date).days)
    rows = jobs.approx_invoice_lag_percentiles(spark, folder).collect()
    assert {row.fiscal_year: row.invoices for row in rows} == {
        year: len(lags) for year, lags in lags_by_year.items()
    }
    for year, count, *percentiles in rows:
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert estimate in lags_by_year[year]
            assert (
                sum(lag < estimate for lag in lags_by_year[year])
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(lag <= estimate for lag in lags_by_year[year])
                >= (quantile - 0.002) * count - 1
            )


def test_approx_frequent_products_includes_frequent_and_excludes_rare_items(
    spark, folder
):
    exact_counts = Counter(
        item
        for (item,) in query_duckdb("SELECT stock_item_id FROM order_lines", folder)
        if item is not None
    )
    line_count = exact_counts.total()
    rows = jobs.approx_frequent_products(spark, folder).collect()
    assert {row.stock_item_id for row in rows} >= {
        item for item in exact_counts if exact_counts[item] >= 0.005 * line_count
    }
    for item, estimate, total in rows:
        assert total == line_count and exact_counts[item] >= 0.0025 * line_count
        assert abs(estimate - exact_counts[item]) <= max(1, 0.0025 * line_count)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 WHEN id % 500 = 2 THEN -3 ELSE id END"
    rows = collect_sorted(
        estimates.frequent_items(
            spark.range(400_000).selectExpr(f"{item_expr} AS stock_item_id")
        )
    )
    assert rows == [
        (-2, pytest.approx(2000, abs=160), 400_000),
        (-1, pytest.approx(4000, abs=160), 400_000),
    ]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_backorder_risk_outperforms_per_product_baseline(spark, sample_dir):
    join_sql = f"({STATEMENTS['distinct_order_lines']}) JOIN ({STATEMENTS['distinct_orders']}) USING (order_id)"
    labels_sql = f"""SELECT order_line_id, stock_item_id, picked_quantity < quantity AS short, year(order_date) AS year
                   FROM {join_sql} WHERE short IS NOT NULL AND year BETWEEN 2012 AND 2030"""
    lines = pd.DataFrame(
        query_duckdb(labels_sql, sample_dir), columns=["line", "item", "short", "year"]
    )
    train = lines[lines.year < 2016]
    holdout = lines[lines.year >= 2016]
    baseline = (
        holdout["item"]
        .map(train.groupby("item").short.mean())
        .fillna(train.short.mean())
    )
    risk = holdout.line.map(
        dict(
            collect_sorted(
                jobs.backorder_risk_model(spark, sample_dir), "order_line_id", "risk"
            )
        )
    )
    assert risk.between(0, 1).all()
    assert area_under_curve(holdout.short, risk) > area_under_curve(
        holdout.short, baseline
    )


def test_backorder_risk_has_no_label_leakage(spark, awkward_dir):
    sources = Sources.in_folder(spark, awkward_dir)

    def predict_risks(inputs: Sources) -> dict:
        return dict(
            collect_sorted(
                predictions.predict_backorder_risk(inputs, date(2016, 1, 1)),
                "order_line_id",
                "risk",
            )
        )

    original_risks = predict_risks(sources)
    masked_quantity = when(
        col("order_line_id").isin(list(original_risks)), "0"
    ).otherwise(col("picked_quantity"))
    masked_sources = sources.replacing(
        order_lines=sources.raw("order_lines").withColumn(
            "picked_quantity", masked_quantity
        )
    )
    assert all(0 <= risk <= 1 for risk in original_risks.values())
    assert predict_risks(masked_sources) == pytest.approx(original_risks)


def test_backorder_risk_with_single_class_training_data(spark):
    risks = predictions.predict_backorder_risk(
        create_sources(spark, **make_shop_tables()), date(2016, 1, 1)
    )
    assert collect_sorted(risks) == [(line_id, True, 1.0) for line_id in (2, 3, 4)]


def test_monthly_demand_counts_item_once_per_category(spark):
    tables = make_shop_tables()
    tables["invoices"][0]["invoice_date"], tables["invoices"][3]["invoice_date"] = (
        "5/1/2016",
        "1/1/2102",
    )
    tables["invoice_lines"] += tables["invoice_lines"][:1]
    tables["stock_item_groups"].append(
        {"stock_item_stock_group_id": 3, "stock_item_id": 1, "stock_group_id": 1}
    )
    demand = predictions.monthly_demand(create_sources(spark, **tables))
    assert collect_sorted(demand) == [
        (1, 2016, 1, 8),
        (1, 2016, 2, 4),
        (2, 2016, 1, 8),
        (2, 2016, 2, 4),
    ]


def test_forecast_error_is_within_tolerance_of_prior_year_mean_baseline(
    spark, sample_dir
):
    demand = predictions.monthly_demand(Sources.in_folder(spark, sample_dir))
    baseline = dict(
        demand.where("year = 2016")
        .groupBy("stock_group_id")
        .agg(F.sum("quantity") / 12)
        .collect()
    )
    forecast = jobs.category_demand_forecast(spark, sample_dir).collect()
    assert len(forecast) == 6 * len(baseline)
    forecast_error = sum(
        abs(row.forecast_quantity - row.actual_quantity) for row in forecast
    )
    assert forecast_error <= 1.1 * sum(
        abs(baseline[row.stock_group_id] - row.actual_quantity) for row in forecast
    )


def test_forecast_is_robust_to_outlier_month(spark):
    history = {
        (year, month): 100 + 10 * (year - 2013)
        for year in range(2013, 2017)
        for month in range(1, 13)
    }
    rows = [
        (1, *period, quantity)
        for period, quantity in {**history, (2014, 1): 1_000_000}.items()
    ]
    demand = create_literal_df(
        spark, rows, "stock_group_id long, year int, month int, quantity long"
    )
    assert collect_sorted(predictions.forecast_demand(demand, 2013, 2016, 1)) == [
        (1, "2017-01", 0, pytest.approx(140))
    ]


def test_forecast_captures_seasonality_and_ignores_future_data(spark):
    history = [
        (1, year, month, 300 if month == 2 else 100)
        for year in range(2013, 2017)
        for month in range(1, 13)
    ]
    edge_cases = [(1, 2017, 1, 9999), (2, 2017, 1, 5), (3, 2013, 7, -5)]
    demand = create_literal_df(
        spark,
        history + edge_cases,
        "stock_group_id long, year int, month int, quantity long",
    )
    assert collect_sorted(predictions.forecast_demand(demand, 2013, 2016, 2)) == [
        (1, "2017-01", 9999, pytest.approx(100, rel=0.01)),
        (1, "2017-02", 0, pytest.approx(300, rel=0.01)),
        (3, "2017-01", 0, pytest.approx(0, abs=1)),
        (3, "2017-02", 0, pytest.approx(0, abs=1)),
    ]
