"""Predict short-pick risk and demand per product category from order and sales history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from starloom.functions.calendar import in_calendar, literal
from starloom.operators.frames import aggregate, alias_exprs
from starloom.operators.joins import (
    fits_broadcast,
    frequent_keys,
    lookup,
    salt_hot_keys,
)
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize
from starloom.warehouse.dimensions import join_item_groups

# Smoothing pseudo-counts: the number of lines at the global shortage rate added to each item's or customer's history.
_PRIOR_LINES = {"stock_item_id": 20, "customer_id": 100}


def _signed_log(column: str) -> str:
    return f"coalesce(signum({column}) * log1p(abs(double({column}))), 0)"


def _labelled_lines(sources: Sources, scoring_start: date) -> DataFrame:
    """Return order lines dated within the calendar range, with a null ``label`` on the rows to be scored."""
    orders = sources.clean("sales_orders").select(
        "order_id", "customer_id", "order_date"
    )
    items = sources.clean("stock_items").select("stock_item_id", "lead_time_days")
    orders_in_range = orders.filter(in_calendar("order_date"))
    lines = sources.look_up(
        "order_lines",
        sources.clean("order_lines"),
        orders_in_range,
        "order_id",
        "inner",
    )
    return sources.look_up("order_lines", lines, items, "stock_item_id").selectExpr(
        "order_line_id",
        *_PRIOR_LINES,
        "quantity",
        "unit_price",
        "lead_time_days",
        "picked_quantity < quantity AS is_short",
        f"order_date >= {literal(scoring_start)} AS is_scored",
        "IF(is_scored, NULL, double(is_short)) AS label",
    )


def with_shortage_history(lines: DataFrame) -> DataFrame:
    """Add per-item and per-customer counts of short and fully picked training lines to materialized ``lines``."""
    train_df = lines.filter("label IS NOT NULL")
    enriched_df = lines
    for key in _PRIOR_LINES:
        label_counts = aggregate(
            train_df,
            key,
            **{f"{key}_short": "sum(label)", f"{key}_full": "sum(1 - label)"},
        )
        join_args = enriched_df, label_counts, key
        if not fits_broadcast(label_counts):
            join_args = salt_hot_keys(
                *join_args, frequent_keys(lines, key), "order_line_id"
            )
        enriched_df = lookup(*join_args).drop("_salt")
    return enriched_df


def predict_backorder_risk(sources: Sources, scoring_start: date) -> DataFrame:
    """Predict the short-pick probability of each order line on or after ``scoring_start``, training on earlier lines.

    Fits a logistic regression on product lead time, quantity, price, and the shortage history of the product and
    the customer. The history features use leave-one-out encoding to prevent target leakage, which would make the
    model overfit to them.
    """
    lines = materialize(_labelled_lines(sources, scoring_start))
    train_df = lines.filter("label IS NOT NULL")
    base_rate, median_lead_time = train_df.selectExpr(
        "avg(label)", "percentile_approx(lead_time_days, 0.5)"
    ).first()
    if base_rate in (None, 0, 1):
        return lines.filter("is_scored").selectExpr(
            "order_line_id", "is_short", f"double({base_rate or 0}) AS risk"
        )

    feature_exprs = {
        "lead_time": f"least(greatest(coalesce(lead_time_days, {median_lead_time or 0}), 0), 365)",
        "log_quantity": _signed_log("quantity"),
        "log_price": _signed_log("unit_price"),
    }
    lines = with_shortage_history(lines)
    for key, prior_count in _PRIOR_LINES.items():
        smoothed_short = f"coalesce({key}_short - coalesce(label, 0), 0) + {prior_count * base_rate}D"
        smoothed_full = f"coalesce({key}_full - coalesce(1 - label, 0), 0) + {prior_count * (1 - base_rate)}D"
        feature_exprs[f"{key}_odds"] = f"ln(({smoothed_short}) / ({smoothed_full}))"
    features_df = materialize(
        lines.selectExpr(
            "order_line_id",
            "is_short",
            "is_scored",
            "label",
            *alias_exprs(**feature_exprs),
        )
    )
    risk_expr = _fit_probability_expr(
        features_df.filter("label IS NOT NULL"), list(feature_exprs)
    )
    return features_df.filter("is_scored").selectExpr(
        "order_line_id", "is_short", f"{risk_expr} AS risk"
    )


def _fit_probability_expr(train_df: DataFrame, feature_cols: list[str]) -> str:
    """Fit a logistic regression and return it as a SQL expression, to score rows without serializing the model."""
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(assembled_df)
    terms = [
        f"double('{weight}') * {feature}"
        for feature, weight in zip(feature_cols, model.coefficients)
    ]
    return f"1 / (1 + exp(-(double('{model.intercept}') + {' + '.join(terms)})))"


def monthly_demand(sources: Sources) -> DataFrame:
    """Sum invoiced quantity by product category, year and month. An item counts towards each of its categories."""
    invoices = sources.clean("invoices").filter(in_calendar("invoice_date"))
    invoice_months = invoices.selectExpr(
        "invoice_id", "year(invoice_date) AS year", "month(invoice_date) AS month"
    )
    lines = sources.look_up(
        "invoice_lines",
        sources.clean("invoice_lines"),
        invoice_months,
        "invoice_id",
        "inner",
    )
    item_demand = aggregate(
        lines, ["stock_item_id", "year", "month"], quantity="sum(quantity)"
    )
    item_groups = join_item_groups(
        sources, sources.clean("stock_items").select("stock_item_id")
    )
    demand_with_groups = lookup(item_demand, item_groups, "stock_item_id", "inner")
    return aggregate(
        demand_with_groups,
        ["stock_group_id", "year", "month"],
        quantity="coalesce(sum(quantity), 0)",
    )


def forecast_demand(
    demand: DataFrame, first_year: int, last_year: int, horizon_months: int
) -> DataFrame:
    """Forecast the months following the full training years ``first_year`` to ``last_year``, alongside actuals.

    Each category gets its own linear year-over-year trend. Seasonality is pooled across categories, because a
    few years give too few samples per category and month. Both use medians, so that a single outlier invoice
    is not projected into every year. ``demand`` has at most one row per category in the lookup table and
    calendar month, so the window partitions are small.
    """
    if not 1 <= horizon_months <= 12:
        raise ValueError("the forecast covers one to twelve months")
    demand = materialize(demand)
    is_training_year = f"year BETWEEN {first_year} AND {last_year}"
    dense_demand = (
        demand.filter(is_training_year)
        .select("stock_group_id")
        .distinct()
        .selectExpr("*", f"explode(sequence({first_year}, {last_year + 1})) AS year")
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .join(demand, ["stock_group_id", "year", "month"], "left")
        .fillna(0, ["quantity"])
        .selectExpr("*", f"IF({is_training_year}, double(quantity), NULL) AS seen")
    )
    group_window = "OVER (PARTITION BY stock_group_id)"
    group_year_window = "OVER (PARTITION BY stock_group_id, year)"
    trend_expr = f"coalesce(regr_slope(level, year) {group_window}, 0) * (year - {(first_year + last_year) / 2}D)"
    return (
        dense_demand.selectExpr(
            "*", f"try_divide(seen, median(seen) {group_year_window}) AS relative"
        )
        .selectExpr(
            "*",
            "greatest(coalesce(median(relative) OVER (PARTITION BY month), 1), 0) AS season",
        )
        .selectExpr(
            "*",
            f"median(coalesce(try_divide(seen, season), seen)) {group_year_window} AS level",
        )
        .selectExpr(
            "*",
            f"greatest(avg(level) {group_window} + {trend_expr}, 0) * season AS forecast_quantity",
        )
        .filter(f"year > {last_year} AND month <= {horizon_months}")
        .selectExpr(
            "stock_group_id",
            "format_string('%d-%02d', year, month) AS calendar_month",
            "quantity AS actual_quantity",
            "forecast_quantity",
        )
    )
