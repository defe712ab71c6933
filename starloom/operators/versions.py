"""Slowly changing dimensions (SCD): Type 2 versioning for tracked attributes, Type 1 overwrites for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.calendar import literal
from starloom.operators.frames import aggregate, union_all

BEGINNING_OF_TIME = date(1900, 1, 1)
END_OF_TIME = date(9999, 12, 31)


def merge_versions(
    history_df: DataFrame | None,
    incoming_df: DataFrame,
    business_key: str,
    type1_columns: Sequence[str],
) -> DataFrame:
    """Merge ``incoming_df`` into ``history_df`` and return all versions.

    ``incoming_df`` has one row per business key and ``effective_start_date``, from any number of
    extracts, with an ``scd_hash`` of the tracked attributes. An incoming row whose hash differs from the previous
    row's creates a new version and end-dates the previous version one day earlier. The ``type1_columns``
    of all versions are overwritten from the key's latest incoming row. Columns found only in ``history_df``,
    such as the surrogate key, are null on new versions.

    This needs a single shuffle by business key. A key has at most one row per extract, so there is no skew.
    """
    open_end_date_expr = f"{literal(END_OF_TIME)} AS effective_end_date"
    timeline_df = incoming_df.selectExpr(
        "*", open_end_date_expr, "true AS is_current", "true AS _arriving"
    )
    if history_df is not None:
        timeline_df = union_all(
            [history_df.selectExpr("*", "false AS _arriving"), timeline_df]
        )

    key_window = f"PARTITION BY {business_key} ORDER BY _arriving, is_current, effective_start_date"
    unbounded_window = (
        f"{key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    versions_df = (
        timeline_df.selectExpr(
            "*",
            f"scd_hash <=> lag(scd_hash) OVER ({key_window}) AS _unchanged",
            f"last(struct({', '.join(['_arriving', *type1_columns])})) OVER ({unbounded_window}) AS _latest",
        )
        .filter("NOT (_arriving AND _unchanged)")
        .selectExpr(
            "*", f"lead(effective_start_date) OVER ({key_window}) AS _next_start"
        )
    )
    update_exprs = {
        column: f"IF(_latest._arriving, _latest.{column}, {column})"
        for column in type1_columns
    }
    update_exprs["effective_end_date"] = (
        "coalesce(IF(is_current, date_sub(_next_start, 1), NULL), effective_end_date)"
    )
    update_exprs["is_current"] = "is_current AND _next_start IS NULL"
    columns = [column for column in timeline_df.columns if column != "_arriving"]
    return versions_df.selectExpr(
        *(f"{update_exprs.get(column, column)} AS {column}" for column in columns)
    )


def audit_versions(history_df: DataFrame, business_key: str) -> DataFrame:
    """Count the versions, current versions, reversed date ranges, overlapping pairs and gaps per business key.

    A load adds at most one version per key, so a key's date ranges fit in one array, where overlapping pairs
    can be counted without a self-join.
    """
    key_stats_df = aggregate(
        history_df.filter(f"{business_key} IS NOT NULL"),
        business_key,
        versions="count(*)",
        current_versions="count_if(is_current)",
        reversed_versions="count_if(effective_end_date < effective_start_date)",
        spans="sort_array(collect_list(struct(effective_start_date AS starts, effective_end_date AS ends)))",
    )
    overlap_condition = "earlier.starts <= span.ends AND span.starts <= earlier.ends"
    overlap_counts = f"transform(spans, (span, i) -> size(filter(slice(spans, 1, i), earlier -> {overlap_condition})))"
    spans_before_gap = (
        "filter(spans, (span, i) -> datediff(get(spans, i + 1).starts, span.ends) <> 1)"
    )
    return key_stats_df.selectExpr(
        "* EXCEPT (spans)",
        f"aggregate({overlap_counts}, 0L, (pairs, more) -> pairs + more) AS overlapping_pairs",
        f"bigint(size({spans_before_gap})) AS gaps",
    )
