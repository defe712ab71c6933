"""Incremental updates to the sales fact: merging changed lines and refreshing dimension keys.

The fact table is partitioned by invoice month and sorted by line ID, and its manifest tracks each file's ID range and
totals. A merge therefore reads only files whose range contains a changed line, and rewrites only those that are small
or have many deleted rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.calendar import FIRST_DAY, LAST_DAY, UNKNOWN_KEY, month_label
from starloom.functions.measures import total
from starloom.incremental.feed import CHANGE_ORDER_KEY, get_latest_changes
from starloom.incremental.order_fact import draft_billing
from starloom.operators.frames import aggregate, in_predicate
from starloom.operators.joins import lookup
from starloom.quality.checks import CRITICAL
from starloom.session import run_concurrently
from starloom.sources.schema import IS_DELETE, LINE
from starloom.sources.tables import Sources
from starloom.storage.scratch import (
    PartitionedCopy,
    materialize,
    materialize_with_metrics,
)
from starloom.storage.sorted_table import SortedTable
from starloom.storage.table import FILE, StoredTable
from starloom.warehouse import facts
from starloom.warehouse.catalog import (
    ACCEPTED_CHANGES,
    FACTS,
    SALE_FILE_TOTALS,
    Warehouse,
)
from starloom.warehouse.facts import INVOICE_MONTH
from starloom.warehouse.records import INCREMENTAL_LOAD, Run
from starloom.warehouse.star import StoredStar

MERGE_NO = "merge_no"

_UPSERT_TOTALS = {
    "rows": f"count_if(NOT {IS_DELETE})",
    "priced_rows": f"count(IF({IS_DELETE}, NULL, extended_price))",
    "sales": f"sum(IF({IS_DELETE}, NULL, extended_price))",
}


class MergeError(RuntimeError):
    """Raised when the merged fact's totals do not match the expected totals. The merge is not released."""


def get_merge_targets(warehouse: Warehouse) -> list[StoredTable]:
    """Return the tables a merge updates together: accepted changes (latest per line, including deletes) and facts."""
    return [warehouse.staging(ACCEPTED_CHANGES), *map(warehouse.table, FACTS)]


def merge_changes(warehouse: Warehouse, sources: Sources, changes: DataFrame) -> None:
    """Merge typed ``changes`` into the fact tables. Ordering, batching and duplicates do not affect the result.

    The latest change per line is persisted so that deleted lines stay deleted and later loads include the changes.
    """
    with warehouse.updating(*get_merge_targets(warehouse)):
        stage_changes(warehouse, sources, changes, Run(INCREMENTAL_LOAD))


def stage_changes(
    warehouse: Warehouse, sources: Sources, changes: DataFrame, run: Run
) -> None:
    """Stage the writes for :func:`merge_changes`. The caller must be updating the :func:`get_merge_targets` tables."""
    accepted_table = warehouse.staging(ACCEPTED_CHANGES)
    effective_changes = _filter_newer_changes(
        accepted_table, get_latest_changes(changes).drop("changes"), changes
    )
    effective_changes, added = materialize_with_metrics(
        effective_changes, changes="count(*)", **_UPSERT_TOTALS
    )
    if added["changes"] or not accepted_table.exists():
        get_new_rows = partial(_build_fact_rows, warehouse, sources, effective_changes)
        _stage_tables(
            warehouse,
            sources,
            effective_changes,
            lambda: accepted_table.upsert(effective_changes, effective_changes),
            lambda: _stage_sales_fact(
                warehouse,
                effective_changes,
                added,
                get_new_rows,
                warehouse.table("fact_sale").find,
                run,
            ),
        )


class PreparedMerges:
    """A sequence of merges that share a single scan of the large tables.

    The effective changes, new fact rows and existing rows to replace are computed up front for all merges. Each merge
    then reads only its own subset of these, plus the files written by earlier merges.
    """

    def __init__(self, warehouse: Warehouse, sources: Sources, changes: DataFrame):
        """Prepare merges against the latest release. Each row of the typed ``changes`` must have a ``MERGE_NO``."""
        warehouse.drop_drafts(*get_merge_targets(warehouse))
        self._warehouse = warehouse
        self._sources = sources
        accepted_table = warehouse.staging(ACCEPTED_CHANGES)
        fact = warehouse.table("fact_sale")
        prior_merges_window = f"PARTITION BY {LINE} ORDER BY {MERGE_NO} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        candidate_changes = (
            get_latest_changes(changes, (LINE, MERGE_NO))
            .selectExpr(
                "*", f"max({CHANGE_ORDER_KEY}) OVER ({prior_merges_window}) AS to_beat"
            )
            .filter(f"to_beat IS NULL OR to_beat < {CHANGE_ORDER_KEY}")
            .drop("changes", "to_beat")
        )
        self._deciding = PartitionedCopy(
            _filter_newer_changes(accepted_table, candidate_changes, changes), MERGE_NO
        )
        effective_changes = self._deciding.rows
        self._rows, self._find_sales, self._find_accepted, added = run_concurrently(
            warehouse.spark,
            lambda: PartitionedCopy(
                _build_fact_rows(warehouse, sources, effective_changes, MERGE_NO),
                MERGE_NO,
            ),
            lambda: fact.finder(effective_changes, "total_including_tax"),
            lambda: accepted_table.finder(effective_changes),
            aggregate(effective_changes, MERGE_NO, **_UPSERT_TOTALS).collect,
        )
        self._added = {totals[MERGE_NO]: totals.asDict() for totals in added}

    def draft(self, merge_no: int, run: Run) -> None:
        """Stage one prepared merge, like :func:`stage_changes`.

        Merges must be staged in ascending ``merge_no`` order, with no release by another job in between.
        """
        if merge_no not in self._added:
            return
        effective_changes = self._deciding.share(merge_no)
        new_rows = self._rows.share(merge_no)
        warehouse = self._warehouse
        accepted_table = self._warehouse.staging(ACCEPTED_CHANGES)

        def stage_accepted_changes() -> None:
            replaced_rows = (
                materialize(self._find_accepted(effective_changes))
                if accepted_table.exists()
                else None
            )
            accepted_table.upsert(effective_changes, effective_changes, replaced_rows)

        stage_sales = partial(
            _stage_sales_fact,
            warehouse,
            effective_changes,
            self._added[merge_no],
            lambda: new_rows,
            self._find_sales,
            run,
        )
        _stage_tables(
            warehouse,
            self._sources,
            effective_changes,
            stage_accepted_changes,
            stage_sales,
        )


def _filter_newer_changes(
    accepted_table: SortedTable, latest: DataFrame, changes: DataFrame
) -> DataFrame:
    """Filter ``latest``, derived from ``changes``, to rows newer than any change already accepted for their line."""
    if not accepted_table.exists():
        return latest
    applied_changes = accepted_table.find(changes).selectExpr(
        LINE, f"{CHANGE_ORDER_KEY} AS applied"
    )
    return lookup(
        latest,
        applied_changes,
        LINE,
        "left_anti",
        where=f"applied >= {CHANGE_ORDER_KEY}",
    )


def _build_fact_rows(
    warehouse: Warehouse,
    sources: Sources,
    effective_changes: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Build a sales fact row for each non-delete change, passing through the change's ``extra_columns``."""
    upserts = effective_changes.filter(f"NOT {IS_DELETE}").withColumnRenamed(
        "change_id", "last_change_id"
    )
    filtered_sources = _filter_headers_for_lines(upserts, sources).with_staged(
        invoice_lines=upserts
    )
    fact_rows = facts.sale_fact(
        filtered_sources,
        StoredStar(warehouse).dimension,
        (*facts.CHANGED_SALE_COLUMNS, *extra_columns),
    )
    return facts.with_invoice_month(fact_rows)


def _stage_tables(
    warehouse: Warehouse,
    sources: Sources,
    effective_changes: DataFrame,
    *steps: Callable[[], None],
) -> None:
    """Run the merge steps concurrently, adding a billing update if the order fact exists."""
    if warehouse.table("fact_order").exists():
        steps += (lambda: draft_billing(warehouse, sources, effective_changes),)
    run_concurrently(warehouse.spark, *steps)


def _stage_sales_fact(
    warehouse: Warehouse,
    effective_changes: DataFrame,
    added: dict,
    get_new_rows: Callable[[], DataFrame],
    find_existing_rows: Callable[[DataFrame], DataFrame],
    run: Run,
) -> None:
    """Replace the changed lines and reconcile the fact's totals against the added and removed rows."""
    fact = warehouse.table("fact_sale")

    def materialize_old_rows() -> tuple[DataFrame | None, dict]:
        if not fact.exists():
            return None, {}
        matched_rows = find_existing_rows(effective_changes).select(
            LINE, "total_including_tax", FILE
        )
        return materialize_with_metrics(
            matched_rows, rows="count(*)", **SALE_FILE_TOTALS
        )

    new_rows, (old_rows, removed) = run_concurrently(
        warehouse.spark, get_new_rows, materialize_old_rows
    )
    expected_totals = {
        name: previous + (added[name] or 0) - (removed.get(name) or 0)
        for name, previous in fact.totals().items()
    }
    fact.upsert(new_rows, effective_changes, old_rows)
    mismatches = [
        name
        for name, actual in fact.totals().items()
        if actual != expected_totals[name]
    ]
    check = dict(
        stage="merge",
        check_name="fact_sale_matches_batch_outcome",
        table_name="fact_sale",
        severity=CRITICAL,
    )
    result = dict(status="FAIL" if mismatches else "PASS", failed_rows=len(mismatches))
    warehouse.records.note("dq_results", run, [check | result])
    if mismatches:
        raise MergeError(
            f"the merged sales fact does not have the expected {', '.join(mismatches)}"
        )


def _filter_headers_for_lines(lines: DataFrame, sources: Sources) -> Sources:
    """Return ``sources`` with invoices and orders filtered to those referenced by ``lines``."""
    filtered_sources = sources.with_staged(invoices=sources.named_by("invoices", lines))
    invoices = materialize(facts.get_fact_input(filtered_sources, "invoices"))
    return sources.with_staged(
        invoices=invoices, sales_orders=sources.named_by("sales_orders", invoices)
    )


def read_merged_fact(warehouse: Warehouse) -> DataFrame:
    """Read the released sales fact with each line's ``last_change_id``, which is null for unchanged lines."""
    fact = StoredStar(warehouse).sales("*")
    last_change_expr = (
        "last_change_id"
        if "last_change_id" in fact.columns
        else "bigint(NULL) AS last_change_id"
    )
    return fact.selectExpr(*facts.SALE_COLUMNS, last_change_expr)


def refresh_dimension_keys(
    warehouse: Warehouse, sources: Sources, condition: str
) -> None:
    """Recompute the invoice header columns of lines matching ``condition``, using the released dimensions.

    Line-level columns are preserved, so merged changes are not reverted. Files with no matching line are not rewritten.
    """
    fact = warehouse.table("fact_sale")
    with warehouse.updating(fact):
        affected_files = [
            file
            for (file,) in fact.read_parts()
            .filter(condition)
            .select(FILE)
            .distinct()
            .collect()
        ]
        existing_rows = fact.read_parts(affected_files).drop(FILE)
        lines = existing_rows.filter(condition).drop(INVOICE_MONTH)
        headers = facts.invoice_headers(
            _filter_headers_for_lines(lines, sources), StoredStar(warehouse).dimension
        )
        rekeyed = facts.with_unknown_keys(
            lookup(lines.drop(*facts.INVOICE_HEADER_COLUMNS), headers, "invoice_id"),
            lines.columns,
        )
        fact.replace_parts(
            existing_rows.filter(f"NOT ({condition})").unionByName(
                facts.with_invoice_month(rekeyed)
            ),
            affected_files,
        )


def backfill(
    warehouse: Warehouse, sources: Sources, first_day: date, last_day: date
) -> list[int]:
    """Refresh dimension keys for lines in the inclusive invoice date range, and return the months it covers."""
    start_key, end_key = (
        int(f"{day:%Y%m%d}")
        for day in (max(first_day, FIRST_DAY), min(last_day, LAST_DAY))
    )
    months = [
        month
        for month in range(start_key // 100, end_key // 100 + 1)
        if 1 <= month % 100 <= 12
    ]
    refresh_dimension_keys(
        warehouse,
        sources,
        f"{in_predicate(INVOICE_MONTH, months)} AND invoice_date_key BETWEEN {start_key} AND {end_key}",
    )
    return months


def summarize_backfill(warehouse: Warehouse, months: Collection[int]) -> DataFrame:
    """Return sales and total, rekeyed and unknown-customer row counts for each month of the fact.

    Call immediately after backfilling ``months``, as this compares against the previous table version.
    """
    fact = warehouse.table("fact_sale")
    is_backfilled = in_predicate(INVOICE_MONTH, months)
    current = fact.read()
    previous = (
        fact.read(fact.version - 1)
        .filter(is_backfilled)
        .selectExpr(LINE, "customer_key AS old_customer_key")
    )
    rekeyed = (
        current.filter(is_backfilled)
        .join(previous, LINE)
        .filter("customer_key <> old_customer_key")
    )
    monthly_stats = aggregate(
        current,
        INVOICE_MONTH,
        row_count="count(*)",
        unknown_customer_rows=f"count_if(customer_key = {UNKNOWN_KEY})",
        sales_including_tax=total("total_including_tax"),
    )
    return monthly_stats.join(
        aggregate(rekeyed, INVOICE_MONTH, rekeyed="count(*)"), INVOICE_MONTH, "left"
    ).selectExpr(
        f"{month_label(INVOICE_MONTH)} AS calendar_month",
        f"{is_backfilled} AS is_backfilled",
        "row_count",
        "coalesce(rekeyed, 0) AS rekeyed_rows",
        "unknown_customer_rows",
        "sales_including_tax",
    )
