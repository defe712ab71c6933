"""The customer dimension, a slowly changing dimension (SCD).

Category, buying group and delivery city determine how revenue is grouped, so a change to any of them creates a new
version and past sales keep their grouping (Type 2). Other changes are corrections and overwrite every version (Type 1).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.calendar import UNKNOWN, literal
from starloom.operators.frames import aggregate, alias_exprs, union_all
from starloom.operators.joins import lookup, named_by
from starloom.operators.numbering import Numbering, dense_numbers
from starloom.operators.versions import BEGINNING_OF_TIME, END_OF_TIME, merge_versions
from starloom.session import run_concurrently
from starloom.sources.schema import CUSTOMERS
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize_with_metrics
from starloom.storage.table import FILE, StoredTable
from starloom.warehouse.dimensions import (
    NOT_AVAILABLE,
    join_cities_to_states,
    with_unknown_member,
)
from starloom.warehouse.records import Run

ATTRIBUTES = (
    "customer_name",
    "bill_to_customer_id",
    "bill_to_customer_name",
    "customer_category_name",
    "buying_group_name",
    "primary_contact_name",
    "delivery_method_name",
    "delivery_city_id",
    "delivery_city_name",
    "delivery_state_province",
    "credit_limit",
    "payment_days",
    "account_opened_date",
    "standard_discount_percentage",
    "is_on_credit_hold",
    "phone_number",
    "website_url",
    "delivery_address_line",
)
TRACKED_ATTRIBUTES = ("customer_category_name", "buying_group_name", "delivery_city_id")
INSERT_ONLY_COLUMNS = (
    *TRACKED_ATTRIBUTES,
    "delivery_city_name",
    "delivery_state_province",
    "scd_hash",
)
VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")
AUDIT_COLUMNS = ("loaded_run_id", "loaded_at")

# Staged columns that are ignored when comparing against the stored version.
_EXCLUDED_FROM_COMPARISON = (
    "effective_date",
    "customer_id",
    "delivery_city_name",
    "delivery_state_province",
)

# Maps each looked-up attribute to its join key in the extract.
_LOOKUP_KEYS = {
    "bill_to_customer_name": "bill_to_customer_id",
    "customer_category_name": "customer_category_id",
    "buying_group_name": "buying_group_id",
    "primary_contact_name": "primary_contact_person_id",
    "delivery_method_name": "delivery_method_id",
    "delivery_city_name": "delivery_city_id",
    "delivery_state_province": "delivery_city_id",
}


class HistoryError(ValueError):
    """Raised when an extract would give a customer version an end date before its start date."""


def stage_customers(
    sources: Sources, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return one row per customer and extract, with ids resolved to names and a hash of the tracked attributes.

    Lookups that neither the requested ``attributes`` nor the hash need are skipped.
    """
    staged = sources.clean_text(
        CUSTOMERS,
        [_LOOKUP_KEYS.get(name, name) for name in (*attributes, *TRACKED_ATTRIBUTES)],
    )
    for lookup_type in ("customer_category", "buying_group", "delivery_method"):
        if f"{lookup_type}_name" in (*attributes, *TRACKED_ATTRIBUTES):
            lookup_df = sources.codes(
                lookup_type, f"{lookup_type}_id", f"lookup_name AS {lookup_type}_name"
            )
            staged = lookup(staged, lookup_df, f"{lookup_type}_id")
    if "bill_to_customer_name" in attributes:
        bill_to_customers = sources.clean_text(CUSTOMERS, ["customer_name"]).selectExpr(
            "effective_date",
            "customer_id AS bill_to_customer_id",
            "customer_name AS bill_to_customer_name",
        )
        staged = lookup(
            staged, bill_to_customers, ["bill_to_customer_id", "effective_date"]
        )
    if "primary_contact_name" in attributes:
        contacts = sources.clean("people").selectExpr(
            "person_id AS primary_contact_person_id",
            "full_name AS primary_contact_name",
        )
        staged = lookup(staged, contacts, "primary_contact_person_id")
    city_exprs = alias_exprs(delivery_city_id="city_id", delivery_city_name="city_name")
    if "delivery_state_province" in attributes:
        cities = join_cities_to_states(sources).selectExpr(
            *city_exprs, "state_province_name AS delivery_state_province"
        )
        staged = lookup(staged, cities, "delivery_city_id")
    elif "delivery_city_name" in attributes:
        staged = lookup(
            staged, sources.clean("cities").selectExpr(*city_exprs), "delivery_city_id"
        )
    hash_input = ", '|', ".join(
        f"coalesce(CAST({column} AS STRING), '')" for column in TRACKED_ATTRIBUTES
    )
    return staged.fillna(
        {"customer_category_name": UNKNOWN, "buying_group_name": NOT_AVAILABLE}
    ).selectExpr(
        "effective_date",
        "customer_id",
        *attributes,
        f"md5(concat({hash_input})) AS scd_hash",
    )


def detect_changes(staged: DataFrame, extract_dates: Sequence[date]) -> DataFrame:
    """Classify the changes in each extract after the first, relative to the last extract containing the customer.

    ``change_type`` is ``new``, ``absent``, ``type_2`` for a tracked attribute or ``type_1`` for any other.
    """
    attributes = ", ".join(
        column
        for column in staged.columns
        if column not in ("effective_date", "customer_id")
    )
    window = "OVER (PARTITION BY customer_id ORDER BY effective_date)"
    compared = staged.selectExpr(
        "effective_date", "customer_id", f"struct({attributes}) AS row"
    ).selectExpr(
        "*", f"lag(row) {window} AS before", f"lead(effective_date) {window} AS back_on"
    )

    def build_change_struct(
        effective_date: str, change_type: str, old_hash: str, new_hash: str
    ) -> str:
        fields = alias_exprs(
            effective_date=effective_date,
            change_type=change_type,
            old_hash=old_hash,
            new_hash=new_hash,
        )
        return f"struct({', '.join(fields)})"

    change_type_expr = (
        f"CASE WHEN before IS NULL THEN IF(effective_date > {literal(min(extract_dates, default=None))}, 'new', NULL) "
        "WHEN before.scd_hash <> row.scd_hash THEN 'type_2' WHEN NOT before <=> row THEN 'type_1' END"
    )
    # Each row yields an entry for its own extract, plus an 'absent' entry per extract until the customer reappears.
    present_expr = build_change_struct(
        "effective_date", change_type_expr, "before.scd_hash", "row.scd_hash"
    )
    absent_expr = build_change_struct("day", "'absent'", "row.scd_hash", "string(NULL)")
    all_dates = f"array({', '.join(map(literal, extract_dates or [None]))})"
    absent_dates = f"filter({all_dates}, day -> day > effective_date AND (back_on IS NULL OR day < back_on))"
    return (
        compared.selectExpr(
            "customer_id",
            f"inline(array_append(transform({absent_dates}, day -> {absent_expr}), {present_expr}))",
        )
        .filter("change_type IS NOT NULL")
        .select("effective_date", "customer_id", "change_type", "old_hash", "new_hash")
    )


def with_effective_start_date(
    staged: DataFrame, first_extract_date: date | None
) -> DataFrame:
    """Replace ``effective_date`` with ``effective_start_date``, backdating the first extract to ``BEGINNING_OF_TIME``."""
    start_date_expr = f"IF(effective_date = {literal(first_extract_date)}, {literal(BEGINNING_OF_TIME)}, effective_date)"
    return staged.selectExpr(
        "* EXCEPT (effective_date)", f"{start_date_expr} AS effective_start_date"
    )


def _merge_staged_versions(
    history: DataFrame | None, staged: DataFrame, first_extract_date: date | None
) -> DataFrame:
    preserved_columns = ("customer_id", "effective_date", *INSERT_ONLY_COLUMNS)
    type_1_columns = [
        column for column in staged.columns if column not in preserved_columns
    ]
    return merge_versions(
        history,
        with_effective_start_date(staged, first_extract_date),
        "customer_id",
        type_1_columns,
    )


def _build_audit_columns(run: Run) -> dict[str, str]:
    return {
        "loaded_run_id": f"'{run.run_id}'",
        "loaded_at": f"TIMESTAMP'{run.started_at.isoformat()}'",
    }


def assign_surrogate_keys(
    versions: DataFrame, run: Run, number: Numbering, key_offset: int
) -> DataFrame:
    """Assign surrogate keys above ``key_offset``, ordered by start date and customer, and add the audit columns."""
    keyed = number(
        versions, "customer_key", ["effective_start_date", "customer_id"], key_offset
    )
    return keyed.selectExpr("*", *alias_exprs(**_build_audit_columns(run)))


def build_customer_versions(sources: Sources, attributes: Sequence[str]) -> DataFrame:
    """Build customer versions from all extracts, without surrogate keys or the Unknown member."""
    return _merge_staged_versions(
        None, stage_customers(sources, attributes), sources.first_extract_date
    )


def build_initial_history(
    staged: DataFrame,
    first_extract_date: date | None,
    run: Run,
    number: Numbering = dense_numbers,
) -> DataFrame:
    """Build a new customer dimension from any number of staged extracts in one pass.

    The extract dated ``first_extract_date`` is backdated to ``BEGINNING_OF_TIME``. The surrogate keys are
    the same as if the extracts had been merged one at a time.
    """
    return with_unknown_member(
        assign_surrogate_keys(
            _merge_staged_versions(None, staged, first_extract_date), run, number, 0
        ),
        "customer_key",
        customer_name=f"'{UNKNOWN}'",
        customer_category_name=f"'{UNKNOWN}'",
        buying_group_name=f"'{NOT_AVAILABLE}'",
        effective_start_date=literal(BEGINNING_OF_TIME),
        effective_end_date=literal(END_OF_TIME),
        is_current="true",
        **_build_audit_columns(run),
    )


def load_customers(
    table: StoredTable,
    staged: DataFrame,
    extract_dates: Sequence[date],
    run: Run,
    *,
    start_over: bool = False,
    is_full_extract: bool = True,
) -> None:
    """Merge the staged extracts for ``extract_dates`` into the stored history, or initialize it from them.

    Only customers that are new or differ from their current version are merged; if there are none, no rows are
    written. Stored versions keep their keys, run ids and load times. Raises :class:`HistoryError` if an extract is
    not later than the start of a version it would close. If ``is_full_extract`` is true, the latest extract date
    is recorded in the table metadata.
    """
    notes = {} if start_over else table.notes
    watermark = (
        {"last_extract": max(extract_dates).isoformat()}
        if is_full_extract and extract_dates
        else {}
    )
    if not notes.get("first_extract"):
        first_date = min(extract_dates, default=None)
        table.replace(
            build_initial_history(staged, first_date, run),
            first_extract=first_date and first_date.isoformat(),
            **watermark,
        )
        return
    history = table.read_parts()
    comparison_struct = f"struct({', '.join(name for name in staged.columns if name not in _EXCLUDED_FROM_COMPARISON)})"
    aligned_history = union_all([history, staged.limit(0)])
    current = aligned_history.filter("is_current").selectExpr(
        "customer_id", f"{comparison_struct} AS stored"
    )
    changed = lookup(
        staged,
        current,
        "customer_id",
        "left_anti",
        where=f"stored <=> {comparison_struct}",
    )
    updates, metrics = materialize_with_metrics(
        named_by(staged, changed, "customer_id") if extract_dates[1:] else changed,
        rows="count(*)",
    )
    if metrics["rows"]:
        affected_history = _resolve_inferred_members(
            named_by(history, updates, "customer_id"), updates
        )
        replace_customers(
            table,
            _merge_staged_versions(
                affected_history, updates, date.fromisoformat(notes["first_extract"])
            ),
            run,
            **watermark,
        )
    elif notes | watermark != notes:
        table.restore(table.version, **watermark)


def replace_customers(
    table: StoredTable, versions: DataFrame, run: Run, **notes: str
) -> None:
    """Replace the full history of the customers in ``versions``, rewriting only the affected files.

    Versions read from the table must include their ``FILE`` column. Those without a surrogate key get the next keys.
    """
    metric_exprs = dict(
        reversed="count_if(effective_end_date < effective_start_date)",
        files=f"collect_set({FILE})",
    )
    (versions, metrics), (max_key,) = run_concurrently(
        table.spark,
        lambda: materialize_with_metrics(versions, **metric_exprs),
        lambda: table.read().selectExpr("greatest(max(customer_key), 0)").first(),
    )
    if metrics["reversed"]:
        raise HistoryError(
            f"{metrics['reversed']} customer version(s) would end before they start: "
            "the extract is not later than the stored history"
        )
    stored = table.read_parts(metrics["files"])
    unaffected = stored.join(
        versions.select("customer_id"), "customer_id", "left_anti"
    ).select(*stored.columns)
    new_versions = versions.filter("customer_key IS NULL").drop(
        "customer_key", *AUDIT_COLUMNS
    )
    keyed = assign_surrogate_keys(new_versions, run, dense_numbers, max_key)
    merged = union_all([unaffected, versions.filter("customer_key IS NOT NULL"), keyed])
    table.replace_parts(merged.drop(FILE), metrics["files"], **notes)
    table.compact()


def _resolve_inferred_members(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Backfill each inferred member from its customer's earliest staged row, so that row creates no new version."""
    if "is_inferred" not in history.columns:
        return history
    attributes = [
        column
        for column in staged.columns
        if column not in ("customer_id", "effective_date")
    ]
    first_row_expr = (
        f"min_by(struct(effective_date, {', '.join(attributes)}), effective_date)"
    )
    backfill_exprs = {column: f"_first.{column}" for column in attributes}
    backfill_exprs.update(is_inferred="false", completed_on="_first.effective_date")
    return history.join(
        aggregate(staged, "customer_id", _first=first_row_expr), "customer_id"
    ).selectExpr(
        *(
            (
                f"IF(is_inferred, {backfill_exprs[name]}, {name}) AS {name}"
                if name in backfill_exprs
                else name
            )
            for name in history.columns
        )
    )
