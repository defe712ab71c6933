"""Data quality jobs for a directory of source tables and the star schema built from them.

Each check returns its name, table, severity, failed row count and status. The status is ``PASS`` on success, ``FAIL``
for a critical failure and ``WARN`` for any other failure. ``INFO`` checks only report counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import union_all
from starloom.operators.numbering import dense_numbers
from starloom.quality import audit, batches, keys, profile, rules
from starloom.quality.checks import read_check_results
from starloom.quality.gates import check_sources, check_star
from starloom.session import map_concurrently
from starloom.sources import line_files
from starloom.sources.schema import CHANGES, TRANSACTIONS
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize
from starloom.warehouse.build import build_star
from starloom.warehouse.catalog import COUNTED_TABLES, DIMENSIONS, Warehouse
from starloom.warehouse.records import Run
from starloom.warehouse.star import DerivedStar

# The day after the extract was taken. Orders and invoices after this date are considered future-dated.
EXTRACT_AS_OF_DATE = date(2017, 7, 1)


def source_file_validation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate that each delivery has all expected files and columns before anything is loaded.

    Also writes one message per failed delivery, listing all its errors, to the staging table ``delivery_failures``.
    """
    statuses_df = materialize(
        line_files.get_file_statuses(
            Sources.in_folder(spark, source_dir).raw("extract_lines")
        )
    )
    Warehouse(spark, warehouse_dir).staging("delivery_failures").replace(
        line_files.build_failure_messages(statuses_df)
    )
    return statuses_df


def cleaning_loss_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing, unparseable and parseable values per typed column of the orders, invoices and their lines."""
    sources = Sources.in_folder(spark, source_dir)
    return union_all(
        profile.profile_cleaning_losses(sources, table) for table in TRANSACTIONS
    )


def dq_calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values before, within and after the calendar range for each column used as a fact date key."""
    sources = Sources.in_folder(spark, source_dir)
    return union_all(
        profile.profile_calendar_coverage(sources, table)
        for table in ("sales_orders", "invoices")
    )


def dq_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the 17 source tables and code lists for null and duplicate keys, using the latest customer extract."""
    return keys.primary_key_checks(
        Sources.in_folder(spark, source_dir).only_last_extract()
    )


def dq_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned rows for the 18 foreign key relationships between source tables."""
    return keys.foreign_key_checks(
        Sources.in_folder(spark, source_dir).only_last_extract()
    )


def dq_missing_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the missing parent ids of orphaned rows, which the source system must supply to pass the quality gate."""
    return keys.missing_parents(
        Sources.in_folder(spark, source_dir).only_last_extract()
    )


def dq_business_rules(
    spark: SparkSession, source_dir: str, today: date = EXTRACT_AS_OF_DATE
) -> DataFrame:
    """Count the rows that violate each of the ten business rules on quantities, prices and dates."""
    return rules.rule_checks(Sources.in_folder(spark, source_dir), today)


def dq_rule_violations(
    spark: SparkSession, source_dir: str, today: date = EXTRACT_AS_OF_DATE
) -> DataFrame:
    """Return the ids of the rows that triggered business rule warnings, for manual review."""
    return rules.rule_violations(Sources.in_folder(spark, source_dir), today)


def source_validation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    today: date = EXTRACT_AS_OF_DATE,
) -> DataFrame:
    """Run all key and business rule checks on the sources, store the results and report whether a load can proceed."""
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run()
    validation_result = check_sources(
        warehouse, Sources.in_folder(spark, source_dir).only_last_extract(), run, today
    )
    return read_check_results(warehouse.records, run, validation_result)


def dq_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that dimension keys are unique and the customer history is complete, with no overlaps or gaps."""
    star = DerivedStar(Sources.in_folder(spark, source_dir), dense_numbers)
    star.prepare(DIMENSIONS)
    return union_all(audit.dimension_checks(star, star.sources))


def dq_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the row counts and totals of both fact tables with their sources.

    Also checks that each fact row references the customer version in effect on its date.
    """
    star = DerivedStar.in_folder(spark, source_dir)
    star.prepare(["dim_customer"])

    def reconcile(fact_audit: audit.FactAudit) -> DataFrame:
        fact_df = materialize(fact_audit.rows(star, fact_audit.reconciled_columns))
        return union_all(
            audit.reconciliation_checks(fact_audit, fact_df, star, star.sources)
        )

    return union_all(map_concurrently(spark, reconcile, audit.FACT_AUDITS))


def dq_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the fact rows that reference an Unknown member, per dimension key."""
    star = DerivedStar.in_folder(spark, source_dir)
    return union_all(
        audit.unknown_member_checks(fact_audit, star)
        for fact_audit in audit.FACT_AUDITS
    )


def warehouse_final_checks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the star schema, audit it against its sources, record the results and flag whether it is fit for reporting."""
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run()
    sources = build_star(
        warehouse, Sources.in_folder(spark, source_dir), run, COUNTED_TABLES
    )
    return read_check_results(
        warehouse.records, run, check_star(warehouse, sources, run)
    )


def dq_batch_thresholds(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count and record the invalid changes in each hourly batch, failing batches with an error rate above 10%."""
    sources = Sources.in_folder(spark, source_dir)
    quality_df = materialize(
        batches.compute_batch_quality(sources.clean(CHANGES), sources).drop("changes")
    )
    batches.record_batch_quality(
        Warehouse(spark, warehouse_dir).records, Run(), quality_df
    )
    return quality_df
