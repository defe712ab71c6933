"""Hourly refresh: land changes, hold batches that fail quality checks, merge the rest and record the outcomes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from starloom.incremental import feed, sale_fact
from starloom.operators.frames import aggregate, create_literal_df
from starloom.quality.batches import compute_batch_quality, record_batch_quality
from starloom.sources.schema import CHANGES, TABLES
from starloom.sources.tables import Sources, typed
from starloom.storage.scratch import materialize, short_lived_scratch
from starloom.storage.table import StoredTable
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import INCREMENTAL_LOAD, Run

MERGED = "merged"
HELD = "held"

_OUTCOME_SCHEMA = "batch_id bigint, outcome string, changes bigint, fact_rows bigint, sales_including_tax decimal(38,2)"


def _outcomes_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.staging("batch_outcomes")


def read_batch_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each batch's latest outcome (held or merged), with the resulting fact row count and sales total."""
    outcomes_table = _outcomes_table(warehouse)
    version = warehouse.released_version(outcomes_table)
    outcomes = (
        outcomes_table.read(version)
        if version
        else create_literal_df(warehouse.spark, [], _OUTCOME_SCHEMA)
    )
    latest = aggregate(
        outcomes,
        "batch_id",
        last=f"max_by(struct({', '.join(outcomes.columns)}), changes)",
    )
    return latest.select("last.*")


def refresh(
    warehouse: Warehouse,
    sources: Sources,
    changes: DataFrame,
    max_batches: int | None = None,
    batches_per_merge: int = 1,
) -> list[int]:
    """Land ``changes``, process up to ``max_batches`` of their pending batches in order, and return those batch IDs.

    A batch is pending if it has a change not covered by a recorded outcome. Out-of-order batches are therefore
    picked up, and a batch that receives a late-arriving change is revalidated in full. Its previously merged changes
    are not rolled back. Each merge is released atomically with its outcomes, so an interrupted run neither loses nor
    reapplies changes.

    To catch up after an outage, increase ``batches_per_merge``. Batches are still validated individually, but the
    fact table is written once per merge, so only the last batch of each merge has totals.
    """
    delivered_ids = feed.batch_ids(changes)
    feed.land_changes(warehouse, changes, delivered_ids)
    landed_counts = aggregate(
        _read_landed_changes(warehouse, delivered_ids), "batch_id", changes="count(*)"
    )
    pending_ids = feed.batch_ids(
        landed_counts.join(
            read_batch_outcomes(warehouse), landed_counts.columns, "left_anti"
        )
    )[:max_batches]
    if pending_ids:
        run = Run(INCREMENTAL_LOAD)
        quality = materialize(
            compute_batch_quality(_read_landed_changes(warehouse, pending_ids), sources)
        )
        record_batch_quality(warehouse.records, run, quality)
        with short_lived_scratch(warehouse.spark):
            _merge_batch_groups(
                warehouse,
                sources,
                list(batched(sorted(quality.collect()), batches_per_merge)),
                run,
            )
    return pending_ids


def _read_landed_changes(warehouse: Warehouse, batch_ids: Collection[int]) -> DataFrame:
    return typed(feed.landing_table(warehouse).read_partitions(batch_ids), CHANGES)


def _get_accepted_batch_ids(quality_results: Sequence[Row]) -> list[int]:
    return [result.batch_id for result in quality_results if result.status != "FAIL"]


def _merge_batch_groups(
    warehouse: Warehouse, sources: Sources, groups: Sequence[Sequence[Row]], run: Run
) -> None:
    """Merge each group of quality-checked batches.

    Groups are prepared together. If another job releases between merges, the remaining groups are prepared again.
    """
    prepared = last_release = None
    for index, quality_results in enumerate(groups):
        if warehouse.released() != last_release:
            prepared = _prepare_merges(warehouse, sources, groups[index:])
        with short_lived_scratch(warehouse.spark):
            _merge_and_record(warehouse, prepared, quality_results, run)
        last_release = warehouse.released()


def _prepare_merges(
    warehouse: Warehouse, sources: Sources, groups: Sequence[Sequence[Row]]
) -> sale_fact.PreparedMerges | None:
    """Prepare merges for the accepted batches, if any, using each group's last batch ID as its merge number."""
    merge_no_by_batch = {
        batch_id: group[-1].batch_id
        for group in groups
        for batch_id in _get_accepted_batch_ids(group)
    }
    if not merge_no_by_batch:
        return None
    merge_no_lookup = create_literal_df(
        warehouse.spark,
        merge_no_by_batch.items(),
        f"batch_id bigint, {sale_fact.MERGE_NO} bigint",
    )
    changes = _read_landed_changes(warehouse, merge_no_by_batch).join(
        broadcast(merge_no_lookup), "batch_id"
    )
    return sale_fact.PreparedMerges(
        warehouse, sources, changes.select(*TABLES[CHANGES].columns, sale_fact.MERGE_NO)
    )


def _merge_and_record(
    warehouse: Warehouse,
    prepared: sale_fact.PreparedMerges | None,
    quality_results: Sequence[Row],
    run: Run,
) -> None:
    accepted_ids = _get_accepted_batch_ids(quality_results)
    with warehouse.updating(
        *sale_fact.get_merge_targets(warehouse), _outcomes_table(warehouse)
    ):
        if accepted_ids:
            prepared.draft(quality_results[-1].batch_id, run)
        fact_totals = warehouse.table("fact_sale").totals()
        totals_by_batch = {
            quality_results[-1].batch_id: (
                int(fact_totals["rows"]),
                fact_totals["sales"] if fact_totals["priced_rows"] else None,
            )
        }
        outcomes = [
            (
                batch_id,
                MERGED if batch_id in accepted_ids else HELD,
                change_count,
                *totals_by_batch.get(batch_id, (None, None)),
            )
            for batch_id, change_count, *_ in quality_results
        ]
        _outcomes_table(warehouse).append(
            create_literal_df(warehouse.spark, outcomes, _OUTCOME_SCHEMA).coalesce(1)
        )
