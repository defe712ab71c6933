"""Load, refresh and query a sales warehouse. The exit status is 1 if a load stops or a command is refused."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from starloom.incremental import hourly, sale_fact
from starloom.operators.frames import in_predicate
from starloom.plans.load import LoadError, WarehouseLoad
from starloom.plans.outcomes import load_summary, run_history
from starloom.plans.rehearsal import CUTOFF, write_change_batch
from starloom.reports.export import REPORTS
from starloom.session import build_session
from starloom.sources.deliveries import FileDelivery, TableDelivery
from starloom.streaming.jobs import STREAMS
from starloom.warehouse.build import stage_transactions
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import INCREMENTAL_LOAD, INITIAL_LOAD
from starloom.warehouse.star import StoredStar
from starloom.warehouse.views import register_parsers, register_views

log = logging.getLogger("starloom")

Command = Callable[[Warehouse, argparse.Namespace], None]


def load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run an initial or an incremental load."""
    delivery = None
    if options.files:
        delivery = FileDelivery(
            warehouse.spark, *options.files, complete=options.complete
        )
    elif options.tables:
        delivery = TableDelivery(warehouse.spark, options.tables)
    run = WarehouseLoad(
        warehouse,
        delivery,
        options.number,
        options.effective_date,
        skip_ingest=options.skip_ingest,
        enforce_gate=options.gate == "enforce",
        infer_customers=options.infer_customers,
        today=options.today,
    ).execute()
    log.info(
        "run %s succeeded; its reports and records are in %s",
        run.run_id,
        warehouse.evidence_folder(run),
    )
    load_summary(warehouse, run).show(options.rows, truncate=False)


def rehearse(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the ingested customers with fourteen known changes, as input for a trial incremental load."""
    write_change_batch(warehouse.sources(), options.folder, options.cutoff).show(
        options.rows, truncate=False
    )


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Check the waiting batches of invoice-line changes and merge the acceptable ones into the facts."""
    changes = warehouse.spark.read.parquet(options.changes)
    sources = stage_transactions(warehouse)
    batches = hourly.refresh(
        warehouse, sources, changes, options.max_batches, options.batches_per_merge
    )
    outcomes = hourly.read_batch_outcomes(warehouse).filter(
        in_predicate("batch_id", batches)
    )
    outcomes.orderBy("batch_id").show(options.rows, truncate=False)


def backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Key the sales of a range of invoice dates anew, leaving other months alone."""
    months = sale_fact.backfill(
        warehouse, stage_transactions(warehouse), options.first_day, options.last_day
    )
    outcome = sale_fact.summarize_backfill(warehouse, months).filter("is_backfilled")
    outcome.orderBy("calendar_month").show(options.rows, truncate=False)


def stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a stream over the files that have arrived in an inbox, or keep it running."""
    trigger = {"processingTime": options.every} if options.every else None
    STREAMS[options.name](warehouse, options.inbox, trigger).awaitTermination()


def report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show one of the standard reports."""
    REPORTS[options.name](StoredStar(warehouse)).show(options.rows, truncate=False)


def sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the result of a SQL query over the warehouse's tables."""
    register_views(warehouse)
    register_parsers(warehouse.spark)
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)


def history(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show how long the steps of past loads took and what their checks found."""
    run_history(warehouse.records).show(options.rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        arguments.add_argument("warehouse", help="the warehouse's folder")
        arguments.add_argument(
            "--rows",
            type=int,
            default=100,
            help="how many rows to print (default: %(default)s)",
        )
        arguments.set_defaults(command=command)
        return arguments

    day = date.fromisoformat
    arguments = add(load)
    origin = arguments.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--files",
        nargs="+",
        metavar="FOLDER",
        help="delimited extracts; earlier folders take over",
    )
    origin.add_argument(
        "--tables", metavar="FOLDER", help="source tables stored as Parquet"
    )
    origin.add_argument(
        "--skip-ingest",
        action="store_true",
        help="work on the sources that were ingested before",
    )
    arguments.add_argument(
        "--number",
        type=int,
        choices=(INITIAL_LOAD, INCREMENTAL_LOAD),
        default=INITIAL_LOAD,
        help="1 starts the customer history afresh, 2 merges a new customer extract into it (default: %(default)s)",
    )
    arguments.add_argument(
        "--effective-date",
        type=day,
        help="the day from which the customer extract counts",
    )
    arguments.add_argument(
        "--gate",
        choices=("enforce", "record"),
        default="enforce",
        help="whether failed critical checks stop the load or are only recorded (default: %(default)s)",
    )
    arguments.add_argument(
        "--complete",
        action="store_true",
        help="refuse a delivery that lacks any of the 29 files",
    )
    arguments.add_argument(
        "--infer-customers",
        action="store_true",
        help="add placeholders for early invoices",
    )
    arguments.add_argument(
        "--today", type=day, help="the last plausible order or invoice date"
    )

    arguments = add(rehearse)
    arguments.add_argument(
        "folder", help="a new folder for the changed extract and its change log"
    )
    arguments.add_argument(
        "--cutoff",
        type=day,
        default=CUTOFF,
        help="the day of the changes (default: %(default)s)",
    )

    arguments = add(refresh)
    arguments.add_argument("changes", help="the change feed, stored as Parquet")
    arguments.add_argument(
        "--max-batches", type=int, help="leave any further batches to the next run"
    )
    arguments.add_argument(
        "--batches-per-merge",
        type=int,
        default=1,
        help="more than one catches up faster",
    )

    arguments = add(backfill)
    arguments.add_argument("first_day", type=day)
    arguments.add_argument("last_day", type=day)

    arguments = add(stream)
    arguments.add_argument(
        "name", choices=STREAMS, metavar="name", help="one of: %(choices)s"
    )
    arguments.add_argument(
        "inbox", help="a folder with one subfolder of Parquet files per source table"
    )
    arguments.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep looking for new files, as in '1 minute'",
    )

    add(report).add_argument(
        "name", choices=REPORTS, metavar="name", help="one of: %(choices)s"
    )
    add(sql).add_argument("query")
    add(history)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(Warehouse(build_session(), options.warehouse), options)
    except (LoadError, sale_fact.MergeError, ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
