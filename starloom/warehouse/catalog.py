"""The warehouse catalog: table locations and the versions visible to readers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.session import configure
from starloom.sources.tables import Sources
from starloom.storage.folder import Folder, Journal
from starloom.storage.scratch import generate_shared_path
from starloom.storage.sorted_table import ROWS_PER_FILE, SortedTable
from starloom.storage.table import StoredTable
from starloom.warehouse.facts import INVOICE_MONTH, ORDER_MONTH
from starloom.warehouse.records import Run, RunRecords

DIMENSIONS = ("dim_customer", "dim_stock_item", "dim_city", "dim_employee", "dim_date")
BRIDGE = "bridge_stock_item_group"
FACTS = ("fact_order", "fact_sale")
COUNTED_TABLES = (*DIMENSIONS, *FACTS)
STAR_TABLES = (*DIMENSIONS, BRIDGE, *FACTS)

FACT_PARTITIONS = {"fact_order": ORDER_MONTH, "fact_sale": INVOICE_MONTH}

ACCEPTED_CHANGES = "accepted_line_changes"

# Sort keys for the tables that incremental jobs use for row lookups or updates.
_SORT_KEYS = {
    "olap/fact_order": "order_id",
    "olap/fact_sale": "invoice_line_id",
    f"staging/{ACCEPTED_CHANGES}": "invoice_line_id",
    "staging/invoices": "invoice_id",
    "staging/monthly_sales_lines": "invoice_line_id",
    "staging/sales_orders": "order_id",
    "staging/streamed_customers": "customer_id",
}
SALE_FILE_TOTALS = {
    "priced_rows": "count(total_including_tax)",
    "sales": "sum(total_including_tax)",
}


class Warehouse:
    """A warehouse directory containing four schemas.

    ``oltp`` holds the raw sources, ``staging`` cleaned copies and the intermediate tables of incremental
    jobs, ``olap`` the star schema, and ``etl`` the run records. Exports go to ``evidence``.

    Readers of the star schema see the latest *release*, a consistent snapshot of table versions. Anything a job
    writes after that is a draft until the job releases it.
    """

    SCHEMAS = ("oltp", "staging", "olap", "etl")

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        """Open the warehouse at ``root``, which defaults to a new directory in the cluster's shared storage.

        ``rows_per_file`` caps the size of fact table files, and so how much data a single-line update rewrites.
        """
        configure(spark)
        self.spark = spark
        self.root = root or generate_shared_path(spark, "warehouse")
        self.records = RunRecords(spark, f"{self.root}/etl")
        self._rows_per_file = rows_per_file
        self._folder = Folder(spark, self.root)
        self._releases = Journal(spark, f"{self.root}/etl/releases")
        self._tables: dict[str, StoredTable] = {}

    def create_schemas(self) -> None:
        """Create any schemas that do not exist yet."""
        for schema in self.SCHEMAS:
            self._folder.create(schema)

    def source(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a table in the ``oltp`` schema."""
        return self._table(f"oltp/{name}", partition_by)

    def staging(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a table in the ``staging`` schema."""
        return self._table(f"staging/{name}", partition_by)

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a table in the ``olap`` schema, including drafts. Fact tables are always partitioned by month."""
        return self._table(f"olap/{name}", FACT_PARTITIONS.get(name, partition_by))

    def tables_in(self, schema: str) -> dict[str, DataFrame]:
        """Return the tables in ``oltp``, ``staging`` or ``olap`` by name, at the versions visible to readers."""
        versions = {f"olap/{name}": 0 for name in STAR_TABLES} | self.released()
        visible_tables = {}
        for name in self._folder.names(schema):
            full_name = f"{schema}/{name}"
            table = self._tables.get(full_name) or self._table(full_name, None)
            version = versions.get(full_name)
            if table.manifest(version).schema:
                visible_tables[name] = table.read(version)
        return visible_tables

    def sources(self) -> Sources:
        """Return the ingested source tables."""
        return Sources(self.spark, lambda name: self.source(name).read())

    def released(self) -> dict[str, int]:
        """Return the version of each table in the latest release, keyed by ``schema/name``."""
        return self._releases.entry(self._releases.length)

    def released_version(self, table: StoredTable) -> int:
        """Return the table's version in the latest release, or 0 if it has not been released."""
        return self.released().get(self._name_of(table), 0)

    def release(self, *tables: StoredTable) -> None:
        """Atomically publish the latest versions of the given tables, skipping any that do not exist."""
        release_number = self._releases.length
        versions = {
            self._name_of(table): table.version for table in tables if table.exists()
        }
        self._releases.add(
            release_number + 1, self._releases.entry(release_number) | versions
        )

    def drop_drafts(self, *tables: StoredTable) -> None:
        """Roll back the given tables to their released versions."""
        for table in tables:
            if table.exists() and table.version != (
                released_version := self.released_version(table)
            ):
                table.restore(released_version)

    @contextmanager
    def updating(self, *tables: StoredTable) -> Iterator[None]:
        """Update the given tables as one transaction: start from their released versions and release on success."""
        self.drop_drafts(*tables)
        yield
        self.release(*tables)

    def evidence_folder(self, run: Run) -> str:
        """Return the export directory for a run's reports and records."""
        return f"{self.root}/evidence/{run.run_id}"

    def stream_progress_folder(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/etl/streams/{name}"

    def _name_of(self, table: StoredTable) -> str:
        return table.path.removeprefix(f"{self.root}/")

    def _table(self, name: str, partition_by: str | None) -> StoredTable:
        path = f"{self.root}/{name}"
        table = self._tables.get(name)
        if table is None or table.partition_by != partition_by:
            if name in _SORT_KEYS:
                file_totals = SALE_FILE_TOTALS if name == "olap/fact_sale" else None
                table = SortedTable(
                    self.spark,
                    path,
                    _SORT_KEYS[name],
                    partition_by,
                    file_totals,
                    self._rows_per_file,
                )
            else:
                table = StoredTable(self.spark, path, partition_by)
            self._tables[name] = table
        return table
