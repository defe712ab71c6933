"""Star schema interface for reports and checks, backed by stored tables or derived from the sources on demand.

In addition to the two fact tables, a star exposes aggregates per invoice, order and product. Most reports need no
finer grain. The aggregates let them count invoices without ``DISTINCT`` and avoid skew: a product with a third of
all lines becomes a single row.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.measures import tax, total
from starloom.operators.frames import aggregate, sum_exprs
from starloom.operators.joins import named_by
from starloom.operators.numbering import Numbering, unique_numbers
from starloom.session import map_concurrently, run_concurrently
from starloom.sources.tables import Sources
from starloom.storage.scratch import COMPACT_PARQUET_OPTIONS, materialize
from starloom.warehouse import customers, dimensions, facts
from starloom.warehouse.catalog import BRIDGE, Warehouse
from starloom.warehouse.records import Run

_ORDERED_NET = "ordered_quantity * unit_price"

# Sum amounts from their operands so that lines that overflow a fact's derived columns are still included.
SALE_TOTALS = dict(
    invoice_lines="count(invoice_line_id)",
    quantity_sold="sum(quantity)",
    sales_excluding_tax=total("total_including_tax - tax_amount"),
    sales_including_tax=total("total_including_tax"),
    profit=total("profit"),
)
ORDER_TOTALS = dict(
    order_lines="count(order_line_id)",
    ordered_quantity="sum(ordered_quantity)",
    invoiced_quantity="sum(invoiced_quantity)",
    order_value_excluding_tax=total(_ORDERED_NET),
    order_value_including_tax=total(
        f"{_ORDERED_NET} + {tax(_ORDERED_NET, 'tax_rate')}"
    ),
    backordered_lines="count_if(backordered_quantity > 0)",
    backordered_quantity="sum(backordered_quantity)",
    unfulfilled_value_excluding_tax=total("backordered_quantity * unit_price"),
)
ITEM_TOTALS = ("quantity_sold", "sales_excluding_tax", "profit")
_PARTY_TOTALS = ("sales_excluding_tax", "profit")

# Selects a small subset of rows, such as the top N, using only their ids and totals.
Transform = Callable[[DataFrame], DataFrame]

_REPORTED_CUSTOMER_ATTRIBUTES = (
    "customer_name",
    *customers.TRACKED_ATTRIBUTES,
    "delivery_city_name",
)


def select_measures(measures: Mapping[str, str], *names: str) -> dict[str, str]:
    """Return the expressions for ``names``, skipping any that are not in ``measures``."""
    return {name: measures[name] for name in names if name in measures}


class Star(ABC):
    """A star schema with five dimensions, a bridge table and two fact tables."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return a dimension or the bridge table by name."""

    @abstractmethod
    def sales(self, *columns: str) -> DataFrame:
        """Select the given columns from the invoice-line fact table."""

    @abstractmethod
    def orders(self, *columns: str) -> DataFrame:
        """Select the given columns from the order-line fact table."""

    @abstractmethod
    def invoice_totals(self, *columns: str) -> DataFrame:
        """Return one row per ``invoice_id`` that has lines, with the requested header and ``SALE_TOTALS`` columns."""

    @abstractmethod
    def order_totals(self, *columns: str) -> DataFrame:
        """Return one row per ``order_id`` that has lines, with the requested header and ``ORDER_TOTALS`` columns."""

    @abstractmethod
    def item_totals(self) -> DataFrame:
        """Return one row of ``ITEM_TOTALS`` per ``stock_item_key`` that has sales."""

    def totals_per(self, key: str) -> DataFrame:
        """Aggregate ``invoices``, net sales and profit for each ``customer_key`` or ``city_key`` that has sales."""
        invoices_df = self.invoice_totals(key, *_PARTY_TOTALS)
        return aggregate(
            invoices_df, key, invoices="count(invoice_id)", **sum_exprs(*_PARTY_TOTALS)
        )

    def leading_orders(self, select_top: Transform, *columns: str) -> DataFrame:
        """Return the :meth:`order_totals` rows selected by ``select_top``."""
        return select_top(self.order_totals(*columns))


class StoredStar(Star):
    """A snapshot of the currently released warehouse tables, unaffected by later releases."""

    def __init__(self, warehouse: Warehouse, *, draft: bool = False):
        """If ``draft`` is set, read the latest table versions instead, so a load can validate its own output."""
        self._warehouse = warehouse
        self._released = None if draft else warehouse.released()
        self._shared_totals: dict[str, DataFrame] = {}
        self._sharing: dict[str, Lock] = {}

    def share_totals(self) -> None:
        """Enable caching: materialize each aggregate on first use and reuse it for later reports."""
        self._sharing = {
            grain: Lock() for grain in ("invoice", "order", "item", "party")
        }

    def dimension(self, name: str) -> DataFrame:
        return self._table(name)

    def sales(self, *columns: str) -> DataFrame:
        return self._table("fact_sale").selectExpr(*columns)

    def orders(self, *columns: str) -> DataFrame:
        return self._table("fact_order").selectExpr(*columns)

    def invoice_totals(self, *columns: str) -> DataFrame:
        return self._totals("invoice").selectExpr("invoice_id", *columns)

    def order_totals(self, *columns: str) -> DataFrame:
        return self._totals("order").selectExpr("order_id", *columns)

    def item_totals(self) -> DataFrame:
        return self._totals("item")

    def totals_per(self, key: str) -> DataFrame:
        if not self._sharing:
            return super().totals_per(key)
        return aggregate(
            self._totals("party"), key, **sum_exprs("invoices", *_PARTY_TOTALS)
        )

    def _table(self, name: str) -> DataFrame:
        version = (
            None if self._released is None else self._released.get(f"olap/{name}", 0)
        )
        return self._warehouse.table(name).read(version)

    def _totals(self, grain: str) -> DataFrame:
        if not self._sharing:
            return self._summed_up(grain)
        with self._sharing[grain]:
            if grain not in self._shared_totals:
                self._shared_totals[grain] = materialize(
                    self._summed_up(grain), **COMPACT_PARQUET_OPTIONS
                )
        return self._shared_totals[grain]

    def _summed_up(self, grain: str) -> DataFrame:
        if grain == "party":
            group_keys = ["customer_key", "city_key"]
            return aggregate(
                self._totals("invoice"),
                group_keys,
                invoices="count(invoice_id)",
                **sum_exprs(*_PARTY_TOTALS),
            )
        if grain == "invoice":
            return aggregate(
                self.sales("*"),
                ["invoice_id", *facts.INVOICE_HEADER_COLUMNS],
                **SALE_TOTALS,
            )
        if grain == "order":
            return aggregate(
                self.orders("*"),
                ["order_id", *facts.ORDER_HEADER_COLUMNS],
                **ORDER_TOTALS,
            )
        return aggregate(
            self.sales("*"),
            "stock_item_key",
            **select_measures(SALE_TOTALS, *ITEM_TOTALS),
        )


class DerivedStar(Star):
    """A star schema that queries the sources directly and lazily builds only the parts that are used.

    By default, its surrogate keys are valid only for the lifetime of this instance. The customer dimension
    contains only the attributes used in reports.
    """

    def __init__(self, sources: Sources, number: Numbering = unique_numbers):
        self.sources = sources
        self._number = number
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, source_dir: str) -> DerivedStar:
        """Create a star schema from a directory of source tables."""
        return cls(Sources.in_folder(spark, source_dir))

    def prepare(self, names: Collection[str]) -> None:
        """Build the given dimensions concurrently instead of sequentially on first use."""
        map_concurrently(
            self.sources.spark, self.dimension, sorted(set(names) - set(self._built))
        )

    def dimension(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def sales(self, *columns: str) -> DataFrame:
        return facts.sale_fact(self.sources, self._dimensions_for(columns), columns)

    def orders(self, *columns: str) -> DataFrame:
        return facts.order_fact(self.sources, self._dimensions_for(columns), columns)

    def invoice_totals(self, *columns: str) -> DataFrame:
        measures = select_measures(SALE_TOTALS, "invoice_lines", *columns)
        totals_df = aggregate(
            facts.build_sale_lines(self.sources), "invoice_id", **measures
        )
        headers_df = facts.invoice_headers(
            self.sources, self._dimensions_for(columns), columns
        )
        return facts.with_unknown_keys(
            totals_df.join(headers_df, "invoice_id", "left"), ["invoice_id", *columns]
        )

    def order_totals(self, *columns: str) -> DataFrame:
        return self._with_order_headers(
            self._summed_order_lines(columns), self.sources, columns
        )

    def leading_orders(self, select_top: Transform, *columns: str) -> DataFrame:
        top_orders_df = self._while_preparing(
            select_top(self._summed_order_lines(columns)), columns
        )
        matched_orders_df = named_by(
            self.sources.clean("sales_orders"), top_orders_df, "order_id"
        )
        return self._with_order_headers(
            top_orders_df,
            self.sources.with_staged(sales_orders=matched_orders_df),
            columns,
        )

    def item_totals(self) -> DataFrame:
        columns = ["stock_item_key", *ITEM_TOTALS]
        totals_df = aggregate(
            facts.build_sale_lines(self.sources),
            "stock_item_id",
            **select_measures(SALE_TOTALS, *ITEM_TOTALS),
        )
        joined_df = self._while_preparing(totals_df, columns).join(
            self.dimension("dim_stock_item"), "stock_item_id", "left"
        )
        return aggregate(
            facts.with_unknown_keys(joined_df, columns),
            "stock_item_key",
            **sum_exprs(*ITEM_TOTALS),
        )

    def _while_preparing(
        self, totals_df: DataFrame, columns: Collection[str]
    ) -> DataFrame:
        """Materialize a relatively small aggregate while concurrently building the dimensions for ``columns``."""
        materialized_df, _ = run_concurrently(
            self.sources.spark,
            lambda: materialize(totals_df),
            lambda: self._dimensions_for(columns),
        )
        return materialized_df

    def _summed_order_lines(self, columns: Collection[str]) -> DataFrame:
        measures = select_measures(ORDER_TOTALS, "order_lines", *columns)
        return aggregate(
            facts.order_lines(self.sources, columns), "order_id", **measures
        )

    def _with_order_headers(
        self, totals_df: DataFrame, sources: Sources, columns: Collection[str]
    ) -> DataFrame:
        headers_df = facts.order_headers(
            sources, self._dimensions_for(columns), columns
        )
        return facts.with_unknown_keys(
            totals_df.join(headers_df, "order_id", "left"), ["order_id", *columns]
        )

    def _dimensions_for(self, columns: Collection[str]) -> facts.Dimensions:
        self.prepare(
            [
                name
                for column in columns
                for name in facts.KEY_DIMENSIONS.get(column, ())
            ]
        )
        return self.dimension

    def _build(self, name: str) -> DataFrame:
        if name == "dim_customer":
            staged_df = customers.stage_customers(
                self.sources, _REPORTED_CUSTOMER_ATTRIBUTES
            )
            return customers.build_initial_history(
                staged_df, self.sources.first_extract_date, Run(), self._number
            )
        if name == BRIDGE:
            return dimensions.build_stock_item_group_bridge(
                self.sources, self.dimension("dim_stock_item")
            )
        return dimensions.build_dimension(name, self.sources, self._number)
