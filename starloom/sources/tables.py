"""Access to the source tables in raw, typed, or typed and deduplicated form."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.calendar import literal
from starloom.operators.joins import (
    fits_broadcast,
    frequent_keys,
    lookup,
    lookup_as_of,
    named_by,
    salt_hot_keys,
)
from starloom.session import configure
from starloom.sources.schema import CUSTOMERS, TABLES
from starloom.storage.sorted_table import SortedTable
from starloom.storage.table import FILE, StoredTable


def typed(df: DataFrame, table_name: str) -> DataFrame:
    """Parse each column of a source table into its target type."""
    return df.selectExpr(*map(TABLES[table_name].typed, TABLES[table_name].columns))


def deduplicate(df: DataFrame, table_name: str) -> DataFrame:
    """Drop duplicates by key. Partial aggregation reduces them before the shuffle, however many there are."""
    return (
        df.dropDuplicates(list(TABLES[table_name].key))
        if TABLES[table_name].has_repeats
        else df
    )


class Sources:
    """Lazy access to one set of source tables. Spark reads and cleans only the columns that a job uses."""

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        staged: Mapping[str, DataFrame] | None = None,
    ):
        """``read_table`` returns a raw table by name; ``staged`` holds tables that are already cleaned."""
        configure(spark)
        self.spark = spark
        self._read = read_table
        self._staged = dict(staged or {})
        self._sorted: dict[str, SortedTable] = {}
        self._frequent: dict[tuple[str, str], dict[int, float]] = {}
        self._raw: dict[str, DataFrame] = {}
        self._typed: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources that read each table from ``<folder>/<table>.parquet``."""

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(TABLES[name].delivered_schema).parquet(
                f"{folder}/{name}.parquet"
            )

        return cls(spark, read_table)

    def raw(self, name: str) -> DataFrame:
        """Return the raw table."""
        if name not in self._raw:
            self._raw[name] = self._read(name)
        return self._raw[name]

    def typed(self, name: str) -> DataFrame:
        """Return the typed table, including duplicates."""
        if name not in self._typed:
            self._typed[name] = typed(self.raw(name), name)
        return self._typed[name]

    def clean(self, name: str) -> DataFrame:
        """Return the typed, deduplicated table."""
        return (
            self._staged[name]
            if name in self._staged
            else deduplicate(self.typed(name), name)
        )

    def is_staged(self, name: str) -> bool:
        """Return whether a cleaned copy of the table is already staged."""
        return name in self._staged

    def clean_text(
        self, name: str, columns: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`clean`, but optimized for string-heavy data and limited to the key and any given ``columns``.

        Deduplicating strings by key forces a sort aggregate, while ``distinct`` needs only a hash aggregate.
        """
        table = TABLES[name]
        selected_columns = [
            column
            for column in table.columns
            if columns is None or column in (*table.key, *columns)
        ]
        return (
            self.raw(name)
            .selectExpr(*selected_columns)
            .distinct()
            .selectExpr(*map(table.typed, selected_columns))
        )

    def codes(self, list_name: str, id_alias: str, *columns: str) -> DataFrame:
        """Select the given column expressions from one code list, with its id aliased for use as a join key."""
        return (
            self.typed("lookups")
            .filter(f"list_name = '{list_name}'")
            .selectExpr(f"lookup_id AS {id_alias}", *columns)
        )

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy of these sources with the given raw tables replaced."""
        staged = {name: df for name, df in self._staged.items() if name not in tables}
        return Sources(
            self.spark,
            lambda name: tables[name] if name in tables else self.raw(name),
            staged,
        )

    def with_staged(self, **tables: DataFrame) -> Sources:
        """Return a copy of these sources that uses the given already cleaned tables."""
        sources = copy(self)
        sources._staged = {**self._staged, **tables}
        sources._sorted = {
            name: table for name, table in self._sorted.items() if name not in tables
        }
        sources._frequent = {
            cache_key: keys
            for cache_key, keys in self._frequent.items()
            if cache_key[0] not in tables
        }
        return sources

    def with_stored(self, **tables: StoredTable) -> Sources:
        """Like :meth:`with_staged`, but read the cleaned tables from storage."""
        sources = self.with_staged(
            **{name: table.read() for name, table in tables.items()}
        )
        sources._sorted |= {
            name: table
            for name, table in tables.items()
            if isinstance(table, SortedTable)
        }
        return sources

    def named_by(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the cleaned rows whose key is in ``keys_df``, using file pruning if a sorted copy exists."""
        if name in self._sorted:
            return self._sorted[name].find(keys_df).drop(FILE)
        return named_by(self.clean(name), keys_df, *TABLES[name].key)

    def frequent_keys(self, name: str, column: str) -> dict[int, float]:
        """Return the most frequent values of an id column, each mapped to its fraction of the table's rows."""
        if (name, column) not in self._frequent:
            df = self._staged[name] if name in self._staged else self.raw(name)
            self._frequent[name, column] = frequent_keys(df, column)
        return self._frequent[name, column]

    def look_up(
        self,
        name: str,
        df: DataFrame,
        lookup_df: DataFrame,
        join_key: str,
        how: str = "left",
        *,
        as_of: str | None = None,
        sized_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df``, derived from the source table ``name``, to ``lookup_df`` on ``join_key``.

        If ``lookup_df`` is too large to broadcast, hot keys are salted and null keys are spread across partitions,
        regardless of session config. Spark cannot estimate the size of a join result, so if ``lookup_df`` is one,
        pass the input that supplies its rows as ``sized_like``. With ``as_of``, perform a point-in-time left join
        to the version that was valid on that date.
        """
        join_args = df, lookup_df, join_key
        if not fits_broadcast(lookup_df if sized_like is None else sized_like):
            join_args = salt_hot_keys(
                *join_args, self.frequent_keys(name, join_key), *TABLES[name].key
            )
        return (
            lookup_as_of(*join_args, as_of) if as_of else lookup(*join_args, how)
        ).drop("_salt")

    @cached_property
    def extract_dates(self) -> list[date]:
        """The effective dates of the customer extracts, earliest first; at most one per day."""
        return sorted(
            day
            for (day,) in self.raw(CUSTOMERS)
            .selectExpr("effective_date")
            .distinct()
            .collect()
        )

    @property
    def first_extract_date(self) -> date | None:
        """The date of the earliest extract, which starts the customer history."""
        return min(self.extract_dates, default=None)

    @property
    def last_extract_date(self) -> date | None:
        """The date of the latest extract, which is the current customer snapshot."""
        return max(self.extract_dates, default=None)

    def only_first_extract(self) -> Sources:
        """Return these sources with only the earliest customer extract, as at the initial load."""
        return self.only_extracts(self.first_extract_date)

    def only_last_extract(self) -> Sources:
        """Return these sources with only the latest customer extract."""
        return self.only_extracts(self.last_extract_date)

    def only_extracts(self, *dates: date | None) -> Sources:
        """Return these sources with the customer extracts filtered to the given dates."""
        dates_sql = ", ".join(map(literal, dates or [None]))
        sources = self.replacing(
            **{
                CUSTOMERS: self.raw(CUSTOMERS).filter(
                    f"effective_date IN ({dates_sql})"
                )
            }
        )
        sources.extract_dates = [day for day in self.extract_dates if day in dates]
        return sources
