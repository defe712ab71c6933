"""Tables whose files each cover one key range, so small lookups and upserts touch only a few files."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.operators.frames import aggregate, union_all
from starloom.operators.joins import lookup, named_by
from starloom.storage.scratch import NO_SUCCESS_MARKER, materialize
from starloom.storage.table import FILE, MERGED_AT_ONCE, Manifest, Parts, StoredTable

ROWS_PER_FILE = 4_000_000

# Lookup keys are collected to the driver as ranges, at most this many per table file.
_RANGES_PER_FILE = 8

# A delete rewrites a file if it has too few live rows, too high a ratio of deleted rows, or too many delete files.
_MIN_LIVE_ROWS = 10_000
_MAX_REMOVED_RATIO = 1 / 3
_MAX_REMOVALS = 32

_WRITE_DIR_EXPR = f"substring_index({FILE}, '/', 1) AS _write"


class SortedTable(StoredTable):
    """A table sorted by an integer ``key`` within each partition.

    The manifest stores each file's min and max key, its row count (``rows``), and the named ``totals``, which are
    additive SQL aggregates. These statistics are computed from the written file. Small deletes from a large file are
    merge-on-read: the keys go to a delete file that readers apply, and their totals are subtracted from the file's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        partition_by: str | None = None,
        totals: Mapping[str, str] | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(spark, path, partition_by)
        self.key = key
        self.rows_per_file = rows_per_file
        self._totals = {"rows": "count(*)", **(totals or {})}

    def totals(self, version: int | None = None) -> dict[str, Decimal]:
        """Return table-level totals from the manifest, without scanning the data."""
        file_stats = self.manifest(version).parts.values()
        return {
            name: sum((Decimal(stats[name] or 0) for stats in file_stats), Decimal(0))
            for name in self._totals
        }

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, with their ``FILE``. Files are pruned by key range."""
        manifest = self.manifest()
        files = self._in_range(manifest.parts, keys_df)
        return self._present(
            self._rows_in(files, manifest.schema, with_file=True),
            keys_df,
            manifest,
            files,
        )

    def finder(
        self, keys_df: DataFrame, *columns: str
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a :meth:`find` function for subsets of ``keys_df`` that selects the key, ``columns`` and ``FILE``.

        Matches for all keys are prefetched once from the current files. Each call scans only table files added since.
        """
        output_columns = [self.key, *columns, FILE]
        initial_files = set(self.manifest().parts)
        if not initial_files:
            return lambda batch_keys_df: self.find(batch_keys_df).select(
                *output_columns
            )
        prefetched_df = materialize(self.find(keys_df).select(*output_columns))

        def find_batch(batch_keys_df: DataFrame) -> DataFrame:
            manifest = self.manifest()
            new_files = self._in_range(
                {
                    part: manifest.parts[part]
                    for part in manifest.parts.keys() - initial_files
                },
                batch_keys_df,
            )
            retained_df = prefetched_df.filter(
                ~col(FILE).isin(sorted(initial_files - manifest.parts.keys()))
            )
            df = retained_df.unionByName(
                self._rows_in(new_files, manifest.schema, with_file=True).select(
                    *output_columns
                )
            )
            return self._present(
                df,
                batch_keys_df,
                manifest,
                [*new_files, *(initial_files & manifest.parts.keys())],
            )

        return find_batch

    def upsert(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        matched_df: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Delete the rows whose key is in ``keys_df`` and insert ``df``, touching only the affected files.

        ``matched_df`` is the materialized result of :meth:`find` for the keys, with at least the key, ``FILE`` and
        the columns the totals need. Earlier small writes are also compacted once a partition has accumulated
        enough of them.
        """
        if not self.exists():
            self.replace(df, **metadata)
            return
        if matched_df is None:
            matched_df = materialize(self.find(keys_df))
        manifest = self.manifest()
        updated_parts = self._after_removing(matched_df, manifest)
        parts = manifest.parts | updated_parts
        files_to_rewrite = self._crowding(parts) | {
            part for part, stats in updated_parts.items() if _needs_compaction(stats)
        }
        if retained_files := updated_parts.keys() - files_to_rewrite:
            delete_id = self._list_removal(matched_df)
            parts |= {
                part: updated_parts[part]
                | {"removals": [*updated_parts[part].get("removals", ()), delete_id]}
                for part in retained_files
            }
        existing_df = self._rows_of(manifest, files_to_rewrite)
        unchanged_df = existing_df.join(
            keys_df.select(self.key), self.key, "left_anti"
        ).select(*existing_df.columns)
        self.replace_parts(
            union_all([unchanged_df, df]), files_to_rewrite, parts, **metadata
        )

    def _in_range(self, parts: Parts, keys_df: DataFrame) -> list[str]:
        """Return the files whose key range may contain a key from ``keys_df``."""
        files = {
            part: stats for part, stats in parts.items() if stats["low"] is not None
        }
        if len(files) <= 1:
            return list(files)
        min_key = min(stats["low"] for stats in files.values())
        max_key = max(stats["high"] for stats in files.values())
        bucket_width = (max_key - min_key) // (_RANGES_PER_FILE * len(files)) + 1
        bucketed_df = keys_df.filter(
            f"{self.key} BETWEEN {min_key}L AND {max_key}L"
        ).selectExpr(self.key, f"{self.key} div {bucket_width}L AS cell")
        key_ranges = sorted(
            aggregate(
                bucketed_df, "cell", low=f"min({self.key})", high=f"max({self.key})"
            ).collect()
        )

        def overlaps_key_ranges(stats: dict[str, Any]) -> bool:
            index = bisect_left(
                key_ranges, stats["low"], key=lambda key_range: key_range.high
            )
            return index < len(key_ranges) and key_ranges[index].low <= stats["high"]

        return [part for part, stats in files.items() if overlaps_key_ranges(stats)]

    def _present(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        manifest: Manifest,
        files: Collection[str],
    ) -> DataFrame:
        """Filter ``df``, read from ``files``, to the rows that match ``keys_df`` and have not been deleted."""
        matched_df = named_by(df, keys_df, self.key)
        deletes_df = self._removed_from(manifest, files)
        return (
            matched_df
            if deletes_df is None
            else self._without(matched_df, named_by(deletes_df, keys_df, self.key))
        )

    def _crowding(self, parts: Parts) -> set[str]:
        """Return the files from small writes, in partitions that have enough small writes to compact.

        Count writes rather than files: many tasks produce many small files, and compaction would produce just as many.
        """
        write_by_file = {
            part: (part.partition("/")[0], self._partition_of(part)) for part in parts
        }
        row_counts = Counter()
        for part, write in write_by_file.items():
            row_counts[write] += int(parts[part]["rows"])
        small_writes = {
            write
            for write, row_count in row_counts.items()
            if 16 * row_count < self.rows_per_file
        }
        write_counts = Counter(partition for _, partition in small_writes)
        return {
            part
            for part, write in write_by_file.items()
            if write in small_writes and write_counts[write[1]] >= MERGED_AT_ONCE
        }

    def _after_removing(self, matched_df: DataFrame, manifest: Manifest) -> Parts:
        """Return each affected file's statistics after subtracting the rows in ``matched_df``."""
        updated_parts = {}
        for deleted in aggregate(matched_df, FILE, **self._totals).collect():
            stats = manifest.parts[deleted[FILE]]
            live_totals = {
                name: str(Decimal(stats[name] or 0) - Decimal(deleted[name] or 0))
                for name in self._totals
            }
            updated_parts[deleted[FILE]] = (
                stats
                | live_totals
                | {"removed_rows": stats.get("removed_rows", 0) + deleted["rows"]}
            )
        return updated_parts

    def _list_removal(self, matched_df: DataFrame) -> str:
        """Write a delete file and return its id. Each key is scoped to its original write so it can be reinserted."""
        delete_id = uuid.uuid4().hex
        deletes_df = matched_df.selectExpr(
            f"bigint({self.key}) AS {self.key}", _WRITE_DIR_EXPR
        )
        deletes_df.write.options(**NO_SUCCESS_MARKER).parquet(
            f"{self.path}/removals/{delete_id}"
        )
        return delete_id

    def _removed_from(
        self, manifest: Manifest, parts: Collection[str]
    ) -> DataFrame | None:
        delete_ids = {
            delete_id
            for part in parts
            for delete_id in manifest.parts[part].get("removals", ())
        }
        paths = [
            f"{self.path}/removals/{delete_id}" for delete_id in sorted(delete_ids)
        ]
        return (
            self.spark.read.schema(f"{self.key} bigint, _write string").parquet(*paths)
            if paths
            else None
        )

    def _without(self, df: DataFrame, deletes_df: DataFrame) -> DataFrame:
        return lookup(
            df.selectExpr("*", _WRITE_DIR_EXPR),
            deletes_df,
            [self.key, "_write"],
            "left_anti",
        ).drop("_write")

    def _rows_of(
        self, manifest: Manifest, parts: Collection[str], with_file: bool = False
    ) -> DataFrame:
        files_with_deletes = {
            part for part in parts if "removals" in manifest.parts[part]
        }
        intact_df = self._rows_in(
            set(parts) - files_with_deletes, manifest.schema, with_file
        )
        if not files_with_deletes:
            return intact_df
        unfiltered_df = self._rows_in(
            files_with_deletes, manifest.schema, with_file=True
        )
        return intact_df.unionByName(
            self._without(
                unfiltered_df, self._removed_from(manifest, files_with_deletes)
            ).select(*intact_df.columns)
        )

    def _write(self, df: DataFrame) -> Parts:
        sort_columns = (
            [self.partition_by, self.key] if self.partition_by else [self.key]
        )
        # Include a row hash so a heavily skewed key can be split across tasks.
        sorted_df = df.repartitionByRange(
            *sort_columns, F.hash(*df.columns)
        ).sortWithinPartitions(*sort_columns)
        folders = self._write_as_dealt(sorted_df, maxRecordsPerFile=self.rows_per_file)
        file_stats_df = aggregate(
            self._rows_in(folders, df.schema.jsonValue(), with_file=True),
            FILE,
            low=f"min({self.key})",
            high=f"max({self.key})",
            **{name: f"string({agg_expr})" for name, agg_expr in self._totals.items()},
        )
        return {
            file: dict(zip(file_stats_df.columns[1:], stats))
            for file, *stats in file_stats_df.collect()
        }


def _needs_compaction(stats: dict[str, Any]) -> bool:
    live_rows = int(stats["rows"])
    deleted_rows = stats["removed_rows"]
    return (
        live_rows < _MIN_LIVE_ROWS
        or deleted_rows > _MAX_REMOVED_RATIO * (live_rows + deleted_rows)
        or len(stats.get("removals", ())) >= _MAX_REMOVALS
    )
