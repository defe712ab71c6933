"""Atomic commits for Parquet tables, so that a failed job never exposes a partial write.

Spark's overwrite mode deletes before it writes, and cannot read the table that it replaces. Here every write goes
to a new directory, and a small manifest file then records which directories and files make up the table.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.frames import create_literal_df
from starloom.operators.joins import named_by
from starloom.storage.folder import Folder, Journal
from starloom.storage.scratch import COMPACT_PARQUET_OPTIONS, NO_SUCCESS_MARKER

# Maps each part (a file or directory path relative to the table's data directory) to its metadata.
Parts = dict[str, dict[str, Any]]

FILE = "_file"

# Compaction threshold: the number of writes to a partition at which their parts are merged into one.
MERGED_AT_ONCE = 8

_WRITE_ID = "write_id"
_FILE_PATH_EXPR = f"concat('{_WRITE_ID}=', substring_index(_metadata.file_path, '/{_WRITE_ID}=', -1)) AS {FILE}"


@dataclass(frozen=True)
class Manifest:
    """A table version and the parts it ``added``. Parts that no retained version references may be deleted."""

    parts: Parts = field(default_factory=dict)
    added: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    schema: dict[str, Any] | None = None


class StoredTable:
    """A versioned, single-writer table with at most one partition column, which must hold integers.

    The ``notes`` passed to a write are metadata committed atomically with its rows. Jobs use them as checkpoints.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._data = Folder(spark, f"{path}/data")
        self._manifests = Journal(spark, f"{path}/manifests")
        self._last_read: tuple[int, DataFrame] | None = None

    @property
    def version(self) -> int:
        """The latest version, equal to the number of commits so far."""
        return self._manifests.length

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata of the latest version, empty if the table does not exist yet."""
        return self.manifest().notes

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.manifest().schema is not None

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest of ``version`` (default: latest). At version 0 the table does not exist."""
        return Manifest(
            **self._manifests.entry(self.version if version is None else version)
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version`` (default: latest). Consecutive reads of a version reuse its file listing."""
        version = self.version if version is None else version
        last_read = self._last_read
        if last_read is None or last_read[0] != version:
            manifest = self.manifest(version)
            last_read = self._last_read = (
                version,
                self._rows_of(manifest, manifest.parts),
            )
        return last_read[1]

    def read_parts(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read ``parts`` (default: all) of the latest version, with each row's file path in the ``FILE`` column."""
        manifest = self.manifest()
        return self._rows_of(
            manifest, manifest.parts if parts is None else parts, with_file=True
        )

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self.read_parts(self._parts_of(partitions)).drop(FILE)

    def added_since(self, version: int, until: int | None = None) -> DataFrame:
        """Read the rows written after ``version``, up to and including version ``until`` (default: latest)."""
        versions = range(version + 1, (until or self.version) + 1)
        return self._rows_in(
            [part for v in versions for part in self.manifest(v).added],
            self.manifest().schema,
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows`` and its commit metadata with ``notes``."""
        self._publish(rows, self.version, {}, notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` and merge ``notes`` into the existing commit metadata."""
        self.compact()
        self.replace_partitions(rows, (), **notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[int], **notes: Any
    ) -> None:
        """Drop the given partitions and add ``rows``. Files in other partitions are not rewritten."""
        self.replace_parts(rows, self._parts_of(partitions), **notes)

    def replace_parts(
        self,
        rows: DataFrame,
        parts: Collection[str],
        updated_metadata: Parts | None = None,
        **notes: Any,
    ) -> None:
        """Drop the given directories or files and add ``rows``. Other files are not rewritten.

        ``updated_metadata`` replaces the metadata of the retained parts that it lists.
        """
        version, dropped = self.version, set(parts)
        manifest = self.manifest(version)
        retained = manifest.parts | (updated_metadata or {})
        for directory in {
            part.rpartition("/")[0] for part in dropped
        } & retained.keys():
            metadata = retained.pop(directory)
            retained |= {
                f"{directory}/{name}": metadata for name in self._data.names(directory)
            }
        self._publish(
            rows,
            version,
            {part: retained[part] for part in retained.keys() - dropped},
            manifest.notes | notes,
        )

    def append_new(self, rows: DataFrame, key: str, stored_where: str = "true") -> None:
        """Append one row for each ``key`` not already in the table, so retries are idempotent.

        Rows with the same key must be exact duplicates. ``stored_where`` is a predicate that limits the scan to the
        stored rows that could be duplicates of ``rows``.
        """
        new_rows = rows.distinct()
        if self.exists():
            existing_keys = named_by(
                self.read().filter(stored_where).selectExpr(key), rows, key
            )
            new_rows = new_rows.join(existing_keys, key, "left_anti").selectExpr(
                *rows.columns
            )
        self.append(new_rows)

    def compact(self) -> None:
        """Run tiered compaction: merge a partition's parts in the same tier once they span ``MERGED_AT_ONCE`` writes.

        A part's tier is its merge count. After n appends a partition has O(log n) parts and O(log n) rewrites per row.
        """
        while True:
            version, groups = self.version, defaultdict(list)
            manifest = self.manifest(version)
            for part, metadata in manifest.parts.items():
                groups[metadata.get("merges", 0), self._partition_of(part)].append(part)
            eligible = {
                group: parts
                for group, parts in groups.items()
                if len(_get_write_dirs(parts)) >= MERGED_AT_ONCE
            }
            if not eligible:
                return
            min_tier = min(eligible)[0]
            to_compact = {
                part
                for (tier, _), parts in eligible.items()
                if tier == min_tier
                for part in parts
            }
            compacted = self._write(self._rows_of(manifest, to_compact))
            parts = {
                part: metadata
                for part, metadata in manifest.parts.items()
                if part not in to_compact
            }
            parts |= {
                part: metadata | {"merges": min_tier + 1}
                for part, metadata in compacted.items()
            }
            self._manifests.add(
                version + 1, asdict(replace(manifest, parts=parts, added=[]))
            )

    def restore(self, version: int, **notes: Any) -> None:
        """Restore the table to ``version``, merging ``notes`` into its commit metadata. No data is rewritten."""
        manifest = self.manifest(version)
        self._manifests.add(
            self.version + 1,
            asdict(replace(manifest, added=[], notes=manifest.notes | notes)),
        )

    def _partition_of(self, part: str) -> str:
        return part.split("/")[1] if self.partition_by else ""

    def _parts_of(self, partitions: Collection[int]) -> list[str]:
        partition_dirs = {f"{self.partition_by}={value}" for value in partitions}
        return [
            part
            for part in self.manifest().parts
            if partition_dirs and self._partition_of(part) in partition_dirs
        ]

    def _rows_of(
        self, manifest: Manifest, parts: Collection[str], with_file: bool = False
    ) -> DataFrame:
        return self._rows_in(parts, manifest.schema, with_file)

    def _rows_in(
        self, parts: Collection[str], schema_json: dict | None, with_file: bool = False
    ) -> DataFrame:
        if schema_json is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        schema = StructType.fromJson(schema_json)
        if not parts:
            return create_literal_df(
                self.spark, [], schema.add(FILE, "string") if with_file else schema
            )
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID, "string")
        )
        paths = [f"{self._data.path}/{part}" for part in sorted(parts)]
        rows = reader.option("basePath", self._data.path).parquet(*paths)
        return rows.selectExpr(*schema.names, *[_FILE_PATH_EXPR] * with_file)

    def _publish(
        self, rows: DataFrame, base_version: int, retained: Parts, notes: dict[str, Any]
    ) -> None:
        new_parts = self._write(rows)
        manifest = Manifest(
            retained | new_parts,
            list(new_parts),
            notes,
            rows.schema.toNullable().jsonValue(),
        )
        self._manifests.add(base_version + 1, asdict(manifest))

    def _write(self, rows: DataFrame) -> Parts:
        # Rebalancing coalesces small partitions into few files and splits a skewed one across many tasks.
        return self._write_as_dealt(
            rows.hint("rebalance", self.partition_by) if self.partition_by else rows
        )

    def _write_as_dealt(self, rows: DataFrame, **options: Any) -> Parts:
        write_dir = f"{_WRITE_ID}={uuid.uuid4().hex}"
        writer = rows.write.options(
            **NO_SUCCESS_MARKER, **COMPACT_PARQUET_OPTIONS, **options
        )
        writer.parquet(f"{self._data.path}/{write_dir}", partitionBy=self.partition_by)
        return (
            {f"{write_dir}/{name}": {} for name in self._data.names(write_dir)}
            if self.partition_by
            else {write_dir: {}}
        )


def _get_write_dirs(parts: Collection[str]) -> set[str]:
    return {part.partition("/")[0] for part in parts}
