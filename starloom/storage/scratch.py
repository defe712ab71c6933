"""Intermediate results in the folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starloom.storage.folder import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Readers only receive a path after its write has finished, so the _SUCCESS marker is unnecessary.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Parquet v2 delta-encodes increasing ids and dates, so each value takes only a few bits.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_app_scratch_folders: dict[tuple[str, str], TemporaryFolder] = {}
_app_scratch_folders_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local mode defaults to a temporary folder deleted on exit."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = TemporaryFolder(spark, f"file://{tempfile.gettempdir()}").path
        spark.conf.set(SHARED_FOLDER_SETTING, root)
    return root.rstrip("/")


def generate_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder, for use when the caller specifies no output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to the shared folder with the Parquet ``options`` and read them back, using ``spark`` if given.

    The result survives executor loss, has no lineage, and has accurate size statistics, so Spark broadcasts
    it in later joins exactly when it is small enough. By default it is retained until the application exits.
    """
    spark = spark or rows.sparkSession
    path = f"{_get_scratch_folder(spark).path}/{uuid.uuid4().hex}"
    rows.write.options(**NO_SUCCESS_MARKER, **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class PartitionedCopy:
    """Like :func:`materialize`, but partitioned by an integer column so partitions can also be read individually."""

    def __init__(self, rows: DataFrame, partition_by: str):
        spark, self._by = rows.sparkSession, partition_by
        self._folder = Folder(
            spark, f"{_get_scratch_folder(spark).path}/{uuid.uuid4().hex}"
        )
        rows.write.options(**NO_SUCCESS_MARKER).parquet(
            self._folder.path, partitionBy=partition_by
        )
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def share(self, partition_value: int) -> DataFrame:
        """Read one partition without the partition column. Unlike a filter, this gives Spark an accurate size."""
        df = self.rows.drop(self._by)
        partition_dir = f"{self._by}={partition_value}"
        if not self._folder.exists(partition_dir):
            return df.limit(0)
        return df.sparkSession.read.schema(df.schema).parquet(
            f"{self._folder.path}/{partition_dir}"
        )


def materialize_with_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the named SQL aggregates during the write."""
    observation = Observation()
    saved_df = materialize(
        rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in measures.items())
        )
    )
    return saved_df, observation.get


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so streaming jobs do not accumulate scratch files."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if folder := _scoped_scratch_folder.get():
        return folder
    with _app_scratch_folders_lock:
        root = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _app_scratch_folders:
            _app_scratch_folders[cache_key] = TemporaryFolder(spark, root)
        return _app_scratch_folders[cache_key]
