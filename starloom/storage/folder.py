"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the Spark session's file system configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether this folder, or the named entry in it, exists."""
        return self._fs.exists(self._child(name))

    def create(self, name: str = "") -> None:
        """Create this folder, or the named subfolder, if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """List the non-hidden entries of this folder or a subfolder. Return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class Journal:
    """A log of versioned JSON entries. Entries are write-once, so two writers cannot commit the same version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_read: tuple[int, dict[str, Any]] = (0, {})

    @property
    def length(self) -> int:
        """The version of the latest entry, or 0 if the journal is empty."""
        latest_file = self._folder.last_name("*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    def entry(self, version: int) -> dict[str, Any]:
        """Return the entry for ``version``. Version 0 is empty."""
        cached = self._last_read
        if version and cached[0] != version:
            cached = self._last_read = (
                version,
                json.loads(self._folder.read_text(f"{version:010}.json")),
            )
        return cached[1] if version else {}

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Write an entry, or raise ``FileExistsError`` if the version already exists."""
        self._folder.publish_text(f"{version:010}.json", json.dumps(entry))


class TemporaryFolder(Folder):
    """A new, randomly named folder under ``parent`` that is deleted on application exit unless removed earlier.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._made = self._child("")
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.cancelDeleteOnExit(self._made)
        self._fs.delete(self._made, True)
