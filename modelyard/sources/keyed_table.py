"""A table backed by plain Parquet that supports upserts by key."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelyard.filesystem import Folder
from modelyard.operators.versions import merge_latest_records, get_latest_records
from modelyard.workspace import qualify_path

MANIFEST_FILE = "manifest.json"

_PART_PREFIX = "rows-"
# Parts written by this process: table path -> part name -> time superseded (None until then).
_owned_parts: dict[str, dict[str, float | None]] = {}


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table keeping the row with the highest ``version`` per ``key``.

    A manifest lists the table's Parquet folders: a base followed by change sets. It is replaced
    only after a folder is fully written, so an interrupted write leaves the table readable.
    Because the highest version is kept, merges are idempotent and order-independent.

    The cost of a merge is proportional to its input; the table is compacted only once it exceeds
    ``max_change_sets``. Unreferenced folders are retained for ``retention_seconds`` to protect
    active readers, then deleted on the next write. A process deletes only folders that it wrote;
    use ``superseded`` to find those left by earlier processes.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str]
    max_change_sets: int = 16
    retention_seconds: float = 3_600

    def __post_init__(self) -> None:
        object.__setattr__(self, "path", qualify_path(self.spark, self.path))

    def exists(self) -> bool:
        return Folder(self.path).exists(MANIFEST_FILE)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        parts = self._parts()
        if len(parts) <= 1:
            return self._scan(parts)
        return merge_latest_records(
            self._scan(parts[:1]), self._scan(parts[1:]), self.key, self.version
        )

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``: insert new keys and replace stored rows that have a lower version."""
        parts = [
            *self._parts(),
            self._write(get_latest_records(rows, self.key, self.version)),
        ]
        self._commit(parts)
        if len(parts) > 1 + self.max_change_sets:
            self.compact()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._commit([self._write(rows)])

    def compact(self) -> None:
        """Compact the base and all change sets into a new base."""
        if len(self._parts()) > 1:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the paths of part folders that the manifest no longer references."""
        names = (
            {name for name, _ in Folder(self.path).entries()}
            if self.exists()
            else set()
        )
        unreferenced_parts = sorted(
            name for name in names - set(self._parts()) if name.startswith(_PART_PREFIX)
        )
        return [f"{self.path}/{name}" for name in unreferenced_parts]

    def _commit(self, parts: Sequence[str]) -> None:
        folder = Folder(self.path)
        superseded_at = _owned_parts[self.path]
        now = time.monotonic()
        folder.write_json(MANIFEST_FILE, parts)
        for part in superseded_at.keys() - parts:
            superseded_at[part] = superseded_at[part] or now
            if now - superseded_at[part] >= self.retention_seconds:
                del superseded_at[part]
                if folder.exists(part):
                    folder.filesystem.delete_dir(f"{folder.root}/{part}")

    def _parts(self) -> list[str]:
        return Folder(self.path).read_json(MANIFEST_FILE) if self.exists() else []

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame) -> str:
        part = f"{_PART_PREFIX}{uuid.uuid4().hex}"
        rows.to(self._scan([]).schema).write.parquet(f"{self.path}/{part}")
        _owned_parts.setdefault(self.path, {})[part] = None
        return part
