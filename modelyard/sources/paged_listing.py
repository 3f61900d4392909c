"""Paginated listing of arbitrarily large folders on HDFS or an object store.

Executors access these stores through Arrow, which buffers the full listing before returning it.
Spark's Hadoop FileSystem client fetches one page at a time, but is only accessible from the driver.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from modelyard.session import run_concurrently

ENTRIES_PER_PAGE = 1_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_FUNCTION_INTERFACE = "org.apache.hadoop.util.functional.FunctionRaisingIOE"
_JAVA_METHODS = {
    "java.lang.Object": ["toString"],
    "org.apache.hadoop.fs.FileStatus": [
        "getLen",
        "getModificationTime",
        "getPath",
        "isFile",
    ],
    "org.apache.hadoop.fs.Path": ["getName"],
    "org.apache.hadoop.fs.RemoteIterator": ["hasNext", "next"],
}


class ListingEntry(NamedTuple):
    """A file or folder entry. ``folder`` is its parent path, relative to the root of the tree."""

    folder: str
    file_name: str
    modified_at: datetime | None
    byte_count: int | None
    is_file: bool

    @property
    def name(self) -> str:
        return posixpath.join(self.folder, self.file_name)


class PagedTreeLister:
    """Lists a folder tree on any store Spark can read, using the session's settings and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._jvm = spark._jvm
        self._store = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._iterators = self._jvm.org.apache.hadoop.util.functional.RemoteIterators
        self._calls = {
            name: self._method_reference(class_name, name)
            for class_name in _JAVA_METHODS
            for name in _JAVA_METHODS[class_name]
        }

    def pages(self, folder: str) -> Iterator[list[ListingEntry]]:
        """Yield the direct children of ``folder`` in lazily fetched pages.

        One Py4J call per entry would be slower than the store itself, so each page is collected in
        the JVM and transferred as one string per field.
        """
        statuses = self._store.listStatusIterator(self._path(folder))
        iterator_refs = self._jvm.java.util.Collections.nCopies(
            ENTRIES_PER_PAGE, statuses
        )
        remote_iterators = self._iterators
        while statuses.hasNext():
            page_iter = remote_iterators.remoteIteratorFromIterable(iterator_refs)
            page_iter = remote_iterators.filteringRemoteIterator(
                page_iter, self._calls["hasNext"]
            )
            page = remote_iterators.toList(
                remote_iterators.mappingRemoteIterator(page_iter, self._calls["next"])
            )
            fields = (
                self._texts(page, getter)
                for getter in ("getModificationTime", "getLen", "isFile")
            )
            yield [
                ListingEntry(
                    folder,
                    name,
                    _EPOCH + timedelta(milliseconds=int(mtime_ms)),
                    int(size),
                    is_file == "true",
                )
                for name, mtime_ms, size, is_file in zip(
                    self._texts(page, "getPath", "getName"), *fields
                )
            ]

    def entry_count(self, folder: str) -> int:
        """Recursively count the files and folders under ``folder`` without fetching the entries."""
        summary = self._store.getContentSummary(self._path(folder))
        return summary.getFileCount() + summary.getDirectoryCount() - 1

    def open_crowded(
        self, max_entries: int, folder: str = ""
    ) -> Iterator[ListingEntry]:
        """Yield entries under ``folder``, recursing only into subfolders that exceed ``max_entries``.

        Top-level folders are always expanded without counting, as they contain nearly all entries.
        """
        for page in self.pages(folder):
            to_expand = {entry for entry in page if not entry.is_file}
            if folder and max_entries:
                counts = run_concurrently(
                    self.spark,
                    *(
                        partial(self.entry_count, subfolder.name)
                        for subfolder in to_expand
                    ),
                )
                to_expand = {
                    subfolder
                    for subfolder, count in zip(to_expand, counts, strict=True)
                    if count > max_entries
                }
            for entry in page:
                yield from (
                    self.open_crowded(max_entries, entry.name)
                    if entry in to_expand
                    else [entry]
                )

    def _path(self, name: str) -> JavaObject:
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _texts(self, page: JavaObject, *getters: str) -> list[str]:
        values = self._iterators.remoteIteratorFromIterable(page)
        for getter in (*getters, "toString"):
            values = self._iterators.mappingRemoteIterator(values, self._calls[getter])
        return self._jvm.java.lang.String.join(
            "/", self._iterators.toList(values)
        ).split("/")

    def _method_reference(self, class_name: str, name: str) -> JavaObject:
        """Build the equivalent of the Java method reference ``class_name::name``."""
        lang = self._jvm.java.lang
        method = lang.Class.forName(class_name).getMethod(name, None)
        handle = lang.invoke.MethodHandles.publicLookup().unreflect(method)
        return lang.invoke.MethodHandleProxies.asInterfaceInstance(
            lang.Class.forName(_FUNCTION_INTERFACE), handle
        )
