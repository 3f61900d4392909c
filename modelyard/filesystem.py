"""File I/O on local, HDFS and object-store paths, usable from both the driver and executors."""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyarrow import NativeFile, fs

# Writes to these stores are already atomic, and a rename would copy the object.
OBJECT_STORES = ("s3", "gcs")


def is_mounted(path: str) -> bool:
    """Return whether ``path`` is on a local disk or network mount rather than HDFS or an object store."""
    return path.startswith("file:") or not re.match(r"\w+://", path)


class Folder:
    """A directory whose files are accessed by relative path. Picklable, so it can be sent to executors."""

    def __init__(self, path: str):
        if path.startswith("file:"):
            path = "/" + path.removeprefix("file:").lstrip("/")
        if is_mounted(path):
            self.filesystem = fs.LocalFileSystem()
            root = os.path.abspath(path)
        else:
            self.filesystem, root = fs.FileSystem.from_uri(
                re.sub(r"^s3a:", "s3:", path)
            )
        self.root = root.rstrip("/")

    def exists(self, name: str) -> bool:
        return (
            self.filesystem.get_file_info(self._path(name)).type != fs.FileType.NotFound
        )

    def entries(
        self, name: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """List the subdirectory ``name`` as ``(path, info)`` pairs, with paths relative to ``root``."""
        if self.filesystem.type_name == "local":
            file_infos = _scan(self._path(name), recursive)
        else:
            file_infos = self.filesystem.get_file_info(
                fs.FileSelector(self._path(name), False, recursive)
            )
        return ((info.path[len(self.root) + 1 :], info) for info in file_infos)

    def open(self, name: str) -> NativeFile:
        return self.filesystem.open_input_file(self._path(name))

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()

    @contextmanager
    def create(self, name: str, via: Folder | None = None) -> Iterator[NativeFile]:
        """Atomically create or replace the file ``name``, so readers never see a partial write.

        Except on object stores, data is staged in a temporary file in ``via`` (by default the
        destination directory). The temporary file may be left behind if the writer is killed.
        """
        path = self._path(name)
        parent = posixpath.dirname(path)
        is_atomic = self.filesystem.type_name in OBJECT_STORES
        write_path = (
            path
            if is_atomic
            else f"{via.root if via else parent}/.{uuid.uuid4().hex}.part"
        )
        with self._output(write_path) as stream:
            yield stream
        if not is_atomic:
            try:
                self.filesystem.move(write_path, path)
            except OSError:
                self.filesystem.create_dir(parent)
                self.filesystem.move(write_path, path)

    def write(self, name: str, content: bytes, via: Folder | None = None) -> None:
        """Atomically write ``content`` to a file using :meth:`create`."""
        with self.create(name, via) as stream:
            stream.write(content)

    def write_in_place(self, name: str, content: bytes) -> None:
        """Write a file without staging, creating its directory if needed. Unsafe with concurrent readers."""
        with self._output(self._path(name)) as stream:
            stream.write(content)

    def read_json(self, name: str) -> Any:
        return json.loads(self.read(name))

    def write_json(self, name: str, value: Any) -> None:
        self.write(name, json.dumps(value).encode())

    def _output(self, path: str) -> NativeFile:
        try:
            return self.filesystem.open_output_stream(path, compression=None)
        except FileNotFoundError:
            self.filesystem.create_dir(posixpath.dirname(path))
            return self.filesystem.open_output_stream(path, compression=None)

    def _path(self, name: str) -> str:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of {self.root}")
        return f"{self.root}/{name}" if name else self.root


def _scan(path: str, recursive: bool) -> Iterator[fs.FileInfo]:
    """List a mounted directory lazily, since Arrow would load the entire listing into memory first."""
    with os.scandir(path) as entries:
        for entry in entries:
            if entry.is_file():
                size, mtime_ns = entry.stat().st_size, entry.stat().st_mtime_ns
                yield fs.FileInfo(
                    entry.path, fs.FileType.File, mtime_ns=mtime_ns, size=size
                )
            elif entry.is_dir():
                yield fs.FileInfo(entry.path, fs.FileType.Directory)
                if recursive:
                    yield from _scan(entry.path, recursive)
