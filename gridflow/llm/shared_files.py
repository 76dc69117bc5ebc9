"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    store, inner = open_store(path)
    store.create_dir(inner, recursive=True)
