"""Files on any storage of the cluster, read in ranges so that their size doesn't matter."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs

# Hadoop's names of the storages that Arrow knows by another one.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The storage of a Hadoop path such as ``s3a://bucket/a b.pcap``, and the path within it."""
    scheme, host, place = re.fullmatch(r"(?:([A-Za-z][\w+.-]*):)?(?://([^/]*))?(.*)", path, re.DOTALL).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), place
    store, root = fs.FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}://{host or ''}/")
    return store, root.rstrip("/") + place


class StoredBytes:
    """A file of any size; only the ranges asked for are held."""

    def __init__(self, path: str):
        store, place = locate(path)
        self.file = store.open_input_file(place)
        self.size = self.file.size()

    def read(self, start: int, count: int) -> pa.Buffer:
        return self.file.read_at(count, start) if start < self.size else b""

    def __enter__(self) -> StoredBytes:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()


class HeldBytes:
    """The same over a file's content that is already in memory."""

    def __init__(self, content: pa.Buffer):
        self.content, self.size = memoryview(content), len(content)

    def read(self, start: int, count: int) -> memoryview:
        return self.content[start : start + count]

    def __enter__(self) -> HeldBytes:
        return self

    def __exit__(self, *_: object) -> None:
        pass
