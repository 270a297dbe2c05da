"""Binary files that tasks write and read on the cluster's shared storage."""

from __future__ import annotations

from pyarrow import fs

#: Hadoop's names of stores that Arrow knows under another one.
ALIASES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ALIASES.get(scheme, scheme)}:{rest}")


def create(uri: str):
    """Open a new file for writing, with the folders above it."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_seekable(uri: str):
    """Open a file for reads at any position."""
    system, path = locate(uri)
    return system.open_input_file(path)
