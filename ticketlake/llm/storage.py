"""Binary file I/O for tasks that read and write directly to storage shared by all executors."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (no percent-encoding, ``s3a`` for S3) to a PyArrow file system and path."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    scheme, _, remainder = path.partition("://")
    authority, _, relative_path = remainder.partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return file_system, f"{root.rstrip('/')}/{relative_path}"


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file and move it to ``path`` on success, so failed or retried tasks are safe."""
    file_system, path = _resolve_path(path)
    parent_dir = posixpath.dirname(path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reads, without decompression."""
    file_system, path = _resolve_path(path)
    return file_system.open_input_stream(path, compression=None)


def open_seekable(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompression."""
    file_system, path = _resolve_path(path)
    return file_system.open_input_file(path)


def mapped(path: str) -> pa.Buffer:
    """Memory-map a local file. Files in an object store cannot be mapped, so they are read into memory."""
    file_system, path = _resolve_path(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        return source.read_buffer()
