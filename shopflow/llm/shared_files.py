"""Binary files that tasks write to and read from shared storage, by ranges."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``: a local path, file:, hdfs:, s3: or gs:."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """``(name, file system, path)`` of a file that no other task, and no other attempt, writes."""
    storage, path = open_storage(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    storage.create_dir(path, recursive=True)
    return name, storage, f"{path}/{name}"
