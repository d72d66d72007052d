"""Plain files on shared storage, written and read inside tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def write_new(folder: str, suffix: str, parts: Iterable[bytes]) -> str:
    """Write a file under a name of its own in ``folder``; returns its URI.

    A retried task writes another file.  Readers go by the names that finished
    tasks returned, so they never see an attempt that failed.
    """
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, path = locate(name)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)
    return name


def read_all(uri: str) -> bytes:
    store, path = locate(uri)
    with store.open_input_file(path) as source:
        return source.read()
