"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """A file that appears under its name only when it is complete, so a repeated task replaces it whole."""
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None, buffer_size=1 << 20) as out:
        yield out
    store.move(unfinished, f"{path}/{name}")


def open_file(folder: str, name: str) -> NativeFile:
    store, path = FileSystem.from_uri(folder)
    return store.open_input_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20)
