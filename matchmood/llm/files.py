"""Files that tasks write and read themselves, in a folder that the whole cluster shares.

Formats that Spark's own writers lack (token shards, Zstandard bundles) are written by the tasks through
Arrow's file systems, which open ``file:`` folders on a shared mount and object stores alike.  A file appears
under its final name only when it is complete, so a task that is run again replaces it with an equal one.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    plain = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), plain) if plain.startswith("/") else fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str):
    """A stream for a new file; it gets its name when the block ends without an error."""
    store, name = locate(path)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex}.part"
    try:
        with store.open_output_stream(part) as out:
            yield out
        store.move(part, name)
    except BaseException:
        if store.get_file_info(part).type != fs.FileType.NotFound:
            store.delete_file(part)
        raise


def open_file(path: str):
    """A seekable stream over an existing file."""
    store, name = locate(path)
    return store.open_input_file(name)
