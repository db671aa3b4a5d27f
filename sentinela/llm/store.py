"""Files that tasks write and read themselves, in a folder all machines share."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file; a bare path is local or mounted."""
    uri = re.sub(r"^file:/(?!/)", "file:///", uri)
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str):
    """Open a new file in ``folder`` for writing; yields (stream, its URI).

    Every task attempt writes a file of its own, so a repeated or speculative
    attempt never touches another's; readers go by the list of files that the
    finished tasks return.
    """
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, path = open_store(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path, compression=None) as stream:
        yield stream, uri
