"""Read and write files directly from tasks, using storage shared by all executors.

Paths are full URIs on a PyArrow-supported file system: a shared mount, HDFS or an object store.
"""

import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
from pyarrow import fs


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    directory = posixpath.dirname(path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def write_table(uri: str, chunks: Iterable[pa.Table]) -> None:
    """Stream one or more table chunks to a single Arrow IPC file."""
    chunks = iter(chunks)
    first_chunk = next(chunks)
    with create(uri) as stream, pa.ipc.new_file(stream, first_chunk.schema) as writer:
        for chunk in chain([first_chunk], chunks):
            writer.write_table(chunk)


def memory_map_table(uri: str) -> pa.Table:
    """Memory-map a table written by :func:`write_table`. Remote files are copied to local disk first."""
    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(path)).read_all()
    with filesystem.open_input_stream(
        path
    ) as source, tempfile.NamedTemporaryFile() as local_copy:
        shutil.copyfileobj(source, local_copy)
        local_copy.flush()
        return pa.ipc.open_file(pa.memory_map(local_copy.name)).read_all()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to PyArrow's ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
