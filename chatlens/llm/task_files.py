"""Streaming file I/O inside tasks, for formats that have no Spark reader or writer.

Tasks access files through Arrow filesystems: a mounted directory, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from chatlens.sources.filesystem import Location, resolve_arrow_path

_BUFFER_BYTES = 2**20


def require_empty_folder(spark: SparkSession, directory: str) -> str:
    """Return the directory's qualified URI. Raise if it is non-empty, to prevent overwrites."""
    location = Location(spark, directory)
    if location.glob("*"):
        raise FileExistsError(f"{directory} is not empty")
    return location.qualified()


def open_file(address: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(address)
    return fs.open_input_stream(path, compression=None, buffer_size=_BUFFER_BYTES)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to its final path on success.

    A failed task leaves at most a hidden temporary file, and a retry writes the same final file.
    """
    fs, path = resolve_arrow_path(address)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}.draft"
    fs.create_dir(directory)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
