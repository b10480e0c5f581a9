"""File I/O inside Python tasks, for formats that have no Spark reader or writer."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import SparkSession

from tillhouse.sources.folders import Folder, Location, resolve_arrow_path


def create_output_folder(spark: SparkSession, location: Location) -> Folder:
    """Create an output folder. Raises if it already contains files, to prevent overwrites."""
    folder = Folder(spark, location)
    folder.create()
    if folder.last_name("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    return folder


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping if mounted and range reads otherwise."""
    file_system, path = resolve_arrow_path(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    This prevents failed or speculative task attempts from leaving a partial file at the final path.
    """
    file_system, path = resolve_arrow_path(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
