"""Write binary content to individual files directly from the executors."""

import posixpath
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row

from tillhouse import storage

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_files(files: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to ``name``, which must be a unique path relative to ``output_dir``.

    Each file is written to a hidden temporary path and then moved into place, so readers never see partial
    files and task retries are idempotent.

    Tasks write through PyArrow, which reads credentials from the environment rather than the Spark configuration.
    If PyArrow cannot access ``output_dir``, an ``OSError`` is raised before any task starts.
    """
    scheme, _, rest = storage.qualify_path(files.sparkSession, output_dir).partition(
        ":"
    )
    target_uri = (
        rest if scheme == "file" else f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )
    try:
        file_system, root = fs.FileSystem.from_uri(target_uri)
        file_system.create_dir(root)
    except (OSError, ValueError) as error:
        raise OSError(f"files cannot be delivered to {output_dir}: {error}") from error

    # Self-contained, so that the executors do not need this package installed.
    def write_partition(rows: Iterator[Row]) -> None:
        file_system, root = fs.FileSystem.from_uri(target_uri)
        for name, content in rows:
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"{name!r} does not name a file below {target_uri}")
            path = posixpath.join(root, name)
            parent_dir = posixpath.dirname(path)
            temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}")
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            file_system.move(temp_path, path)

    files.select("name", "content").foreachPartition(write_partition)
