"""File system utilities for any location Spark can read: local, HDFS or an object store."""

import re

from pyspark.sql import SparkSession


def _get_file_system_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join(location: str, *parts: str) -> str:
    return "/".join([str(location).rstrip("/"), *parts])


def resolve(location: str, path: str) -> str:
    """Resolve ``path`` relative to ``location``, unless it is absolute or has a scheme."""
    return path if re.match(r"/|\w+:/", path) else join(location, path)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``path``."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def matches_any(spark: SparkSession, pattern: str) -> bool:
    file_system, path = _get_file_system_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = _get_file_system_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files that match ``pattern`` or are directly inside a matching folder."""
    matched_paths = [*glob(spark, pattern), *glob(spark, join(pattern, "[^_.]*"))]
    return sorted(path for path in matched_paths if not is_folder(spark, path))


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Check whether ``list_files`` would find any files, without listing them all."""
    file_system, path = _get_file_system_and_path(spark, pattern)
    matches_file = any(status.isFile() for status in file_system.globStatus(path) or [])
    return matches_file or matches_any(spark, join(pattern, "[^_.]*"))


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders matching ``pattern``."""
    file_system, path = _get_file_system_and_path(spark, pattern)
    return sum(
        (
            status.getLen()
            if status.isFile()
            else file_system.getContentSummary(status.getPath()).getLength()
        )
        for status in file_system.globStatus(path) or []
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, path = _get_file_system_and_path(spark, location)
    file_system.createNewFile(path)


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    file_system, path = _get_file_system_and_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def remove_temporary_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder immediately, but only if ``make_temporary_folder`` created it in this application."""
    file_system, path = _get_file_system_and_path(spark, location)
    if file_system.cancelDeleteOnExit(path):
        file_system.delete(path, True)
