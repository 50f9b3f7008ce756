"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any file system that Spark can access.
"""

import re

from pyspark.sql import SparkSession


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in a folder that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return an absolute URI, since a Spark catalog resolves relative paths in its warehouse."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files in a folder."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def make_marker(spark: SparkSession, location: str) -> None:
    """Atomically create an empty marker file."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within one file system, creating the target's parent folders.

    If the target exists or is created by a concurrent job, the source is left in place and
    `FileExistsError` is raised.
    """
    basename = source.rpartition("/")[2]
    has_same_name_child = exists(spark, f"{source}/{basename}")
    if not exists(spark, target):
        _rename(spark, source, target)
        # If the target was created concurrently, Hadoop nests the source in it and reports success.
        if has_same_name_child or not exists(spark, f"{target}/{basename}"):
            return
        _rename(spark, f"{target}/{basename}", source)
    raise FileExistsError(f"could not move {source}, as {target} exists")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, old_path = _get_fs_and_path(spark, source)
    _, new_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(new_path.getParent())
    if not file_system.rename(old_path, new_path):
        raise OSError(f"could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
