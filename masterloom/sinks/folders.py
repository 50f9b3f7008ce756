"""Replace output folders while keeping backups and never exposing a partial write.

Output is staged under ``<root>/_drafts`` and renamed into place once it is complete. The previous
output is backed up under ``<root>/_replaced``, so a bad run can be rolled back. It is first moved
to ``<root>/_outgoing`` and stays there until the staged folder is committed, so readers can still
find it if the job fails between the renames.
"""

import uuid

from pyspark.sql import DataFrameWriter, SparkSession

from masterloom import storage

OUTGOING, REPLACED = "_outgoing", "_replaced"


def new_staging_path(root: str) -> str:
    """Return a unique staging path on the same file system as the output."""
    return f"{root}/_drafts/{uuid.uuid4().hex}"


def commit_staged_folder(
    spark: SparkSession, staging_path: str, root: str, location: str
) -> str:
    """Move a fully written staging folder to ``<root>/<location>`` and return that path."""
    output_path = _output_path(root, location)
    outgoing_path = f"{root}/{OUTGOING}/{location}"
    if storage.exists(spark, output_path):
        _move_to_backup(spark, outgoing_path, root, location)
        storage.move(spark, output_path, outgoing_path)
    storage.move(spark, staging_path, output_path)
    _move_to_backup(spark, outgoing_path, root, location)
    return output_path


def retire_folder(spark: SparkSession, root: str, location: str) -> None:
    """Move ``<root>/<location>``, if it exists, to a backup without replacing it."""
    output_path = _output_path(root, location)
    _move_to_backup(spark, f"{root}/{OUTGOING}/{location}", root, location)
    _move_to_backup(spark, output_path, root, location)


def write_folder(
    spark: SparkSession, writer: DataFrameWriter, root: str, location: str
) -> str:
    """Stage a writer's output, commit it to ``<root>/<location>`` and return that path."""
    staging_path = new_staging_path(root)
    writer.save(staging_path)
    return commit_staged_folder(spark, staging_path, root, location)


def output_exists(spark: SparkSession, root: str, location: str) -> bool:
    """Check for output at ``<root>/<location>``, or in ``_outgoing`` after a failed commit."""
    return any(
        storage.exists(spark, f"{base}/{location}")
        for base in (root, f"{root}/{OUTGOING}")
    )


def list_backups(spark: SparkSession, root: str, location: str) -> dict[int, str]:
    """Return the retained backups of ``<root>/<location>`` by number, the lowest being oldest."""
    backup_paths = storage.find(spark, f"{root}/{REPLACED}/{location}", "copy=*")
    return {int(path.rpartition("=")[2]): path for path in backup_paths}


def _output_path(root: str, location: str) -> str:
    if {"", ".", ".."} & set(location.split("/")):
        raise ValueError(f"{location!r} does not name a folder inside the output root")
    return f"{root}/{location}"


def _move_to_backup(
    spark: SparkSession, source_path: str, root: str, location: str
) -> None:
    if storage.exists(spark, source_path):
        backup_number = max(list_backups(spark, root, location), default=0) + 1
        storage.move(
            spark, source_path, f"{root}/{REPLACED}/{location}/copy={backup_number}"
        )
