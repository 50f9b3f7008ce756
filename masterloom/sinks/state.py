"""Detect whether stored state was built from the current inputs.

The state folder has one empty marker file per input, named with the input's content ID. If the
markers match, the job resumes. Otherwise it backs up the state and starts from scratch, so a new
catalog is never mistaken for a previously loaded one.
"""

from collections.abc import Mapping
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom import storage
from masterloom.sinks.folders import retire_folder


def compute_content_id(df: DataFrame, *settings: object) -> str:
    """Return a fingerprint of the row count, row contents and settings, ignoring row order."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (df[name], df[name].isNull())
    ]
    row_hash = F.xxhash64(*hash_inputs).cast("decimal(28, 0)")
    row_count, hash_sum = df.agg(F.count("*"), F.zeroifnull(F.sum(row_hash))).first()
    return (
        f"{row_count}-{int(hash_sum) % 2**64:016x}-{crc32(repr(settings).encode()):08x}"
    )


def reset_state_if_inputs_changed(
    spark: SparkSession, folder: str, content_ids: Mapping[str, str], adopt: bool = True
) -> None:
    """Back up and reset the state in ``folder`` if any input's content ID has changed.

    ``content_ids`` is keyed by input name. State with no marker for an input is kept only if
    ``adopt`` is true.
    """
    markers = {
        name: f"_input_{name}_{content_id}" for name, content_id in content_ids.items()
    }
    for name, marker in markers.items():
        paths = storage.find(spark, folder, f"_input_{name}_*")
        existing_markers = [path.rpartition("/")[2] for path in paths]
        if existing_markers != [marker] and (existing_markers or not adopt):
            retire_folder(spark, *folder.rsplit("/", 1))
    for marker in markers.values():
        storage.make_marker(spark, f"{folder}/{marker}")
