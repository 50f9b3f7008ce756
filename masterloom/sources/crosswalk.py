"""Read and validate the crosswalk between ECLASS versions."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from masterloom.functions.identifiers import is_eight_digits
from masterloom.schemas import (
    CROSSWALK,
    ECLASS_SOURCE,
    ECLASS_TARGETS,
    InputError,
    conform_to_schema,
)
from masterloom.workspace import Measured, checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Crosswalk:
    """``codes`` has one row per well-formed 5.1 code; ``dropped`` holds all other rows."""

    codes: Measured
    dropped: DataFrame


def read_crosswalk(spark: SparkSession, path: str) -> Crosswalk:
    """Load a crosswalk from Parquet, or from a ``.csv`` file whose header names the versions."""
    is_csv = path.lower().endswith(".csv")
    return load_crosswalk(
        spark.read.csv(path, header=True) if is_csv else spark.read.parquet(path)
    )


def load_crosswalk(raw_df: DataFrame) -> Crosswalk:
    """Validate the crosswalk and drop invalid rows, such as a header loaded as data.

    Fails on a missing version column, or on a duplicate 5.1 code, which would fan out article rows
    in joins.
    """
    crosswalk_df = conform_to_schema(raw_df, CROSSWALK, "the crosswalk")
    code = F.col(ECLASS_SOURCE)
    row_count = F.col("copies")
    is_valid = is_eight_digits(code)
    observation = Observation()
    codes = checkpoint(
        crosswalk_df.groupBy(code)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct(*ECLASS_TARGETS)).alias("targets"),
        )
        .observe(
            observation,
            F.min(F.when(is_valid & (row_count > 1), code)).alias("repeated"),
            F.sum(F.when(~is_valid, row_count)).alias("dropped"),
        )
        .filter(is_valid)
        .select(code, "targets.*")
    )
    metrics = observation.get
    if metrics["repeated"]:
        raise InputError(f"the crosswalk repeats the 5.1 code {metrics['repeated']}")
    if metrics["dropped"]:
        log.info(
            "dropped %d crosswalk rows without an eight-digit 5.1 code",
            metrics["dropped"],
        )
    return Crosswalk(codes, dropped=crosswalk_df.filter(~is_valid))
