"""Price arithmetic and comparison."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH = "match"
MISMATCH = "mismatch"
MISSING = "missing"


def round_price(price: Column, scale: int = 2) -> Column:
    """Round half to even at ``scale`` decimal places. NaN becomes null.

    Published prices depend on scaling and rounding in binary floating point: 1.015 gives 1.01
    and 8.345 gives 8.35, whereas Spark's decimal ``bround`` gives 1.02 and 8.34.
    """
    factor = 10.0**scale
    return F.nanvl(F.rint(price * factor) / factor, F.lit(None))


def to_cents(price: Column) -> Column:
    """Convert a price to whole cents, keeping it a double to avoid overflow."""
    return F.rint(price * 100.0)


def is_positive_price(price: Column) -> Column:
    """Check whether a price is finite and positive, as required for ratios and logarithms."""
    return (price > 0) & (price < math.inf)


def price_status(price: Column, observed: Column, tolerance: float = 0.0) -> Column:
    """Return ``missing`` if either price is null, otherwise ``match`` or ``mismatch``."""
    matches = price == observed
    if tolerance:
        matches |= round_price(F.abs(price - observed)) <= tolerance
    return (
        F.when(price.isNull() | observed.isNull(), MISSING)
        .when(matches, MATCH)
        .otherwise(MISMATCH)
    )
