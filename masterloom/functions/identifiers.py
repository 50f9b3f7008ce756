"""Article numbers and classification codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def article_key(number: Column | str) -> Column:
    """Return a non-null, collision-free join key for an article number.

    Null numbers count as one article and match each other. A null-safe join has the same
    semantics, but Spark reshuffles its inputs even when they are already partitioned by the
    number. With this key, deduplication and joins share one shuffle.
    """
    return F.coalesce(F.concat(number, F.lit(".")), F.lit(""))


def match_key(number: Column | str) -> Column:
    """Normalize a number to uppercase ASCII letters and digits, so matching ignores formatting."""
    return F.upper(F.regexp_replace(number, "[^A-Za-z0-9]+", ""))


def is_eight_digits(code: Column) -> Column:
    """Check for the eight-digit format of ECLASS, UNSPSC and customs codes. False for null."""
    return code.isNotNull() & code.rlike(r"\A[0-9]{8}\z")


def standard_trade_code(code: Column | str) -> Column:
    """Normalize a trade code's formatting and restore a dropped leading zero. Null if blank."""
    return F.nullif(
        F.regexp_replace(match_key(code), r"\A[0-9]{7}\z", "0$0"), F.lit("")
    )
