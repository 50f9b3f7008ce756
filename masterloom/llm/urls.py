"""Column functions that extract the host and path from a URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, user and port are optional. Group 1 is the host and group 2 the path.
URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)


def url_host(url: Column) -> Column:
    """Return the lowercased host without leading or trailing dots, or null if there is none."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def path_segments(url: Column) -> Column:
    """Return the non-empty path segments verbatim."""
    return F.array_remove(F.split(F.regexp_extract(url, URL_PATTERN, 2), "/"), "")
