"""Descriptions and search keywords."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Superscript tags and the trademark entity that the shop puts into titles.
TITLE_MARKUP = r"<sup[^>]*>|</sup>/?|&reg;"

# ASCII whitespace other than the space character, plus the non-breaking space.
SPECIAL_WHITESPACE = "\t\n\v\f\r\xa0"


def contains_any(text: Column, *substrings: str) -> Column:
    """Check for any substring. As a prefilter, this lets most rows skip a 10x slower regex."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def strip_title_markup(title: Column) -> Column:
    """Replace markup with spaces, keeping the text between tags, and normalize whitespace."""
    stripped = F.regexp_replace(title, TITLE_MARKUP, " ")
    normalized = F.regexp_replace(stripped, f"[ {SPECIAL_WHITESPACE}]+", " ")
    needs_cleanup = contains_any(title, "<", "&", "  ", *SPECIAL_WHITESPACE)
    return F.trim(F.when(needs_cleanup, normalized).otherwise(title))


def description(title: Column, max_len: int | None = None) -> Column:
    """Truncate the title to ``max_len`` code points, if given, ignoring word boundaries."""
    return title if max_len is None else F.substring(title, 1, max_len)


def join_category_levels(*levels: Column | str, sep: str = ", ") -> Column:
    """Concatenate the non-null category levels, returning an empty string if all are null."""
    return F.concat_ws(sep, *levels)


def decode_ampersand(text: Column | str) -> Column:
    """Replace every ``&amp;`` with ``&`` in a single pass."""
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def cap_keyword(keyword: Column | str, max_len: int = 50) -> Column:
    """Truncate a keyword to the maximum length that customer imports accept."""
    return F.substring(keyword, 1, max_len)


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none."""
    return empty_to_null(
        F.concat_ws(",", *(F.when(c, name) for name, c in conditions.items()))
    )
