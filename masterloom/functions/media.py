"""Image file names and shop URLs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thumbnail-to-large-image rewrites: the size directory and the size suffix before the extension.
IMAGE_REWRITES = (
    ("/small/", "/large/"),
    (r"sm(?<=[-_]sm)(?=\.[A-Za-z0-9]+\z)", "lrg"),
)


def large_image_url(
    url: Column, rewrites: Sequence[tuple[str, str]] = IMAGE_REWRITES
) -> Column:
    """Apply (pattern, replacement) pairs to a thumbnail URL, in order."""
    for pattern, replacement in rewrites:
        url = F.regexp_replace(url, pattern, replacement)
    return url


def extract_media_file_name(url: Column | str, base_url: str) -> Column:
    """Strip the image base URL, leaving URLs to other locations unchanged."""
    return F.replace(url, F.lit(base_url), F.lit(""))


def is_jpeg(url: Column | str) -> Column:
    """Check whether a URL has a JPEG extension, ignoring its query string."""
    return F.substring_index(url, "?", 1).rlike(r"(?i)\.jpe?g\z")


def build_product_check_url(partnum: Column | str, base_url: str) -> Column:
    """Build the shop page URL for manually verifying an article's price."""
    return F.concat(F.lit(base_url), partnum)
