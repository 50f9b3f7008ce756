"""Parquet options for large tables that are written in full on every run and rarely filtered."""

from collections.abc import Iterable

# Dictionary encoding hashes and compares every value. Zstandard compresses the same repetition per
# page, which is faster and produces smaller files than dictionary encoding with Snappy.
BULK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}


def column_statistics_options(columns: Iterable[str]) -> dict[str, str]:
    """Limit min/max statistics to ``columns``, saving two comparisons per value in all others."""
    option_key = "parquet.column.statistics.enabled"
    return {
        option_key: "false",
        **{f"{option_key}#{column}": "true" for column in columns},
    }
