"""Null-safe joins that handle heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.workspace import (
    Measured,
    checkpoint,
    ensure_measured,
    stage_for_reuse,
    total_size_bytes,
)

BROADCAST_LIMIT_SETTING = "spark.masterloom.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Pushdown filters use an IN list up to this many values, and a min/max range beyond that.
MAX_IN_LIST_VALUES = 200

# The Bloom filter is a table of 64-bit words. Four keys per word give a 1% false positive rate.
BLOOM_KEYS_PER_WORD = 4
BLOOM_WORD_ROW_BYTES = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def attach(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with one row per key to rows whose keys may be heavily skewed.

    The lookup is materialized and measured first. If it fits the session's broadcast limit, it is
    broadcast and ``rows`` is not shuffled; otherwise the join is salted.
    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    lookup = ensure_measured(lookup)
    if fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup.rows), keys, how)
    return salted_join(rows, lookup.rows, keys, how)


def join_by_key_frequency(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    frequency_col: str,
    how: str = "left",
) -> DataFrame:
    """Join like :func:`attach`, for rows that are cheap to scan twice but too large to shuffle.

    The lookup's ``frequency_col`` holds each key's frequency, which must be at least 1. The most
    frequent keys are broadcast, up to the limit, and only rows with other keys are shuffled.
    ``how`` is ``left`` or ``inner``.
    """
    lookup = ensure_measured(lookup)
    if fits_broadcast(lookup) or not lookup.count:
        return attach(rows, lookup, keys, how)
    # Four buckets per power of two give at most 253 buckets to collect.
    bucket = F.floor(4 * F.log2(frequency_col))
    bucket_sizes = (
        lookup.rows.groupBy(bucket).agg(total_size_bytes(lookup.rows)).collect()
    )
    remaining_bytes = _broadcast_limit(rows)
    for cutoff_bucket, size_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            break
    hot_lookup_df = F.broadcast(lookup.rows.filter(bucket > cutoff_bucket))
    cold_rows_df = join_null_safe(rows, hot_lookup_df, keys, "anti")
    cold_joined_df = attach(
        cold_rows_df, lookup.rows.filter(bucket <= cutoff_bucket), keys, how
    )
    return join_null_safe(rows, hot_lookup_df, keys, "inner").unionByName(
        cold_joined_df
    )


def filter_by_keys(
    rows: DataFrame, target_keys: DataFrame | Measured, keys: Sequence[str]
) -> DataFrame:
    """Semi join ``rows`` to ``target_keys``, using predicate pushdown to reduce the data scanned.

    If the keys are too large to broadcast, a Bloom filter is broadcast instead, so that few
    non-matching rows are shuffled for the exact join.
    """
    target_keys = ensure_measured(target_keys)
    rows = rows.filter(build_pushdown_filter(target_keys, keys[0]))
    if not fits_broadcast(target_keys):
        rows = _apply_bloom_filter(rows, target_keys, keys)
    return attach(rows, target_keys, keys, "semi")


def build_pushdown_filter(target_keys: Measured, column: str) -> Column:
    """Build a predicate covering all target values. Unlike a join, it pushes down to the scan."""
    value = F.col(column)
    if target_keys.count <= MAX_IN_LIST_VALUES:
        distinct_values = {
            key_value for (key_value,) in target_keys.rows.select(column).collect()
        }
        predicate = value.isin(sorted(distinct_values - {None}))
        has_null = None in distinct_values
    else:
        bounds_df = target_keys.rows.agg(
            F.min(value), F.max(value), F.bool_or(value.isNull())
        )
        min_value, max_value, has_null = bounds_df.first()
        predicate = value.between(min_value, max_value)
    return predicate | value.isNull() if has_null else predicate


def fits_broadcast(table: Measured) -> bool:
    """Return whether the table's size is within the session's broadcast limit."""
    return table.size_in_bytes <= _broadcast_limit(table.rows)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its share of the rows.

    Only the lookup rows of hot keys are replicated. The salt hashes the row and its partition ID,
    so it also spreads exact duplicates and stays deterministic across task retries.

    Detecting hot keys requires a scan of the key columns. Derived inputs are staged first, so
    they are computed once and chained joins don't recompute upstream joins.
    """
    rows = stage_for_reuse(rows)
    hot_keys_df = F.broadcast(_find_hot_keys(rows, keys))

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
        return hashed_df.join(hot_keys_df, "_key_hash", "left").fillna({"_salts": 1})

    temp_cols = ("_key_hash", "_salts")
    hashable_cols = [f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype]
    row_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), F.col("_salts")
    )
    exploded_salts = F.expr("explode(sequence(0, _salts - 1))")
    salted_df = with_salt_count(rows).withColumn("_salt", row_salt)
    replicated_df = with_salt_count(lookup).withColumn("_salt", exploded_salts)
    joined_df = join_null_safe(
        salted_df.drop(*temp_cols),
        replicated_df.drop(*temp_cols),
        [*keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def _apply_bloom_filter(
    rows: DataFrame, target_keys: Measured, keys: Sequence[str]
) -> DataFrame:
    """Prefilter rows with a Bloom filter within the broadcast limit. May keep false positives."""
    num_words = min(
        target_keys.count // BLOOM_KEYS_PER_WORD + 1,
        _broadcast_limit(rows) // BLOOM_WORD_ROW_BYTES,
    )
    # Equal values of different types have different hashes.
    if (
        num_words < 1
        or rows.select(*keys).dtypes != target_keys.rows.select(*keys).dtypes
    ):
        return rows
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bitmasks_df = target_keys.rows.selectExpr(
        f"{word_index} AS _word", f"{bitmask} AS _bits"
    )
    bloom_df = bitmasks_df.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    might_contain = F.expr(f"{word_index} = _word AND ({bitmask} | _bits) = _bits")
    return rows.join(F.broadcast(bloom_df), might_contain, "semi")


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key whose rows exceed one bucket.

    A bucket is a quarter of a shuffle partition, so tasks stay balanced even when salts collide.
    There are always fewer hot keys than buckets.
    """
    num_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = rows.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
    total_rows = key_counts_df.agg(F.sum("count")).scalar()
    salt_counts_df = key_counts_df.select(
        "_key_hash", F.ceil(F.col("count") / total_rows * num_buckets).alias("_salts")
    )
    return checkpoint(salt_counts_df.filter("_salts > 1")).rows
