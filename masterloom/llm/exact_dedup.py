"""Exact deduplication with an extendible hash index on shared storage, using built-in functions.

The leading bits of a text's hash select a directory slot, which points to a bucket: a hash range
processed by one task (Fagin, Nievergelt, Pippenger and Strong, 1979). The directory doubles until
no bucket exceeds a capacity in bytes, so the number of buckets and tasks scales with the corpus.

Each task sorts its range, resolves hash collisions by chaining and byte comparison, and stores each
distinct text once. Splitting a bucket cannot separate duplicates, so a skewed hash is salted across
overflow pages of its bucket, each with its own task. A second pass then deduplicates across pages,
using one entry per text and page.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masterloom.operators.joins import attach
from masterloom.operators.ordering import running_total
from masterloom.workspace import checkpoint, new_scratch_path, stage

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Estimated size of an entry, excluding its text.
ENTRY_BYTES = 64

# A hash is skewed if its entries would fill more than this fraction of a bucket.
SKEW_THRESHOLD_RATIO = 1 / 8

# Lower bound on the per-core estimate used for the default bucket capacity.
MIN_BUCKET_BYTES = 1024 * 1024

# Directory slots packed into each lookup row, so that millions of slots can be broadcast.
SLOTS_PER_ROW = 1024

# Maximum number of buckets in a partition pruning filter. Above this, all buckets are scanned.
MAX_LISTED_BUCKETS = 100_000

_PARTITION_KEYS = ["paged", "bucket", "owner"]
_CHAIN_ENTRY_KEYS = ["hash", "owner", "link"]


@dataclass(frozen=True)
class HashIndex:
    """The persisted tables of an extendible hash index.

    ``directory`` has one row per ``slot`` with its ``bucket`` and that bucket's local ``depth``.
    ``entries`` has one row per document, partitioned by bucket. ``owner``, ``hash`` and ``link``
    identify a position in a hash chain; only the first entry there stores the full ``row``.
    """

    directory: DataFrame
    global_depth: int
    entries: DataFrame
    normalise: Callable[[Column], Column]
    hash_function: Callable[[Column], Column]

    def memberships(self) -> DataFrame:
        """Return each document's duplicate group membership.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
        """
        return self.entries.select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all their columns. Only scans the entries."""
        return self.entries.filter("kept").select("row.*")

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the rows of a new batch whose text is not already in the index.

        Reads are pruned to the buckets that the batch maps to, and only indexed texts that share a
        hash with the batch are shuffled for comparison.
        """
        hashed_df = _add_hash(docs, self.normalise, self.hash_function)
        probes = checkpoint(
            _assign_buckets(
                hashed_df[["hash"]].distinct(), self.directory, self.global_depth
            )
        )
        probed_buckets = (
            probes.rows.select("bucket").distinct().take(MAX_LISTED_BUCKETS + 1)
        )
        indexed_df = self.entries.filter("kept")
        if len(probed_buckets) <= MAX_LISTED_BUCKETS:
            indexed_df = indexed_df.filter(
                F.col("bucket").isin([bucket for (bucket,) in probed_buckets])
            )
        candidates_df = _add_comparison_columns(
            attach(indexed_df, probes, ["bucket", "hash"], "semi"), self.normalise
        )
        unseen_df = _add_comparison_columns(hashed_df, self.normalise).join(
            candidates_df, ["hash", "bytes"], "anti"
        )
        return unseen_df.select("row.*")


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs and line breaks, treating null as an empty string."""
    return reduce(F.replace, map(F.lit, WHITE_SPACE), F.coalesce(text, F.lit("")))


def build_hash_index(
    docs: DataFrame,
    folder: str | None = None,
    normalise: Callable[[Column], Column] = without_white_space,
    hash_function: Callable[[Column], Column] = F.xxhash64,
    bucket_bytes: int | None = None,
) -> HashIndex:
    """Index every row by its normalised ``text`` and keep one row per duplicate group.

    The row with the most code points in its original text is kept, with ties broken by smallest
    ``doc_id``, nulls last. Exactly one row is kept even if both tie. Null and empty texts are
    equal, other columns pass through, and empty input produces an empty index. Equality never
    depends on the hash alone, so any ``hash_function`` is safe.

    The texts are read twice and shuffled once. A bucket holds at most ``bucket_bytes`` of text,
    which by default is capped at Spark's scan partition size. The index is written to a new
    ``folder`` shared by all executors, by default under ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "hash_index")
    hashed_df = _add_hash(docs, normalise, hash_function)
    entry_size = F.zeroifnull(F.octet_length("row.text")).cast("bigint") + ENTRY_BYTES
    hash_sizes = stage(
        hashed_df.groupBy("hash").agg(
            F.sum(entry_size).alias("load"), F.count("*").alias("n")
        )
    )
    capacity = bucket_bytes or _get_default_capacity(hash_sizes.rows)
    is_skewed = F.col("load") > SKEW_THRESHOLD_RATIO * capacity

    global_depth, slots_df = _grow_directory(
        hash_sizes.rows.filter(~is_skewed), capacity
    )
    directory = stage(slots_df, folder=f"{folder}/directory").rows
    skewed_df = hash_sizes.rows.filter(is_skewed)
    partitioned_df = _partition_by_bucket(
        _assign_buckets(hashed_df, directory, global_depth),
        directory,
        skewed_df,
        capacity,
    )
    entries = _write_entries(
        _build_hash_chains(_add_comparison_columns(partitioned_df, normalise)),
        f"{folder}/entries",
        normalise,
    )
    return HashIndex(directory, global_depth, entries, normalise, hash_function)


def open_hash_index(
    spark: SparkSession,
    folder: str,
    normalise: Callable[[Column], Column] = without_white_space,
    hash_function: Callable[[Column], Column] = F.xxhash64,
) -> HashIndex:
    """Load an index written by `build_hash_index`.

    ``normalise`` and ``hash_function`` must match those used to build it.
    """
    directory, entries = map(
        spark.read.parquet, (f"{folder}/directory", f"{folder}/entries")
    )
    (global_depth,) = directory.agg(F.max("depth")).first()
    return HashIndex(
        directory,
        global_depth,
        _filter_unpaged_entries(entries),
        normalise,
        hash_function,
    )


def _add_hash(
    docs: DataFrame, normalise: Callable, hash_function: Callable
) -> DataFrame:
    """Pair each row with the hash of its normalised text.

    Rehashing distributes the leading bits of any hash evenly, so bucket splits separate its values.
    """
    text_hash = F.xxhash64(hash_function(normalise(F.col("text"))))
    return docs.select(text_hash.alias("hash"), F.struct("*").alias("row"))


def _get_default_capacity(hash_sizes: DataFrame) -> int:
    """``spark.sql.files.maxPartitionBytes``, or less if that would leave cores without a bucket."""
    spark = hash_sizes.sparkSession
    bytes_per_core = _sum_loads(hash_sizes) // spark.sparkContext.defaultParallelism
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(max_partition_bytes, max(2 * bytes_per_core, MIN_BUCKET_BYTES))


def _sum_loads(hash_sizes: DataFrame) -> int:
    return hash_sizes.agg(F.zeroifnull(F.sum("load"))).first()[0]


def _grow_directory(hash_sizes: DataFrame, capacity: int) -> tuple[int, DataFrame]:
    """Double the directory until no bucket exceeds capacity; return its global depth and slots.

    Starts at the greatest depth at which the average bucket would still be full.
    """
    depth = max(_sum_loads(hash_sizes) // capacity, 1).bit_length() - 1
    directory = hash_sizes.sparkSession.range(2**depth).selectExpr(
        "id AS slot", f"{depth} AS depth"
    )
    while True:
        buckets = hash_sizes.groupBy(_leading_bits(F.col("hash"), depth).alias("slot"))
        splits = checkpoint(
            buckets.agg((F.sum("load") > capacity).alias("split")).filter("split")
        )
        if not splits.count:
            break
        # Doubling turns each slot into two, which share a bucket unless that bucket splits.
        directory = attach(directory, splits, ["slot"]).selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "IF(split, depth + 1, depth) AS depth",
        )
        depth += 1
    is_bucket_start = F.expr(
        f"int(slot > 0 AND slot % shiftleft(1L, {depth} - depth) = 0)"
    )
    return depth, running_total(directory, [], ["slot"], is_bucket_start, "bucket")


def _assign_buckets(
    hashed_df: DataFrame, directory: DataFrame, global_depth: int
) -> DataFrame:
    """Look up each ``hash`` in the directory and add its ``bucket``."""
    slot_group = F.expr(f"slot DIV {SLOTS_PER_ROW}").alias("slots")
    # Buckets are numbered in slot order, so sorting puts each one at its slot's array index.
    lookup_df = directory.groupBy(slot_group).agg(
        F.sort_array(F.collect_list("bucket")).alias("bucket")
    )
    with_slot_df = hashed_df.withColumn(
        "slot", _leading_bits(F.col("hash"), global_depth)
    )
    joined_df = attach(with_slot_df.select("*", slot_group), lookup_df, ["slots"])
    return joined_df.selectExpr(
        *hashed_df.columns, f"int(bucket[int(slot % {SLOTS_PER_ROW})]) AS bucket"
    )


def _partition_by_bucket(
    bucketed_df: DataFrame, directory: DataFrame, skewed_df: DataFrame, capacity: int
) -> DataFrame:
    """Repartition into one partition per bucket, followed by one per overflow page.

    Overflow pages are sized to about half capacity. A row is ``paged`` if its hash spans several
    pages, in which case its duplicates may be in other partitions.
    """
    (num_partitions,) = directory.agg(F.max("bucket") + 1).first()
    partition_exprs = {"owner": F.col("bucket"), "paged": F.lit(False)}
    if not skewed_df.isEmpty():
        page_counts = skewed_df.select(
            "hash", F.least(F.ceil(2 * skewed_df.load / capacity), "n").alias("pages")
        )
        overflow = checkpoint(
            running_total(page_counts, [], ["hash"], F.col("pages"), "pages_so_far")
        )
        # Include the partition ID in the salt so that fully identical rows are also distributed.
        salt = F.pmod(F.xxhash64("row.doc_id", F.spark_partition_id()), F.col("pages"))
        overflow_partition = num_partitions + F.col("pages_so_far") - 1 - salt
        partition_exprs = {
            "owner": F.coalesce(overflow_partition, "bucket"),
            "paged": F.zeroifnull("pages") > 1,
        }
        bucketed_df = attach(bucketed_df, overflow, ["hash"])
        num_partitions += overflow.rows.agg(F.max("pages_so_far")).first()[0]
    partition_cols = (
        value.cast("int").alias(name) for name, value in partition_exprs.items()
    )
    return bucketed_df.select("hash", "row", "bucket", *partition_cols).repartitionById(
        num_partitions, "owner"
    )


def _write_entries(
    entries: DataFrame, folder: str, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Write entries by bucket, then deduplicate paged ones across pages and append the result."""
    staged = stage(entries, ["paged", "bucket"], folder)
    paged_df = staged.rows.filter("paged = 1")
    if not staged.count:
        # Write an empty Parquet file, since a folder with no files cannot be read back.
        staged.rows.drop("paged", "bucket").write.parquet(f"{folder}/paged=0/bucket=0")
    if paged_df.isEmpty():
        return _filter_unpaged_entries(staged.rows)
    cross_page_df = _deduplicate_across_pages(
        _add_comparison_columns(paged_df.filter("kept"), normalise)
    )
    reconciled_df = attach(paged_df, cross_page_df, _CHAIN_ENTRY_KEYS).withColumns(
        {
            "keep_id": F.expr("IF(wins IS NULL, keep_id, overall_id)"),
            "group_size": F.coalesce("overall_size", "group_size"),
            "kept": F.col("kept") & F.coalesce("wins", F.lit(True)),
            "paged": F.lit(0),
        }
    )
    reconciled_df.select(paged_df.columns).write.partitionBy("paged", "bucket").mode(
        "append"
    ).parquet(folder)
    return _filter_unpaged_entries(
        entries.sparkSession.read.schema(entries.schema).parquet(folder)
    )


def _filter_unpaged_entries(entries: DataFrame) -> DataFrame:
    return entries.filter("paged = 0").drop("paged")


def _add_comparison_columns(
    df: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {
            "bytes": normalise(F.col("row.text")).cast("binary"),
            "doc_id": F.col("row.doc_id"),
            "length": F.zeroifnull(F.length("row.text")),
        }
    )


def _dedup_sort_order() -> list[Column]:
    return [F.desc("length"), F.asc_nulls_last("doc_id")]


def _build_hash_chains(partitioned_df: DataFrame) -> DataFrame:
    """Number each hash's distinct texts and rank their duplicates, using one sort per partition."""
    hash_window = Window.partitionBy(*_PARTITION_KEYS, "hash")
    chain_window = hash_window.orderBy("bytes", *_dedup_sort_order())
    dedup_window = Window.partitionBy(*_PARTITION_KEYS, "hash", "bytes").orderBy(
        *_dedup_sort_order()
    )
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = partitioned_df.withColumns(
        {
            "kept": F.row_number().over(dedup_window) == 1,
            "keep_id": F.first("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
        }
    )
    return ranked_df.withColumns(
        {
            "link": F.count_if("kept").over(
                chain_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "text_sha256": F.sha2("bytes", 256),
            "row": F.when(F.col("kept"), F.col("row")),
        }
    ).drop("bytes", "length")


def _deduplicate_across_pages(candidates_df: DataFrame) -> DataFrame:
    """Deduplicate the overflow pages' kept entries by bytes. A text has at most one per page."""
    dedup_window = Window.partitionBy("hash", "bytes").orderBy(
        *_dedup_sort_order(), "owner"
    )
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates_df.select(
            *_CHAIN_ENTRY_KEYS,
            "group_size",
            F.first("doc_id").over(group_window).alias("overall_id"),
            F.sum("group_size").over(group_window).alias("overall_size"),
            (F.row_number().over(dedup_window) == 1).alias("wins"),
        )
        .filter("overall_size > group_size")
        .drop("group_size")
    )


def _leading_bits(value: Column, num_bits: int) -> Column:
    return (
        F.shiftrightunsigned(value, 64 - num_bits)
        if num_bits
        else F.lit(0).cast("bigint")
    )
