"""Infer a wrapper for each host from all its pages, and use it to extract their main text."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from masterloom.llm import wrappers
from masterloom.llm.html_tokens import HINTS, TEXT, Page, parse_page
from masterloom.llm.main_text import MIN_SUPPORT, extract_article_text
from masterloom.llm.tasks import Batches, map_batches, to_record_batches
from masterloom.llm.urls import url_host
from masterloom.llm.wrappers import (
    PageFrequency,
    Term,
    flatten,
    generalise,
    hash_text,
    build_page_wrapper,
)
from masterloom.operators.dedupe import keep_first
from masterloom.operators.joins import attach, fits_broadcast
from masterloom.workspace import checkpoint, stage

# A wrapper records a text as common if it appears on at least 1/N of the pages that have its slot.
COMMON_FREQUENCY_DIVISOR = 10

# Maximum number of tasks that align one host's page shapes. A final task merges their results.
PARTITIONS_PER_HOST = 256

# Target number of a host's pages per task when the wrappers are too large to broadcast.
PAGES_PER_TASK = 2000

# Number of rows a task converts to Python objects at a time.
ROWS_PER_BATCH = 500

# Maximum number of emitted shapes cached per task. Eviction only causes a shape to be re-emitted.
SHAPE_CACHE_SIZE = 100_000

_BLOCK_TYPE = pa.struct(
    {
        **dict.fromkeys(("slot", "path", "text", "chars"), pa.int64()),
        "is_first": pa.bool_(),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "identity": pa.int64(),
        "shape": pa.int64(),
        "blocks": pa.list_(_BLOCK_TYPE),
        "wrapper": pa.string(),
    }
)
_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "shape": pa.int64(), "wrapper": pa.string()}
)
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_SHAPE_KEYS = ["host", "shape"]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from ``url`` and ``html``, as JSON for `wrappers.loads`.

    Only page outlines (the shape and a hash of each text) are shuffled, never the HTML. Counting
    the distinct pages that contain each text determines how much of each slot's content varies.
    The distinct shapes are then aligned in hash order, so the result is independent of
    partitioning.

    Wrappers cover whole pages, duplicate pages count once, and each of a host's layouts becomes a
    branch of its wrapper. Only terms unique to one page are pruned, since they can be recovered
    from that page. Pages without a host are dropped, and empty input produces no wrappers.
    """
    with_host_df = pages.select(url_host(F.col("url")).alias("host"), "html").dropna(
        subset="host"
    )
    outlines = stage(_map_rows(with_host_df, _build_outlines, _OUTLINE_SCHEMA)).rows
    captures = outlines[[*_SHAPE_KEYS, "identity", "blocks"]]
    tie_breakers = ["shape", F.xxhash64("blocks")]
    distinct_pages = stage(
        keep_first(captures, ["host", "identity"], tie_breakers)
    ).rows

    shape_wrappers = outlines.select(*_SHAPE_KEYS, "wrapper").dropna()
    shapes = shape_wrappers.unionByName(
        _slots(distinct_pages), allowMissingColumns=True
    )
    partial_wrappers = _align_shapes(shapes, PARTITIONS_PER_HOST, _infer_shape_wrapper)
    return _align_shapes(
        partial_wrappers, 1, lambda rows: wrappers.loads(next(rows)[0])
    ).drop("shape")


def extract_main_text(
    pages: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with one block per line.

    ``wrappers_df`` is the output of `infer_wrappers`, and is inferred from ``pages`` by default.
    If a page has a null URL or its host has no wrapper, only its own markup is used. The text is
    empty if ``html`` is null or has no article. Duplicates of a page never cause its text to be
    classified as template. Other columns are ignored, and empty input produces empty output.

    Each task parses a host's wrapper once. Wrappers are broadcast if their measured size allows;
    otherwise pages and wrappers are co-partitioned by host, with large hosts salted.
    """
    input_df = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    host_wrappers = checkpoint(
        (infer_wrappers(input_df) if wrappers_df is None else wrappers_df)[
            "host", "wrapper"
        ]
    )
    with_host_df = input_df.select(url_host(F.col("url")).alias("host"), "*")
    if not fits_broadcast(host_wrappers):
        return _map_rows(
            _colocate_pages_with_wrappers(with_host_df, host_wrappers.rows),
            _extract_shuffled,
            _TEXT_SCHEMA,
        )
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
        dict(host_wrappers.rows.collect())
    )

    def extract_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for host, host_rows in groupby(rows, itemgetter(0)):
            yield from _extract(
                (row[1:] for row in host_rows), broadcast_wrappers.value.get(host)
            )

    return _map_rows(
        with_host_df.sortWithinPartitions("host"), extract_partition, _TEXT_SCHEMA
    )


def _build_outlines(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each page's outline, with wrapper JSON only for the task's first page of each shape.

    The root is treated as a slot with empty text, so its text count gives the page count.
    """
    emitted_shapes = set()
    for host, html in rows:
        page = parse_page(html)
        terms, parents = flatten(build_page_wrapper(page))
        blocks, seen = [], set()
        for slot, (term, path) in enumerate(
            zip(terms, wrappers.hash_paths(terms, parents, host))
        ):
            for node in term.nodes if term.is_text or not slot else ():
                block_key = path, hash_text(page.texts[node])
                blocks.append(
                    (slot, *block_key, len(page.texts[node]), block_key not in seen)
                )
                seen.add(block_key)
        wrapper_json = wrappers.dumps(terms[0])
        shape = hash_text(f"{host} {wrapper_json}")
        yield host, _fingerprint_page(page), shape, blocks, (
            None if shape in emitted_shapes else wrapper_json
        )
        if len(emitted_shapes) == SHAPE_CACHE_SIZE:
            emitted_shapes.clear()
        emitted_shapes.add(shape)


def _fingerprint_page(page: Page) -> int:
    """Hash a page's text to identify duplicate captures.

    Links and text directly inside suspected boilerplate are ignored, unless there is no other text.
    """
    labels = page.labels
    content_texts = [
        text
        for label, parent, text in zip(*page)
        if label.tag == TEXT
        and label.role not in HINTS
        and labels[parent].role not in HINTS
    ]
    return hash_text("\n".join(content_texts or page.texts))


def _slots(pages: DataFrame) -> DataFrame:
    """Aggregate text counts, variable and common character counts, and common texts per shape slot.

    A slot has at most `COMMON_FREQUENCY_DIVISOR` times as many common texts as the average page has
    texts in that slot. Slots whose path occurs on only one page are dropped.
    """
    blocks = pages.select(*_SHAPE_KEYS, F.inline("blocks"))
    page_paths = pages.selectExpr(
        "explode(array_distinct(blocks.path)) AS path", "NULL AS text"
    )
    by_path_and_text = (
        blocks.where("is_first")["path", "text"]
        .union(page_paths)
        .groupBy("path", "text")
    )
    has_min_support = F.col("pages") >= F.when(F.isnull("text"), 2).otherwise(
        MIN_SUPPORT
    )
    page_counts = stage(
        by_path_and_text.agg(F.count("*").alias("pages")).where(has_min_support)
    ).rows

    shared_paths = checkpoint(
        page_counts.where("text IS NULL").selectExpr("path", "pages AS of")
    )
    recurring_texts = attach(page_counts.dropna(), shared_paths, ["path"])
    common_texts = recurring_texts.where(
        F.col("pages") * COMMON_FREQUENCY_DIVISOR >= F.col("of")
    )
    return (
        attach(
            attach(blocks, shared_paths, ["path"], "semi"),
            common_texts,
            ["path", "text"],
        )
        .groupBy(*_SHAPE_KEYS, "slot")
        .agg(
            F.count("*").alias("texts"),
            F.expr("sum(IF(pages IS NULL, chars, 0)) AS own_chars"),
            F.expr("sum(IF(pages IS NULL, 0, chars)) AS common_chars"),
            F.expr(
                "collect_set(IF(pages IS NULL, NULL, struct(text, pages, of))) AS common"
            ),
        )
    )


def _infer_shape_wrapper(rows: Iterator[tuple]) -> Term | None:
    """Build the wrapper for all pages of one shape from its `_slots` rows and wrapper JSON rows.

    Retains those slots and their ancestors, plus unnamed empty elements, which help with alignment.
    """
    slot_stats, shape_json = {}, None
    for wrapper_json, slot, *stats in rows:
        slot_stats[slot], shape_json = stats, wrapper_json or shape_json
    if 0 not in slot_stats:
        return None
    terms, parents = flatten(wrappers.loads(shape_json))
    retained_terms = set()
    for index, term in reversed(list(enumerate(terms))):
        term.pages = slot_stats[0][0]
        if index and index in slot_stats:
            _, term.own_chars, term.common_chars, common_texts = slot_stats[index]
            term.common = {
                entry["text"]: PageFrequency(entry["pages"], entry["of"])
                for entry in common_texts
            }
        if index in slot_stats or term in retained_terms:
            retained_terms.update((term, terms[max(parents[index], 0)]))
        elif not (term.children or term.is_text or term.label.name):
            retained_terms.add(term)
    return wrappers.prune(terms[0], set(terms) - retained_terms)


def _align_shapes(
    shapes: DataFrame, num_buckets: int, load_wrapper: Callable[[Iterator], Term | None]
) -> DataFrame:
    """Bucket each host's shapes by hash and merge each bucket into one wrapper.

    The output ``shape`` column holds the bucket number.
    """

    def merge_wrappers(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, bucket_rows in groupby(rows, itemgetter(0, 1)):
            shape_wrappers = (
                load_wrapper(row[3:] for row in shape_rows)
                for _, shape_rows in groupby(bucket_rows, itemgetter(2))
            )
            if first := next(valid_wrappers := filter(None, shape_wrappers), None):
                yield *key, wrappers.dumps(reduce(generalise, valid_wrappers, first))

    bucket = (F.col("shape") % num_buckets).alias("part")
    partitioned_df = shapes.select(
        "host", bucket, *shapes.drop("host").columns
    ).repartition("host", "part")
    return _map_rows(
        partitioned_df.sortWithinPartitions("host", "part", "shape"),
        merge_wrappers,
        _WRAPPER_SCHEMA,
    )


def _colocate_pages_with_wrappers(
    pages: DataFrame, wrappers_df: DataFrame
) -> DataFrame:
    """Salt each host's pages into groups of bounded size, each preceded by the host's wrapper."""
    salt_counts = pages.groupBy("host").agg(
        F.ceil(F.count("*") / PAGES_PER_TASK).alias("lots")
    )
    skewed_hosts = checkpoint(salt_counts.where("lots > 1"))
    num_salts = F.nvl("lots", F.lit(1))
    salt = F.pmod(F.xxhash64("page_id", "url", F.spark_partition_id()), num_salts)
    salted_pages = attach(pages, skewed_hosts, ["host"]).withColumn("lot", salt)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_wrappers = attach(wrappers_df, skewed_hosts, ["host"]).withColumn(
        "lot", all_salts
    )
    return (
        salted_pages.unionByName(replicated_wrappers, allowMissingColumns=True)
        .repartition("host", "lot")
        .sortWithinPartitions("host", "lot", F.isnull("wrapper"))
        .select("host", "wrapper", "page_id", "url", "html")
    )


def _extract_shuffled(rows: Iterable[tuple]) -> Iterator[tuple]:
    wrapper_by_host = {}
    for (host, wrapper_json), host_rows in groupby(rows, itemgetter(0, 1)):
        if wrapper_json:
            wrapper_by_host = {host: wrapper_json}
        else:
            yield from _extract(
                (row[2:] for row in host_rows), wrapper_by_host.get(host)
            )


def _extract(pages: Iterable[tuple], wrapper_json: str | None) -> Iterator[tuple]:
    wrapper = wrappers.loads(wrapper_json) if wrapper_json else None
    return (
        (page_id, url, extract_article_text(parse_page(html), wrapper))
        for page_id, url, html in pages
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
            for row in zip(*batch.slice(start, ROWS_PER_BATCH).to_pydict().values())
        )
        return to_record_batches(func(rows), schema, ROWS_PER_BATCH)

    return map_batches(df, process_batches, from_arrow_schema(schema))
