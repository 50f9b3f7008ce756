"""Detect and remove benchmark contamination in training text."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from masterloom.llm.arrays import bounds_to_row_indices, find_run_bounds
from masterloom.llm.suffix_automaton import SuffixAutomaton
from masterloom.llm.tasks import Batches, map_batches
from masterloom.llm.window_screen import WindowPrefilter, hash_item_windows
from masterloom.llm.words import ALPHANUMERIC, Words, split_words, slice_text_batches
from masterloom.operators.joins import attach
from masterloom.operators.ordering import running_total
from masterloom.workspace import stage

# Bytes of benchmark text per automaton. Each task needs about 150 times as much memory to hold it.
BLOCK_BYTES = 1_000_000

# Target bytes of candidate text per task when matching against blocks after the first.
CANDIDATE_BYTES = 16 * 1024 * 1024

# Partial prefilters are merged in chunks of this size, each by a single task.
CHUNK_BYTES = 1024 * 1024

_HITS_SCHEMA = pa.schema(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "items": pa.list_(pa.string()),
        "longest_match": pa.int64(),
    }
)
_FINDINGS_SCHEMA = pa.schema(
    [
        *_HITS_SCHEMA,
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("clean_text", pa.string()),
    ]
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    max_words: int = 10,
    max_item_share: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find and remove every span of text that a document shares with a benchmark item.

    A span matches once it reaches ``max_words`` consecutive words of an item, or covers
    ``max_item_share`` of the item. Words are runs of letters, digits and non-ASCII characters,
    with ASCII letters lowercased. Returns, for each row of ``docs``:

    - ``doc_id``, ``n_words`` and ``n_hit``, the number of words in matching spans;
    - ``spans``, as ``start`` and ``end`` word offsets, merged where overlapping or adjacent;
    - ``longest_match``, the word count of the longest contiguous match with a single item;
    - ``items``, the distinct ``item_id`` values of the matched items, as sorted strings;
    - ``clean_text``, the text with each span replaced by a newline.

    Null texts have no words and stay null. Items without words match nothing; items with a null ID
    are matched but not listed. Duplicate rows and items do not affect other results. Empty input
    produces empty output, and an empty benchmark leaves every document unchanged.

    Each task holds an automaton of at most ``block_bytes`` of benchmark text plus one item. A
    single-block benchmark takes one corpus scan and no shuffle. Larger ones take two scans: texts
    that pass a `WindowPrefilter` are routed to the remaining blocks they share a window with.
    """
    df = docs.select("doc_id", "text")
    return _find_overlaps(
        df, benchmark, _MatchThresholds(max_words, max_item_share), block_bytes
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_words: int = 10,
    max_item_share: float = 1.0,
    max_document_share: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_benchmark_overlap` from ``text``, preserving all columns.

    Documents with more than ``max_document_share`` of their words in those spans are dropped; 0
    drops every contaminated document. Other columns, such as a stored length, are not updated.
    """
    metadata = F.struct("*").withField("text", F.lit(""))
    df = docs.select(metadata.alias("row"), "text")
    return (
        _find_overlaps(
            df, benchmark, _MatchThresholds(max_words, max_item_share), block_bytes
        )
        .where(F.col("n_hit") <= max_document_share * F.col("n_words"))
        .select(F.col("row").withField("text", F.col("clean_text")).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _MatchThresholds:
    """Word count and item coverage thresholds. A span matches once it reaches either."""

    max_words: int
    max_item_share: float

    def __post_init__(self):
        if self.max_words < 1 or not 0 < self.max_item_share <= 1:
            raise ValueError(
                "max_words must be positive, and max_item_share above 0 and at most 1"
            )

    def window_sizes(self, items: Words) -> np.ndarray:
        required_words = np.ceil(self.max_item_share * np.diff(items.bounds)).astype(
            np.int64
        )
        return np.minimum(required_words, self.max_words)


@dataclass
class _Hits:
    """Matches in one document. Spans are sorted, non-overlapping and non-adjacent."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    items: set[str] = field(default_factory=set)
    longest_match: int = 0

    def cover(self, start: int, end: int) -> None:
        """Add a span, merging overlapping or adjacent ones. Must be called in ``end`` order."""
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, end))

    def absorb(self, spans: list[dict], items: list[str], longest_match: int) -> None:
        """Merge in the hits from other benchmark blocks."""
        all_spans = [*self.spans, *((span["start"], span["end"]) for span in spans)]
        self.spans = []
        for start, end in sorted(all_spans, key=lambda span: span[1]):
            self.cover(start, end)
        self.items.update(items)
        self.longest_match = max(self.longest_match, longest_match)

    def as_row(self) -> dict:
        return {**vars(self), "items": sorted(self.items)}


class _Matcher:
    """Matches texts against one benchmark block using a suffix automaton."""

    def __init__(self, items: pa.Table, thresholds: _MatchThresholds):
        words = _tokenize(items["text"].combine_chunks())
        encoded = words.tokens.dictionary_encode()
        token_ids = encoded.indices.to_pylist()
        sequences = [
            token_ids[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        window_sizes = thresholds.window_sizes(words).tolist()
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        self.shortest = min(filter(None, window_sizes), default=1)
        self.automaton = SuffixAutomaton(sequences, window_sizes)

    def find(self, words: Words) -> dict[int, _Hits]:
        """Return hits keyed by row index, omitting texts with no matches.

        An out-of-vocabulary word resets the automaton to its root, so each run of in-vocabulary
        words is scanned independently. Runs shorter than the smallest window are skipped.
        """
        token_ids = pc.fill_null(
            pc.index_in(words.tokens, self.vocabulary), -1
        ).to_numpy()
        row_indices = bounds_to_row_indices(words.bounds)
        bounds = find_run_bounds(token_ids >= 0, row_indices)
        runs = np.flatnonzero(
            (np.diff(bounds) >= self.shortest) & (token_ids[bounds[:-1]] >= 0)
        )

        hits_by_row: dict[int, _Hits] = {}
        matched_windows = set()
        for start, stop in zip(bounds[runs].tolist(), bounds[runs + 1].tolist()):
            for end, state, size, match_len in self.automaton.scan(
                token_ids[start:stop].tolist()
            ):
                row = int(row_indices[start])
                end += start - int(words.bounds[row])
                hits = hits_by_row.get(row) or hits_by_row.setdefault(row, _Hits())
                hits.cover(end - size, end)
                hits.longest_match = max(hits.longest_match, match_len)
                matched_windows.add((row, state, size))
        for row, state, size in matched_windows:
            item_ids = (
                self.item_ids[index] for index in self.automaton.windows[state][size]
            )
            hits_by_row[row].items.update(
                item_id for item_id in item_ids if item_id is not None
            )
        return hits_by_row


def _find_overlaps(
    df: DataFrame, benchmark: DataFrame, thresholds: _MatchThresholds, block_bytes: int
) -> DataFrame:
    """Replace ``text`` with the columns of `_FINDINGS_SCHEMA`.

    The final scan matches against the first block and merges in the few hits from the other blocks.
    """
    items, n_blocks = _assign_blocks(benchmark, block_bytes)
    first_block = items.where("block = 0")
    other_blocks = items.where("block > 0")
    passthrough = df.drop("text").schema.fields
    if n_blocks > 1:
        prefilter = _build_prefilter(
            other_blocks, thresholds, (n_blocks - 1) * block_bytes
        )
        prior_hits = _find_prefiltered_hits(
            df.select("text"), other_blocks, thresholds, prefilter
        )
        df = attach(df.withColumn("digest", _hash_text()), prior_hits, ["digest"]).drop(
            "digest"
        )
    build_matcher = partial(_Matcher, first_block.toArrow(), thresholds)
    schema = StructType([*passthrough, *from_arrow_schema(_FINDINGS_SCHEMA)])
    return map_batches(
        df,
        partial(_build_findings, build_matcher, [f.name for f in passthrough]),
        schema,
    )


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the deduplicated items, each in a size-bounded ``block``, and the block count."""
    items = stage(benchmark.select(F.col("item_id").cast("string"), "text").distinct())
    if items.size_in_bytes <= block_bytes:
        return items.rows.withColumn("block", F.lit(0)), 1
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    offsets = running_total(items.rows, [], ["item_id", "text"], item_bytes, "through")
    block = F.floor((F.col("through") - item_bytes) / block_bytes).alias("block")
    staged = stage(offsets.select("item_id", "text", block)).rows
    return staged, staged.select("block").distinct().count()


def _build_prefilter(
    items: DataFrame, thresholds: _MatchThresholds, size_in_bytes: int
) -> WindowPrefilter:
    """Build and merge the items' prefilter on executors, collecting only the merged result."""
    schema = "start bigint, bits binary, sizes array<bigint>"

    def serialize_chunk(
        start: int, bits: np.ndarray, sizes: set[int]
    ) -> pa.RecordBatch:
        sizes_array = pa.array([sorted(sizes)], pa.list_(pa.int64()))
        return pa.record_batch(
            {"start": [start], "bits": [bits.tobytes()], "sizes": sizes_array}
        )

    def build_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        local = WindowPrefilter(size_in_bytes)
        for batch in slice_text_batches(batches):
            words = _tokenize(batch["text"])
            local.add(words, thresholds.window_sizes(words))
        for start in range(0, len(local.bits), CHUNK_BYTES):
            yield serialize_chunk(
                start, local.bits[start : start + CHUNK_BYTES], local.sizes
            )

    def merge_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for start, group in groupby(rows, itemgetter("start")):
            partials = (
                (np.frombuffer(row["bits"], np.uint8), set(row["sizes"]))
                for row in group
            )
            yield serialize_chunk(
                start, *reduce(lambda a, b: (a[0] | b[0], a[1] | b[1]), partials)
            )

    chunks = map_batches(items.select("text"), build_chunks, schema)
    sorted_chunks = chunks.repartition("start").sortWithinPartitions("start")
    prefilter = WindowPrefilter(size_in_bytes)
    for start, bits, sizes in map_batches(
        sorted_chunks, merge_chunks, schema
    ).collect():
        prefilter.bits[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
        prefilter.sizes.update(sizes)
    return prefilter


def _route_candidates(
    candidates: DataFrame,
    items: DataFrame,
    thresholds: _MatchThresholds,
    prefilter: WindowPrefilter,
) -> DataFrame:
    """Return one row per candidate text and ``block`` that share a window hash."""

    def hash_items(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = _tokenize(batch["text"])
            for row_indices, hashes in hash_item_windows(
                words, thresholds.window_sizes(words)
            ):
                blocks = batch["block"].take(row_indices)
                yield pa.record_batch({"hash": hashes.view(np.int64), "block": blocks})

    def hash_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for row_indices, hashes in prefilter.candidates(_tokenize(batch["text"])):
                digests = batch["digest"].take(row_indices)
                yield pa.record_batch(
                    {"hash": hashes.view(np.int64), "digest": digests}
                )

    blocks = F.collect_set("block").alias("blocks")
    block = F.explode("blocks").alias("block")
    index = (
        map_batches(items, hash_items, "hash bigint, block bigint")
        .groupBy("hash")
        .agg(blocks)
    )
    candidate_hashes = map_batches(
        candidates, hash_candidates, "hash bigint, digest string"
    )
    hash_matches = attach(candidate_hashes, index, ["hash"], "inner").select(
        "digest", block
    )
    routed = attach(
        candidates, hash_matches.groupBy("digest").agg(blocks), ["digest"], "inner"
    )
    return stage(routed).rows.select("digest", "text", block)


def _match_blocks(
    routed: DataFrame, items: DataFrame, thresholds: _MatchThresholds
) -> DataFrame:
    """Return hits per text and block. Skewed blocks are salted and replicated across tasks."""
    schema = _HITS_SCHEMA.append(pa.field("digest", pa.string()))

    def match_block(block: pa.Table, texts: pa.Table) -> pa.Table:
        hit_batches = _match_batches(
            partial(_Matcher, block, thresholds), texts.to_batches()
        )
        return pa.Table.from_batches(
            [batch.cast(schema) for batch in hit_batches], schema
        )

    n_salts = F.ceil(F.sum(F.octet_length("text")) / CANDIDATE_BYTES).alias("salts")
    salt_counts = stage(routed.groupBy("block").agg(n_salts))
    text_salt = F.pmod(F.xxhash64("digest"), F.col("salts"))
    exploded_salts = F.expr("explode(sequence(0L, salts - 1))")
    texts = attach(routed, salt_counts, ["block"], "inner").withColumn(
        "salt", text_salt
    )
    blocks = attach(items, salt_counts, ["block"], "inner").withColumn(
        "salt", exploded_salts
    )
    groups = [df.drop("salts").groupBy("block", "salt") for df in (blocks, texts)]
    return (
        groups[0]
        .cogroup(groups[1])
        .applyInArrow(match_block, from_arrow_schema(schema))
    )


def _find_prefiltered_hits(
    texts: DataFrame,
    items: DataFrame,
    thresholds: _MatchThresholds,
    prefilter: WindowPrefilter,
) -> DataFrame:
    """Aggregate hits into an ``earlier`` struct per text ``digest``. Scans ``texts`` once."""

    def apply_prefilter(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.filter(prefilter.lets_through(_tokenize(batch["text"])))

    filtered = map_batches(texts, apply_prefilter, "text string").distinct()
    candidates = stage(filtered.withColumn("digest", _hash_text())).rows
    hits = _match_blocks(
        _route_candidates(candidates, items, thresholds, prefilter), items, thresholds
    )
    combined_hits = F.struct(
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.flatten(F.collect_set("items")).alias("items"),
        F.max("longest_match").alias("longest_match"),
    )
    return hits.groupBy("digest").agg(combined_hits.alias("earlier"))


def _hash_text() -> Column:
    return F.sha2("text", 256)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _match_batches(
    build_matcher: partial, batches: Batches
) -> Iterator[pa.RecordBatch]:
    matcher = build_matcher()
    for batch in slice_text_batches(batches):
        matches = matcher.find(_tokenize(batch["text"]))
        hits = pa.RecordBatch.from_pylist(
            [hit.as_row() for hit in matches.values()], _HITS_SCHEMA
        )
        yield hits.append_column(
            "digest", batch["digest"].take(np.array(list(matches), np.int64))
        )


def _build_findings(
    build_matcher: partial, carried: list[str], batches: Batches
) -> Iterator[pa.RecordBatch]:
    matcher = build_matcher()
    for batch in slice_text_batches(batches):
        words = _tokenize(batch["text"])
        hits_by_row = matcher.find(words)
        if "earlier" in batch.column_names:
            for row, prior_hits in enumerate(batch["earlier"].to_pylist()):
                if prior_hits:
                    hits_by_row.setdefault(row, _Hits()).absorb(**prior_hits)

        results = []
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for row, (text, n_words) in enumerate(
            zip(texts, np.diff(words.bounds).tolist())
        ):
            hits = hits_by_row.get(row) or _Hits()
            results.append(
                {
                    **hits.as_row(),
                    "n_words": n_words,
                    "n_hit": sum(end - start for start, end in hits.spans),
                    "clean_text": (
                        _cut(text, words, row, hits.spans) if hits.spans else text
                    ),
                }
            )
        findings = pa.RecordBatch.from_pylist(results, _FINDINGS_SCHEMA)
        columns = [*batch.select(carried).columns, *findings.columns]
        yield pa.record_batch(columns, [*carried, *_FINDINGS_SCHEMA.names])


def _cut(text: bytes, words: Words, row: int, spans: list[tuple[int, int]]) -> bytes:
    word_offset = words.bounds[row]
    byte_offset = words.text_starts[row]
    segments, position = [], 0
    for start, end in spans:
        segments.append(
            text[position : words.starts[word_offset + start] - byte_offset]
        )
        last_word = word_offset + end - 1
        position = (
            words.starts[last_word]
            - byte_offset
            + words.tokens[last_word].as_buffer().size
        )
    return b"\n".join([*segments, text[position:]])
