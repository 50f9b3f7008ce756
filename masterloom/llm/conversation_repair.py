"""Repair conversation structure with minimum-cost edits.

Spark classifies each turn's fault, sorts the turns and applies the edits. Python workers receive
one symbol per turn, compress many conversations into one grammar, and solve each rule once.

Conversations of any length are split into size-bounded chunks (the ``piece`` column). A tree
reduction multiplies their matrices to determine the entry and exit states for each chunk's edits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from masterloom.llm import turn_edits
from masterloom.llm.tasks import Batches, map_batches, to_record_batches
from masterloom.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    EditPlanner,
)
from masterloom.operators.joins import attach, join_null_safe
from masterloom.operators.ordering import running_total, with_neighbours
from masterloom.workspace import checkpoint, stage

# Per-chunk metrics, summed to get the totals for a conversation.
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Estimated overhead per turn, in addition to its role and text.
TURN_BYTES = 128

# Maximum number of matrices multiplied at each node of the reduction tree.
FAN_IN = 1024

# Sort key within a conversation. Kept small because range partitioning samples it.
_ORDER = ["turn", "role", "opening", "digest"]
_OPENING_CHARS = 64

_CHUNK_KEYS = ["conv_id", "piece"]


@dataclass(frozen=True)
class Repair:
    """Repaired conversations, with one row per chunk, keyed by ``conv_id`` and ``piece``.

    Each chunk has the `COUNTS`, an ``audit`` and its repaired ``turns``. ``is_whole`` marks unsplit
    conversations. Nothing is cached, so persist ``pieces`` if you need several views.
    """

    pieces: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns. Sort by ``piece`` and ``place`` for conversation order.

        Each row has ``role``, ``text``, ``edit`` and its original ``turn`` (null if inserted).
        """
        rows = self.pieces.select(
            *_CHUNK_KEYS, F.posexplode("turns").alias("place", "repaired")
        )
        return rows.select(*_CHUNK_KEYS, "place", "repaired.*")

    def counts(self) -> DataFrame:
        """Sum the `COUNTS` for each conversation."""
        return self.pieces.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in COUNTS)
        )

    def report(self) -> DataFrame:
        """Return each conversation's counts, ``audit`` and transcript hash (``repaired_sha256``).

        Transcript lines have the form ``role:text``. Partial hashes cannot be merged, so a split
        conversation's chunks are streamed through one task, which buffers only their audits.
        """
        lines = F.transform(
            "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
        )
        transcript = F.array_join(lines, "\n").alias("transcript")
        chunks = self.pieces.select(
            *_CHUNK_KEYS, "is_whole", *COUNTS, "audit", transcript
        )
        digest = F.sha2("transcript", 256).alias("repaired_sha256")
        unsplit_reports = chunks.where("is_whole").select(
            "conv_id", *COUNTS, "audit", digest
        )
        schema = unsplit_reports.schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def aggregate_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            reports = (
                _add_up(*group) for group in groupby(rows, itemgetter("conv_id"))
            )
            return to_record_batches(reports, arrow_schema, rows_at_once=1)

        split = (
            chunks.where("NOT is_whole")
            .repartition("conv_id")
            .sortWithinPartitions(*_CHUNK_KEYS)
        )
        return unsplit_reports.union(map_batches(split, aggregate_chunks, schema))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_bytes: int = 1024 * 1024
) -> Repair:
    """Edit rows of ``conv_id``, ``turn``, ``role`` and ``text`` so that their roles alternate.

    The role initials of a repaired conversation match ``(s?(ua)+)?``. A row is kept (K), reassigned
    to user or assistant (R) or deleted (D), and empty turns may be inserted (I). The audit records
    the minimum-cost edit sequence, with ties broken by the audit's ASCII order.

    Only a row's first fault is counted: ``blank`` if it has only whitespace, ``duplicate`` if an
    earlier row has the same role and text, or ``truncated`` if it doesn't end in ".", "!" or "?".
    Blank and duplicate rows are always deleted. ``gaps`` counts missing turn numbers between the
    minimum and maximum, and ``illegal`` counts role transitions other than system-user,
    user-assistant and assistant-user.

    Rows are sorted by turn, nulls first, then by role, text prefix and text hash. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output. ``piece_bytes`` limits the chunk size,
    which may be exceeded by one row, and does not affect the repairs.
    """
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    sizes = rows.groupBy("conv_id").agg(F.sum(_estimate_turn_bytes()).alias("size"))
    long_ids = checkpoint(sizes.where(F.col("size") > piece_bytes).select("conv_id"))
    planner = EditPlanner(costs)
    if not long_ids.count:
        return Repair(_repair_chunks(_repair_single_chunk_conversations(rows), planner))
    short_rows, long_rows = (
        attach(rows, long_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    chunks = _cut(long_rows, planner, piece_bytes)
    return Repair(
        _repair_chunks(_repair_single_chunk_conversations(short_rows), planner).union(
            _repair_chunks(chunks, planner)
        )
    )


def _repair_single_chunk_conversations(turns: DataFrame) -> DataFrame:
    """Group each conversation into one chunk for repair, using a single shuffle."""
    dedup_window = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    keyed = _add_sort_keys(turns.repartition("conv_id"))
    flagged = keyed.withColumn("is_repeat", F.row_number().over(dedup_window) > 1)
    return _collect_chunks(flagged, ["conv_id"]).withColumns(
        {
            "piece": F.lit(0).cast("bigint"),
            "is_whole": F.lit(True),
            "symbols": _append_end_symbol(F.col("symbols")),
            "entry": F.lit(turn_edits.START),
            "exit": F.lit(turn_edits.START),
            "before": F.lit(None).cast("struct<turn: bigint, initial: string>"),
        }
    )


def _cut(turns: DataFrame, planner: EditPlanner, piece_bytes: int) -> DataFrame:
    """Split long conversations into chunks with boundary states and the prior row (``before``)."""
    # Break ties by partition ID so range partitioning can split identical, interchangeable rows.
    keyed = _add_sort_keys(turns).withColumn("lot", F.spark_partition_id())
    offsets = running_total(
        keyed, ["conv_id"], [*_ORDER, "lot"], _estimate_turn_bytes(), "end"
    )
    first_offsets = offsets.groupBy("conv_id", "role", "digest").agg(
        F.min("end").alias("end")
    )
    originals = first_offsets.select("conv_id", "end", F.lit(False).alias("is_repeat"))
    flagged = join_null_safe(offsets, originals, ["conv_id", "end"]).fillna(
        {"is_repeat": True}
    )
    with_chunk_ids = flagged.withColumn("piece", F.expr(f"end DIV {piece_bytes}"))
    chunks = stage(_collect_chunks(with_chunk_ids, _CHUNK_KEYS)).rows

    with_last_row = chunks.withColumn("last", F.element_at("rows", -1))
    summaries = with_last_row.select(
        *_CHUNK_KEYS, "symbols", "last.turn", "last.initial"
    )
    symbols = F.when(F.isnull("next"), _append_end_symbol(F.col("symbols"))).otherwise(
        F.col("symbols")
    )
    linked = with_neighbours(
        summaries, ["conv_id"], ["piece"], ["turn", "initial"]
    ).select(
        *_CHUNK_KEYS,
        symbols.alias("symbols"),
        F.col("previous").dropFields("piece").alias("before"),
    )
    linked = stage(linked.withColumn("matrix", planner.matrix(F.col("symbols")))).rows
    states = _compute_boundary_states(
        linked.select(*_CHUNK_KEYS, "matrix"), linked.agg(F.max("piece")).first()[0]
    )
    context = join_null_safe(linked.drop("matrix"), states, _CHUNK_KEYS, "inner")
    joined = join_null_safe(chunks.drop("symbols"), context, _CHUNK_KEYS, "inner")
    return joined.withColumn("is_whole", F.lit(False))


def _compute_boundary_states(matrices: DataFrame, max_chunk_id: int) -> DataFrame:
    """Compute each chunk's ``entry`` and ``exit`` by tree-reducing matrices, then backtracking."""
    parts = F.array_sort(F.collect_list(F.struct("piece", "matrix"))).alias("parts")
    grouped = matrices.groupBy(
        "conv_id", F.expr(f"piece DIV {FAN_IN}").alias("group")
    ).agg(parts)
    groups = grouped.withColumnRenamed("group", "piece")
    if max_chunk_id < FAN_IN:
        groups = groups.withColumns(
            dict.fromkeys(("entry", "exit"), F.lit(turn_edits.START))
        )
    else:
        groups = stage(groups).rows
        product = turn_edits.matrix_product(F.col("parts.matrix")).alias("matrix")
        parent_states = _compute_boundary_states(
            groups.select(*_CHUNK_KEYS, product), max_chunk_id // FAN_IN
        )
        groups = join_null_safe(groups, parent_states, _CHUNK_KEYS, "inner")
    states = turn_edits.best_path_states(
        F.col("parts.matrix"), F.col("entry"), F.col("exit")
    )
    best_paths = groups.select(
        "conv_id", F.col("parts.piece").alias("piece"), states.alias("ends")
    )
    chunks = best_paths.select("conv_id", F.inline(F.arrays_zip("piece", "ends")))
    return chunks.select(*_CHUNK_KEYS, "ends.*")


def _collect_chunks(flagged: DataFrame, group_keys: list[str]) -> DataFrame:
    """Aggregate turns into each chunk's sorted ``rows`` and their encoded ``symbols``."""
    last_char = F.right(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(last_char.isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED)
    )
    initial, (*known_initials, fallback) = (
        F.left("role", F.lit(1)),
        turn_edits.ROLE_INITIALS,
    )
    initial = F.when(initial.isin(known_initials), initial).otherwise(fallback)
    row = F.struct(
        *_ORDER, "is_repeat", "text", fault.alias("fault"), initial.alias("initial")
    )
    symbols = F.transform(
        "rows", lambda turn: turn_edits.encode_turn(turn.initial, turn.fault)
    )
    chunks = flagged.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    return chunks.withColumn("symbols", F.array_join(symbols, ""))


def _repair_chunks(chunks: DataFrame, planner: EditPlanner) -> DataFrame:
    def count_faults(fault: int) -> Column:
        return F.size("rows") - F.size(F.array_remove("rows.fault", fault))

    def apply_edit(step: Column) -> Column:
        row = F.get("rows", step.row)
        role = F.coalesce(step.role, row.role)
        text = F.nvl(row.text, F.lit(""))
        fields = {"turn": row.turn, "role": role, "text": text, "edit": step.edit}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    turn_nums = F.array_distinct(
        F.array_compact(F.array_append("rows.turn", F.col("before.turn")))
    )
    planned = chunks.withColumns(
        {
            "plan": planner.plan(F.col("symbols"), F.col("entry"), F.col("exit")),
            "numbers": turn_nums,
            "initials": F.concat_ws("", "before.initial", "rows.initial"),
        }
    )
    turn_range = F.try_subtract(F.array_max("numbers"), F.array_min("numbers"))
    n_valid_transitions = F.regexp_count("initials", F.lit("[sa](?=u)|u(?=a)"))
    counts = (
        F.when(F.size("numbers") == 0, 0).otherwise(
            turn_range - (F.size("numbers") - 1)
        ),
        *map(count_faults, (BLANK, DUPLICATE, TRUNCATED)),
        F.length("initials") - 1 - n_valid_transitions,
        F.col("plan.cost"),
    )
    return planned.select(
        *_CHUNK_KEYS,
        "is_whole",
        *(value.cast("bigint").alias(name) for name, value in zip(COUNTS, counts)),
        "plan.audit",
        F.transform("plan.steps", apply_edit).alias("turns"),
    )


def _add_sort_keys(turns: DataFrame) -> DataFrame:
    text_prefix = F.left("text", F.lit(_OPENING_CHARS))
    return turns.withColumns({"opening": text_prefix, "digest": F.sha2("text", 256)})


def _estimate_turn_bytes() -> Column:
    return F.octet_length("text").cast("bigint") + F.octet_length("role") + TURN_BYTES


def _append_end_symbol(symbols: Column) -> Column:
    return F.concat(
        symbols, F.lit(chr(turn_edits.FIRST_LETTER + turn_edits.END_SYMBOL))
    )


def _add_up(conv_id: object, chunks: Iterator[dict]) -> tuple:
    totals = dict.fromkeys(COUNTS, 0)
    audits = []
    hasher = sha256()
    separator = b""
    for chunk in chunks:
        for name, total in totals.items():
            is_valid_sum = (
                None not in (total, chunk[name]) and total + chunk[name] < 2**63
            )
            totals[name] = total + chunk[name] if is_valid_sum else None
        audits.append(chunk["audit"])
        if chunk["transcript"]:
            hasher.update(separator + chunk["transcript"].encode())
            separator = b"\n"
    return conv_id, *totals.values(), "".join(audits), hasher.hexdigest()
