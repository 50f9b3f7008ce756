"""Shuffle integer columns as compressed blocks (parcels), keyed by destination partition (route).

A shuffled Spark row takes about 20 bytes, several times the size of a token's text. Sorting,
delta-encoding and compressing entries together reduces that to a few bytes each, but only for large
parcels. A task therefore never splits its entries into more than `FAN_OUT` parcels. With more
routes than that, the shuffle runs in multiple hops: a parcel goes to an intermediate task for a
group of routes, which merges it with other parcels and repartitions the entries.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from masterloom.llm.arrays import find_run_bounds, argsort_columns, sum_by_keys
from masterloom.llm.tasks import Batches, map_batches

PARCEL_SCHEMA = "route int, kind int, payload binary"
ARROW_SCHEMA = pa.schema(
    {"route": pa.int32(), "kind": pa.int32(), "payload": pa.binary()}
)

# Maximum number of parcels that entries are split into per hop. Two hops cover 90,000 routes.
FAN_OUT = 300

# Number of entries that a task buffers before aggregating and before repartitioning, respectively.
SUM_PILE, RELAY_PILE = 150_000, 400_000

# Minimum number of entries at which a separate entropy coding table per byte plane pays off.
OWN_TABLE_ENTRIES = 512

# Number of leading columns (route and key) that are delta-encoded.
_SORTED_COLUMNS = 2

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """A shuffle of one or more hops from any task to routes 0 through ``routes - 1``."""

    routes: int

    @property
    def group_sizes(self) -> list[int]:
        """The number of routes per parcel at each hop. The last value is always 1."""
        n_hops = next(n for n in count(1) if FAN_OUT**n >= self.routes)
        return [ceil(self.routes ** (1 / n_hops)) ** n for n in reversed(range(n_hops))]

    def pack(
        self, routes: np.ndarray, kind: int, *columns: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Pack one parcel per route group. Compression is best if the first column is sorted.

        The source partition ID selects the target partition within each group. This balances the
        load and keeps routing deterministic across task retries.
        """
        group_size = self.group_sizes[hop]
        context = TaskContext.get()
        parcels = pack(routes, kind, *columns, group_size=group_size)
        group_starts = parcels["route"].to_numpy()
        route_offsets = (context.partitionId() if context else 0) % np.minimum(
            group_size, self.routes - group_starts
        )
        return parcels.set_column(
            0, "route", pa.array(group_starts + route_offsets, pa.int32())
        )

    def relay(self, hop: int, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge a route group's incoming parcels and repartition them for the next hop."""
        for kind, rows in groupby(_iter_rows(batches), key=itemgetter(1)):
            for chunk in coalesce_tables(
                (_decode(payload) for *_, payload in rows), RELAY_PILE
            ):
                routes, *columns = chunk.take(argsort_columns(chunk[1]), axis=1)
                yield self.pack(routes, kind, *columns, hop=hop)

    def carry(self, parcels_df: DataFrame) -> DataFrame:
        """Run every shuffle hop except the last, so that each parcel targets a single route."""
        for hop in range(1, len(self.group_sizes)):
            parcels_df = map_batches(
                self._shuffle(parcels_df), partial(self.relay, hop), PARCEL_SCHEMA
            )
        return parcels_df

    def deliver(self, parcels_df: DataFrame) -> DataFrame:
        """Shuffle parcels into one partition per route, sorted by kind."""
        return self._shuffle(self.carry(parcels_df))

    def _shuffle(self, parcels_df: DataFrame) -> DataFrame:
        return parcels_df.repartitionById(self.routes, "route").sortWithinPartitions(
            "route", "kind"
        )


def pack(
    routes: np.ndarray, kind: int, *columns: np.ndarray, group_size: int = 1
) -> pa.RecordBatch:
    """Pack one parcel per route group, keyed by its first route. Preserves order within a route."""
    sort_indices = argsort_columns(routes)
    table = [
        column.astype(np.int64, copy=False).take(sort_indices)
        for column in (routes, *columns)
    ]
    group_starts = table[0] // group_size * group_size
    bounds = find_run_bounds(group_starts)
    table[:_SORTED_COLUMNS] = (
        _delta_encode(column, bounds) for column in table[:_SORTED_COLUMNS]
    )
    # Short matches within a byte plane are coincidental and cost more to encode than they save.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    parcels = zip(*(_split_byte_planes(column, bounds) for column in table))
    payloads = [_encode(parcel, compressor) for parcel in parcels]
    fields = [group_starts[bounds[:-1]].tolist(), [kind] * len(payloads), payloads]
    return pa.record_batch(fields, schema=ARROW_SCHEMA)


def unpack(payload: bytes) -> np.ndarray:
    """Decode a parcel's columns, excluding the route."""
    return _decode(payload)[1:]


def group_by_route(
    batches: Batches,
) -> Iterator[tuple[int, Iterator[tuple[int, Columns]]]]:
    """Yield each route with its parcels, lazily unpacked as ``(kind, columns)`` pairs."""
    for route, parcels in groupby(_iter_rows(batches), key=itemgetter(0)):
        yield route, ((kind, unpack(payload)) for _, kind, payload in parcels)


def coalesce_tables(
    tables: Iterable[Columns], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive tables, yielding each chunk once it reaches ``target_size`` entries."""
    buffer, size = [], 0
    for table in tables:
        buffer.append(table)
        size += len(table[0])
        if size >= target_size:
            chunk = np.concatenate(buffer, axis=1)
            buffer = []
            size = 0
            yield chunk
    if buffer:
        yield np.concatenate(buffer, axis=1)


def partial_sums(tables: Iterable[Columns], n_keys: int = 1) -> Iterator[Columns]:
    """Sum entries grouped by their first ``n_keys`` columns, within chunks of bounded size."""
    return (
        sum_by_keys(chunk[:n_keys], *chunk[n_keys:])
        for chunk in coalesce_tables(tables, SUM_PILE)
    )


def total(tables: Iterable[Columns], n_keys: int = 1) -> Columns:
    """Sum values by key across one or more tables. Memory scales with the number of distinct keys.

    New entries are buffered until there are as many as there are aggregated entries, which keeps
    the total amount of data sorted proportional to the input size.
    """

    def aggregate_buffer() -> Columns:
        chunk = np.concatenate(buffer, axis=1)
        buffer.clear()
        return sum_by_keys(chunk[:n_keys], *chunk[n_keys:])

    buffer, remaining_capacity = [], SUM_PILE
    for table in tables:
        if remaining_capacity <= 0:
            buffer.append(aggregate_buffer())
            remaining_capacity = max(SUM_PILE, len(buffer[0][0]))
        buffer.append(table)
        remaining_capacity -= len(table[0])
    return aggregate_buffer()


def _iter_rows(batches: Batches) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        payloads = (payload.as_py() for payload in batch["payload"])
        yield from zip(batch["route"].to_pylist(), batch["kind"].to_pylist(), payloads)


def _delta_encode(column: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Delta-encode a column, restarting from zero at each parcel boundary."""
    deltas = np.diff(column, prepend=0)
    deltas[bounds[:-1]] = column[bounds[:-1]]
    # ZigZag encoding moves the sign to the lowest bit, so small negative deltas stay small.
    return deltas << 1 ^ deltas >> 63


def _split_byte_planes(column: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Split each parcel's values into one row per byte plane, dropping all-zero high-order planes."""
    max_values = np.maximum.reduceat(column.view(np.uint64), bounds[:-1])
    widths = [(max_value.bit_length() + 7) // 8 for max_value in max_values.tolist()]
    planes = column.view(np.uint8).reshape(-1, 8)[:, : max(widths, default=0)].T.copy()
    return [
        planes[:width, start:end]
        for width, start, end in zip(widths, bounds, bounds[1:])
    ]


def _encode(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress the byte planes of one parcel's columns.

    The header stores the entry count, the column count, and the byte width of each column.
    """
    n_entries = columns[0].shape[1]
    widths = [len(planes) for planes in columns]
    parts = [n_entries.to_bytes(4), bytes([len(widths), *widths])]
    stream = compressor.compressobj(n_entries * sum(widths))
    is_large = n_entries >= OWN_TABLE_ENTRIES
    for block in chain(*columns) if is_large else [np.concatenate(columns).ravel()]:
        parts += stream.compress(block.data), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def _decode(payload: bytes) -> np.ndarray:
    n_entries = int.from_bytes(payload[:4])
    widths = payload[5 : 5 + payload[4]]
    data = np.frombuffer(zstandard.decompress(payload[5 + len(widths) :]), np.uint8)
    table = np.zeros((len(widths), n_entries), np.int64)
    planes = iter(data.reshape(-1, n_entries))
    for column_bytes, width in zip(table.view(np.uint8), widths):
        for byte_index in range(width):
            column_bytes[byte_index::8] = next(planes)
    deltas = table[:_SORTED_COLUMNS]
    np.cumsum(
        (deltas.view(np.uint64) >> 1).view(np.int64) ^ -(deltas & 1), axis=1, out=deltas
    )
    return table
