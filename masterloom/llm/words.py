"""Tokenize Arrow batches of text without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from masterloom.llm.arrays import lengths_to_bounds, find_run_bounds

# Bytes of text a task processes at once. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 4 * 1024 * 1024


def _byte_classes(punctuation: int) -> bytes:
    """Build a byte class table: 0 for whitespace, 1 for alphanumeric and non-ASCII bytes."""
    ascii_bytes = (bytes([value]) for value in range(128))
    ascii_classes = (
        0 if byte.isspace() else 1 if byte.isalnum() else punctuation
        for byte in ascii_bytes
    )
    return bytes([*ascii_classes, *[1] * 128])


# A word is a run of bytes with the same nonzero class.
WHITESPACE_DELIMITED = _byte_classes(punctuation=1)
ALPHANUMERIC = _byte_classes(punctuation=0)
WORDS_AND_PUNCTUATION = _byte_classes(punctuation=2)


class Words(NamedTuple):
    """The words of several texts, as a ragged array.

    ``starts`` and ``text_starts`` are byte offsets into the concatenated texts.
    """

    tokens: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    text_starts: np.ndarray


def split_words(texts: pa.Array, class_table: bytes) -> Words:
    """Split texts into words wherever the byte class changes. Null texts produce no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data_buffer[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    classes = np.frombuffer(data.to_pybytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    runs = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    word_indices = np.flatnonzero(classes[boundaries[:-1]] > 0)
    starts = boundaries[word_indices]
    return Words(
        runs.take(word_indices), np.searchsorted(starts, offsets), starts, offsets[:-1]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to a uint64. This makes one call per word, so deduplicate the input first."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(words))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries to at most ``target_bytes`` of ``text`` plus one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        slice_bounds = find_run_bounds(lengths_to_bounds(lengths)[:-1] // target_bytes)
        for start, end in zip(slice_bounds, slice_bounds[1:]):
            yield batch.slice(start, end - start)
