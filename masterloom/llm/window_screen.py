"""A Bloom filter over word windows (n-grams), used to skip texts that cannot contain any of them."""

from collections.abc import Iterator

import numpy as np

from masterloom.llm.arrays import bounds_to_row_indices, hash_integers
from masterloom.llm.words import Words, hash_words

# Capped because every task holds the filter. At the cap, more windows mean more false positives.
MAX_BYTES = 64 * 1024 * 1024

# Number of bits set per window.
NUM_PROBES = 8

Windows = Iterator[tuple[np.ndarray, np.ndarray]]


class WindowPrefilter:
    """Bloom filter with no false negatives and, at four bytes per window, few false positives."""

    def __init__(self, size_in_bytes: int):
        self.bits = np.zeros(min(max(size_in_bytes, 1), MAX_BYTES), np.uint8)
        self.sizes: set[int] = set()

    def add(self, words: Words, window_sizes: np.ndarray) -> None:
        """Add every n-gram of each text, where n is the text's entry in ``window_sizes``."""
        self.sizes.update(window_sizes.tolist())
        for _, hashes in hash_item_windows(words, window_sizes):
            for _ in range(NUM_PROBES):
                hashes = hash_integers(hashes)
                np.bitwise_or.at(self.bits, *self._places(hashes))

    def lets_through(self, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an added window."""
        is_candidate = np.zeros(len(words.bounds) - 1, bool)
        for rows, _ in self.candidates(words):
            is_candidate[rows] = True
        return is_candidate

    def candidates(self, words: Words) -> Windows:
        """Yield the row indices and hashes of the n-grams that may be in the filter."""
        for _, rows, hashes in _hash_ngrams(words, self.sizes):
            probes = hashes
            for _ in range(NUM_PROBES):
                probes = hash_integers(probes)
                positions, masks = self._places(probes)
                is_set = self.bits[positions] & masks > 0
                rows = rows[is_set]
                hashes = hashes[is_set]
                probes = probes[is_set]
            yield rows, hashes

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 32) * len(self.bits) >> 32, 1 << (hashes & 7).astype(np.uint8)


def hash_item_windows(words: Words, window_sizes: np.ndarray) -> Windows:
    """Yield n-gram row indices and hashes, where n is each text's entry in ``window_sizes``."""
    for size, rows, hashes in _hash_ngrams(words, set(window_sizes.tolist())):
        matches_size = window_sizes[rows] == size
        yield rows[matches_size], hashes[matches_size]


def _hash_ngrams(
    words: Words, window_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window size with the row indices and hashes of all n-grams of that size."""
    encoded = words.tokens.dictionary_encode()
    word_hashes = hash_words(encoded.dictionary)[encoded.indices.to_numpy()]
    rows = bounds_to_row_indices(words.bounds)
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for size in range(1, min(max(window_sizes, default=0), len(word_hashes)) + 1):
        hashes = hash_integers(hashes[:-1]) ^ word_hashes[size - 1 :]
        if size in window_sizes:
            starts = np.flatnonzero(rows[: len(hashes)] == rows[size - 1 :])
            yield size, rows[starts], hashes[starts]
