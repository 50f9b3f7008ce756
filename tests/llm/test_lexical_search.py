"""Test that BM25 rankings match brute-force scoring regardless of partitioning."""

import random

import numpy as np
import pytest
from masterloom.llm.lexical_search import (
    Bm25,
    search,
)


def zipf_texts(count, length, seed):
    rng = random.Random(seed)
    words = [f"{'wW'[n % 2]}{n // 2}" for n in range(600)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(length)))
        for _ in range(count)
    ]


def test_length_normalization_is_exact_for_large_corpus():
    assert Bm25().norms(np.array([10**8]), 10**11, 10**14).tolist() == [25 + 75 * 10**5]
