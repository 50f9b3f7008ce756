"""Test the decontamination suffix automaton and prefilter against a brute-force n-gram scan."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from masterloom.llm.suffix_automaton import SuffixAutomaton
from masterloom.llm.tables import read
from masterloom.llm.window_screen import WindowPrefilter
from masterloom.llm.words import ALPHANUMERIC, split_words
from masterloom.workspace import stage

FRAGMENT = "The twelve old bridges across"
WORDS = st.lists(st.integers(0, 2), max_size=12)


def ngrams(words, size):
    return [words[start : start + size] for start in range(len(words) - size + 1)]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 5))
def test_automaton_finds_all_windows_and_longest_match(items, text, max_size):
    sizes = [min(len(item), max_size) for item in items]
    automaton = SuffixAutomaton(items, sizes)
    matches = set()
    for end, state, size, longest in automaton.scan(text):
        matches.update(
            (end, item_index) for item_index in automaton.windows[state][size]
        )
        suffixes = [text[start:end] for start in range(end)]
        assert longest == max(
            len(s) for s in suffixes for i in items if s in ngrams(i, len(s))
        )
    assert matches == {
        (start + size, item_index)
        for item_index, (item, size) in enumerate(zip(items, sizes))
        for start, ngram in enumerate(ngrams(text, size))
        if size and ngram in ngrams(item, size)
    }


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(WORDS, min_size=1, max_size=5),
    st.lists(WORDS, min_size=1),
    st.integers(1, 5),
)
def test_prefilter_has_no_false_negatives(items, texts, max_size):
    def tokenize(rows):
        return split_words(
            pa.array([" ".join(map(str, row)) for row in rows]), ALPHANUMERIC
        )

    sizes = [min(len(item), max_size) for item in items]
    windows = [
        window for pair in zip(items, sizes) for window in ngrams(*pair) if window
    ]
    expected = np.array(
        [any(w in ngrams(text, len(w)) for w in windows) for text in texts]
    )
    large_filter = WindowPrefilter(100_000)
    undersized_filter = WindowPrefilter(1)
    for prefilter in (large_filter, undersized_filter):
        prefilter.add(tokenize(items), np.array(sizes))
    assert (large_filter.lets_through(tokenize(texts)) == expected).all()
    assert undersized_filter.lets_through(tokenize(texts))[expected].all()
