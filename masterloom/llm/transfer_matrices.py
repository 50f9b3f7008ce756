"""Minimum-cost paths through a deterministic automaton for all symbols of a grammar.

A symbol's matrix holds the minimum cost of reading it between each pair of states. A rule's matrix
is the min-plus product of its children's, so each rule is evaluated once, however often it is used.

Each entry also has an audit string: the output of its minimum-cost path, with ties broken in ASCII
order. It is stored as a rope, by recording the split state between the rule's left and right child.
Audit strings are never compared character by character. For a given symbol and entry state they are
distinct and prefix-free, so their lexicographic ranks are enough to break ties in parent rules.
"""

from collections.abc import Iterator

import numpy as np

from masterloom.llm.arrays import find_run_bounds
from masterloom.llm.re_pair import Grammar

INFINITE_COST = 2**56


class TransferMatrices:
    """Computes ``costs`` and ``ranks`` by symbol, entry and exit state from the terminals'."""

    def __init__(self, grammar: Grammar, costs: np.ndarray, ranks: np.ndarray):
        self.n_terminals, self.n_states, _ = costs.shape
        self.parts = [(0, 0)] * self.n_terminals + list(grammar.rules)
        pad_width = ((0, len(grammar.rules)), (0, 0), (0, 0))
        self.costs = np.pad(costs, pad_width)
        self.ranks = np.pad(ranks, pad_width)
        self.crossings = np.zeros(self.costs.shape, np.int8)

        heights = [0] * self.n_terminals
        for left, right in grammar.rules:
            heights.append(1 + max(heights[left], heights[right]))
        bottom_up = np.argsort(heights, kind="stable")
        children = np.array(self.parts)
        for level in np.split(bottom_up, find_run_bounds(np.sort(heights))[1:-1])[1:]:
            self._multiply(level, *children[level].T)

    def path(
        self, symbol: int, entry_state: int, exit_state: int
    ) -> Iterator[tuple[int, int, int]]:
        """Traverse a symbol's rope, yielding (terminal, entry state, exit state) in order."""
        stack = [(symbol, entry_state, exit_state)]
        while stack:
            symbol, entry_state, exit_state = step = stack.pop()
            if symbol < self.n_terminals:
                yield step
                continue
            (left, right), split_state = self.parts[symbol], self.crossings.item(step)
            stack += (right, split_state, exit_state), (left, entry_state, split_state)

    def _multiply(self, rules: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Evaluate rules whose children are computed. Axes are (rule, entry, split, exit)."""
        sums = np.minimum(
            self.costs[left, :, :, None] + self.costs[right, None], INFINITE_COST
        )
        split_states = (sums * self.n_states + self.ranks[left, :, :, None]).argmin(
            axis=2
        )
        left_ranks = np.take_along_axis(self.ranks[left], split_states, axis=2)
        right_ranks = np.take_along_axis(self.ranks[right], split_states, axis=1)
        self.costs[rules], self.crossings[rules] = sums.min(axis=2), split_states
        self.ranks[rules] = (
            (left_ranks * self.n_states + right_ranks).argsort(axis=2).argsort(axis=2)
        )
