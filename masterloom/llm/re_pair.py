"""Re-Pair compression (Larsson and Moffat, 1999) with one grammar shared across sequences.

The most frequent adjacent pair becomes a rule and is replaced everywhere, until no pair occurs
twice. Content shared between sequences is therefore stored once, however often it occurs.
"""

from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush

Pair = tuple[int, int]

# Sentinel that separates sequences and marks symbols merged into their predecessor.
_GAP = -1


class Grammar:
    """A binary grammar. Symbols below ``n_terminals`` are terminals; ``rules`` defines the rest."""

    def __init__(self, n_terminals: int):
        self.n_terminals = n_terminals
        self.rules: dict[Pair, int] = {}

    def rule(self, pair: Pair) -> int:
        """Get or create the nonterminal for a pair. It is greater than both symbols in the pair."""
        return self.rules.setdefault(pair, self.n_terminals + len(self.rules))

    def join(self, symbols: Sequence[int]) -> int:
        """Combine one or more symbols into a balanced tree of rules and return its root."""
        while len(symbols) > 1:
            unpaired = symbols[len(symbols) & ~1 :]
            symbols = [*map(self.rule, zip(symbols[::2], symbols[1::2])), *unpaired]
        return symbols[0]

    def compress(self, sequences: Sequence[Sequence[int]]) -> list[int]:
        """Compress non-empty sequences in O(n log n) time and return their start symbols."""
        text, starts = [_GAP], []
        for sequence in sequences:
            starts.append(len(text))
            text += [*sequence, _GAP]
        next_pos = self._replace_pairs(text)

        roots = []
        for pos in starts:
            remaining = []
            while text[pos] != _GAP:
                remaining.append(text[pos])
                pos = next_pos[pos]
            roots.append(self.join(remaining))
        return roots

    def _replace_pairs(self, text: list[int]) -> list[int]:
        """Replace repeated pairs in place using a linked list, and return its next pointers."""
        prev_pos = list(range(-1, len(text) - 1))
        next_pos = list(range(1, len(text) + 1))
        occurrences: dict[Pair, set[int]] = defaultdict(set)
        changed: set[Pair] = set()

        def update_occurrences(pos: int, set_op) -> None:
            if _GAP not in (pair := (text[pos], text[next_pos[pos]])):
                set_op(occurrences[pair], pos)
                changed.add(pair)

        for pos in range(len(text) - 1):
            update_occurrences(pos, set.add)
        heap: list[tuple[int, Pair]] = []
        while changed or heap:
            for pair in changed:
                if len(occurrences[pair]) > 1:
                    heappush(heap, (-len(occurrences[pair]), pair))
            changed.clear()
            if not heap:
                break
            neg_count, pair = heappop(heap)
            if -neg_count != len(occurrences[pair]):
                continue
            symbol = self.rule(pair)
            for pos in sorted(occurrences[pair]):
                # Pairs overlap in a run of one symbol; skip any consumed by the previous merge.
                if pos not in occurrences[pair]:
                    continue
                right_pos = next_pos[pos]
                for old_pos in (prev_pos[pos], pos, right_pos):
                    update_occurrences(old_pos, set.discard)
                text[pos], text[right_pos] = symbol, _GAP
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for new_pos in (prev_pos[pos], pos):
                    update_occurrences(new_pos, set.add)
        return next_pos
