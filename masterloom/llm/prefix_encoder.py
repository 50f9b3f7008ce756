"""Linear-time byte-pair encoding (BPE) using dynamic programming over prefixes.

Two tokens are compatible if encoding their concatenated bytes yields the same two tokens. A token
sequence is a valid encoding if and only if all adjacent tokens are compatible (Berglund and van der
Merwe, 2023). Among the tokens that are suffixes of a prefix, exactly one is therefore compatible
with the last token of the preceding bytes. That is the prefix's last token, and its length serves
as a backpointer to the previous one.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd

from masterloom.llm.arrays import lengths_to_bounds
from masterloom.llm.suffix_automaton import ROOT, SuffixAutomaton

# Token IDs follow merge rank: the single bytes come first, then one ID per merge.
N_BYTES = 256
NO_MERGE_RANK = np.iinfo(np.int32).max

# Vectorization only pays off while many pre-tokens are still active. The ``FEW`` longest in a batch
# use the scalar path if they exceed ``SHORT`` bytes. Both paths give the same result.
SHORT, FEW = 48, 64


class PrefixEncoder:
    """Encodes byte strings using ranked merges. ``tokens`` maps each token ID to its bytes."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        token_ids = {bytes([byte]): byte for byte in range(N_BYTES)}
        parts = [(byte, byte) for byte in range(N_BYTES)]
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    "each token must be made by one merge, after its parts are"
                )
            parts.append((token_ids[left], token_ids[right]))
            token_ids[left + right] = len(token_ids)
        self.tokens = list(token_ids)
        self.lengths = np.array([len(token) for token in self.tokens])
        self.first_part, self.second_part = np.array(parts).T.copy()
        self.pairs = pd.Index((self.first_part << 32 | self.second_part)[N_BYTES:])
        self._build_automaton(self._reachable())
        self.dicts = ()

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged byte array as a ragged array of token IDs. Rows must be non-empty."""
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths)
        n_scalar = min(FEW, np.count_nonzero(lengths > SHORT))
        scalar_rows = longest_first[:n_scalar]
        vector_rows = longest_first[n_scalar:]

        last_tokens = np.zeros(len(data), np.int32)
        is_end = np.zeros(len(data), bool)
        self._find_last_tokens(
            data, bounds[vector_rows], lengths[vector_rows], last_tokens
        )
        starts = bounds[vector_rows]
        positions = bounds[vector_rows + 1] - 1
        while len(positions):
            is_end[positions] = True
            positions = positions - self.lengths[last_tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )

        for start, end in zip(bounds[scalar_rows], bounds[scalar_rows + 1]):
            tokens = self.encode_one(data[start:end].tobytes())
            positions = start + np.cumsum(self.lengths[tokens]) - 1
            last_tokens[positions], is_end[positions] = tokens, True
        return last_tokens[is_end], lengths_to_bounds(is_end)[bounds]

    def encode_one(self, pretoken: bytes) -> list[int]:
        """Encode a single byte string. This is the scalar version of `encode`."""
        transitions, merge_ranks = self._as_dicts()
        token_length = self.lengths.item
        shorter_suffix = self.shorter.item

        @cache
        def is_compatible(left: int, right: int) -> bool:
            rank_limit = NO_MERGE_RANK
            while merge_ranks.get(left << 32 | right, NO_MERGE_RANK) >= rank_limit:
                if max(left, right) < N_BYTES:
                    return True
                if left > right:
                    left, rank_limit = self.second_part.item(left), left
                else:
                    right, rank_limit = self.first_part.item(right), right + 1
            return False

        last_tokens, state, match_len = [], ROOT, 0
        for byte in pretoken:
            while state << 8 | byte not in transitions:
                state = self.links.item(state)
                match_len = self.depths.item(state)
            state = transitions[state << 8 | byte]
            match_len = match_len + 1
            token = self.longest.item(state)
            while (size := token_length(token)) > match_len or (
                size <= len(last_tokens)
                and not is_compatible(last_tokens[-size], token)
            ):
                token = shorter_suffix(token)
            last_tokens.append(token)

        tokens, end = [], len(pretoken)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= token_length(tokens[-1])
        return tokens[::-1]

    def are_compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check, per token pair, that no merge ranked below ``rank_limit`` crosses the boundary.

        Merges at the boundary are undone in descending rank order. No pair exposed this way may
        have an earlier merge. If the same merge applies at two positions, the leftmost goes first.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            merge_idx = self.pairs.get_indexer(left << 32 | right)
            would_merge = (merge_idx >= 0) & (merge_idx + N_BYTES < rank_limit)
            compatible[pending[would_merge]] = False
            active = np.flatnonzero(~would_merge & (np.maximum(left, right) >= N_BYTES))
            pending = pending[active]
            left = left[active]
            right = right[active]
            split_left = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(split_left, self.second_part[left], left)
            right = np.where(split_left, right, self.first_part[right])
        return compatible

    def _find_last_tokens(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_tokens: np.ndarray,
    ) -> None:
        """Write each prefix's last token to ``last_tokens`` at the offset of its final byte.

        Rows must be sorted by descending length. All rows advance one byte per iteration, and
        shared prefixes are computed only once.
        """
        prefixes = np.zeros(len(starts), np.int64)
        states = np.full(1, ROOT)
        match_lens = np.zeros(1, np.int64)
        active_row_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        )
        for offset, n_rows in enumerate(active_row_counts):
            positions = starts[:n_rows] + offset
            prefixes, keys = pd.factorize(prefixes[:n_rows] << 8 | data[positions])
            ends = np.empty(len(keys), np.int64)
            ends[prefixes] = positions
            states, match_lens = self._advance(
                states[keys >> 8], match_lens[keys >> 8], keys & 255
            )

            tokens = self.longest[states]
            tokens = np.where(
                self.lengths[tokens] > match_lens, self.shorter[tokens], tokens
            )
            pending = np.flatnonzero(self.lengths[tokens] <= offset)
            while len(pending):
                candidates = tokens[pending]
                prev_tokens = last_tokens[
                    ends[pending] - self.lengths[candidates]
                ].astype(np.int64)
                pending = pending[~self.are_compatible(prev_tokens, candidates)]
                tokens[pending] = self.shorter[tokens[pending]]
            last_tokens[positions] = tokens[prefixes]

    def _advance(
        self, states: np.ndarray, match_lens: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte, following suffix links until a transition exists."""
        edge_idx = self.moves.get_indexer(states << 8 | next_bytes)
        missing = np.flatnonzero(edge_idx < 0)
        while len(missing):
            states[missing] = self.links[states[missing]]
            match_lens[missing] = self.depths[states[missing]]
            edge_idx[missing] = self.moves.get_indexer(
                states[missing] << 8 | next_bytes[missing]
            )
            missing = missing[edge_idx[missing] < 0]
        return self.targets[edge_idx], match_lens + 1

    def _reachable(self) -> list[int]:
        """Return the tokens that are the encoding of their own bytes. No others can be emitted."""
        ranks = np.arange(len(self.tokens))
        reachable = self.are_compatible(
            self.first_part, self.second_part, ranks
        ).tolist()
        for token, parts in enumerate(
            zip(self.first_part.tolist(), self.second_part.tolist())
        ):
            reachable[token] &= reachable[parts[0]] and reachable[parts[1]]
        return np.flatnonzero(reachable).tolist()

    def _build_automaton(self, ids: list[int]) -> None:
        """Build the suffix automaton and its lookup tables for the given token IDs.

        ``longest`` maps each state to its longest token, and ``shorter`` maps each token to its
        next shorter suffix token.
        """
        automaton = SuffixAutomaton(
            [self.tokens[i] for i in ids], self.lengths[ids].tolist()
        )
        edges = automaton.moves
        self.moves = pd.Index(
            [src << 8 | byte for src, row in enumerate(edges) for byte in row]
        )
        self.targets = np.array([target for row in edges for target in row.values()])
        self.links, self.depths = np.array(automaton.link), np.array(automaton.length)

        state_tokens = np.zeros(len(edges), np.int64)
        for state, windows in automaton.windows.items():
            ((sequence_idx,),) = windows.values()
            state_tokens[state] = ids[sequence_idx]
        self.longest = state_tokens[automaton.marked]
        accepting_states = np.array(list(automaton.windows))
        self.shorter = np.zeros(len(self.tokens), np.int64)
        self.shorter[state_tokens[accepting_states]] = self.longest[
            self.links[accepting_states]
        ]

    def _as_dicts(self) -> tuple[dict[int, int], dict[int, int]]:
        """Return the transition and merge dicts for scalar lookups, built lazily in each task."""
        if not self.dicts:
            ranks = range(N_BYTES, len(self.tokens))
            self.dicts = dict(zip(self.moves, self.targets.tolist())), dict(
                zip(self.pairs, ranks)
            )
        return self.dicts
