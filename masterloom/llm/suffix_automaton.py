"""A generalised suffix automaton over word ids (Blumer et al., 1985).

The automaton accepts every substring of every input sequence, in space linear in their length.
Streaming a text through it yields the longest matching substring that ends at each word.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Matches sliding windows (n-grams) of sequences in a text, with a window length per sequence.

    A state represents the substrings that share the same end positions. ``length`` is the length
    of the longest one, and ``link`` is the suffix link to the state of the next shorter suffixes.
    """

    def __init__(
        self, sequences: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

        # Index the windows: state -> window length -> ids of the source sequences.
        windows: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for sequence_id, (sequence, size) in enumerate(zip(sequences, window_lengths)):
            for state in self._window_states(sequence, size):
                windows[state].setdefault(size, set()).add(sequence_id)
        self.windows = dict(windows)

        # For each state, the nearest state with a window on its suffix link chain, itself included.
        self.marked = [ROOT] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.marked[state] = (
                state if state in windows else self.marked[self.link[state]]
            )

    def scan(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (end, state, window length, longest match length) for every window occurrence.

        The end is exclusive. ``windows[state][length]`` holds the sequences containing the window.
        """
        transitions = self.moves
        link = self.link
        length = self.length
        marked = self.marked
        state = ROOT
        match_length = 0
        for end, word in enumerate(words, start=1):
            while state != ROOT and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, ROOT)
            match_length = 0 if state == ROOT else match_length + 1
            suffix = marked[state]
            while suffix != ROOT:
                for size in self.windows[suffix]:
                    if size <= match_length:
                        yield end, suffix, size, match_length
                suffix = marked[link[suffix]]

    def _window_states(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        state = ROOT
        for count, word in enumerate(sequence, start=1):
            state = self.moves[state][word]
            if count >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                yield state

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, ROOT, self.length[last] + 1)
        while last >= ROOT and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.link[last]
        if last >= ROOT:
            self.link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor on ``word`` with length ``length[state] + 1``, cloning if needed."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1
