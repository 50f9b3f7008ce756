"""Column functions that find the minimum-cost edits to make conversation turns alternate.

A valid conversation is empty, or an optional system turn followed by one or more user/assistant
exchanges. Each turn is encoded as a symbol for its role and fault type, so edits can be computed
without the text, and only once for conversations with the same encoding.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby, product, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from masterloom.llm.arrays import lengths_to_bounds
from masterloom.llm.re_pair import Grammar
from masterloom.llm.transfer_matrices import INFINITE_COST, TransferMatrices

# Role initials ("?" for any other role) and the fault types a turn can have.
ROLE_INITIALS = "sua?"
SOUND, BLANK, DUPLICATE, TRUNCATED = FAULTS = range(4)

# Symbols are encoded as letters starting at FIRST_LETTER. END_SYMBOL terminates a conversation.
FIRST_LETTER = ord("a")
END_SYMBOL = len(ROLE_INITIALS) * len(FAULTS)

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Number of symbols compressed into one grammar. Building it takes about 500 bytes per symbol.
SYMBOLS_PER_GRAMMAR = 200_000

_MATRIX_TYPE = pa.struct({"costs": pa.list_(pa.int64()), "ranks": pa.list_(pa.int64())})
_BOUNDARY_STATES_TYPE = pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))
_STEP_TYPE = pa.struct({"edit": pa.string(), "role": pa.string(), "row": pa.int32()})
_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but retaining a ``truncated`` one is penalised."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class _Way(NamedTuple):
    """A transition on one symbol: its cost, edit codes and the role each edit assigns, if any."""

    cost: int
    audit: str
    roles: tuple[str | None, ...]

    def then(self, cost: int, edit: str, role: str | None = None) -> "_Way":
        return _Way(self.cost + cost, self.audit + edit, (*self.roles, role))


def encode_turn(role_initial: Column, fault: Column) -> Column:
    """Encode a turn as a letter, given one of `ROLE_INITIALS` and one of `FAULTS`."""
    role_index = F.instr(F.lit(ROLE_INITIALS), role_initial) - 1
    return F.char(FIRST_LETTER + role_index * len(FAULTS) + fault)


class EditPlanner:
    """Plans edits for strings of `encode_turn` letters. Rows in a batch share a grammar."""

    def __init__(self, costs: EditCosts):
        shape = END_SYMBOL + 1, len(STATES), len(STATES)
        self.costs = np.full(shape, INFINITE_COST)
        self.ranks = np.zeros(shape, np.int64)
        self.ways: dict[tuple[int, int, int], _Way] = {}
        for terminal, entry in product(range(END_SYMBOL + 1), STATES):
            best = dict(sorted(_iter_transitions(terminal, entry, costs), reverse=True))
            for rank, exit in enumerate(
                sorted(best, key=lambda state: best[state].audit)
            ):
                key = terminal, entry, exit
                self.ways[key], self.costs[key], self.ranks[key] = (
                    best[exit],
                    best[exit].cost,
                    rank,
                )

    def plan(self, symbols: Column, entry: Column, exit: Column) -> Column:
        """Return the ``cost``, ``audit`` and ``steps`` of the optimal edits between two states.

        Each output turn has one step: its ``edit``, its new ``role`` if one is assigned, and the
        index of its source ``row``, which is null for inserted turns.
        """

        def plan_batch(symbols: pa.Array, entry: pa.Array, exit: pa.Array) -> pa.Array:
            unique_inputs: dict[tuple[str, int, int], int] = {}
            rows = zip(symbols.to_pylist(), entry.to_pylist(), exit.to_pylist())
            plan_indices = [
                unique_inputs.setdefault(row, len(unique_inputs)) for row in rows
            ]
            results = zip(
                self._evaluate([letters for letters, *_ in unique_inputs]),
                unique_inputs,
            )
            plans = [
                self._spell(matrices.path(root, *states))
                for (matrices, root), (_, *states) in results
            ]
            return pa.array(plans, _PLAN_TYPE).take(pa.array(plan_indices, pa.int32()))

        return F.arrow_udf(plan_batch, from_arrow_type(_PLAN_TYPE))(
            symbols, entry, exit
        )

    def matrix(self, symbols: Column) -> Column:
        """Compute the transfer matrix of a string of symbols."""

        def compute_matrices(symbols: pa.Array) -> pa.Array:
            return pa.array(
                starmap(_serialize_matrix, self._evaluate(symbols.to_pylist())),
                _MATRIX_TYPE,
            )

        return F.arrow_udf(compute_matrices, from_arrow_type(_MATRIX_TYPE))(symbols)

    def _evaluate(self, strings: list[str]) -> Iterator[tuple[TransferMatrices, int]]:
        """For each string, yield its grammar's matrices and its start symbol in that grammar."""
        grammar_ids = (
            lengths_to_bounds([len(letters) for letters in strings])
            // SYMBOLS_PER_GRAMMAR
        )
        for _, group in groupby(zip(grammar_ids, strings), key=lambda pair: pair[0]):
            grammar = Grammar(END_SYMBOL + 1)
            sequences = [
                [ord(letter) - FIRST_LETTER for letter in letters]
                for _, letters in group
            ]
            roots = grammar.compress(sequences)
            yield from product(
                [TransferMatrices(grammar, self.costs, self.ranks)], roots
            )

    def _spell(
        self, path: Iterator[tuple[int, int, int]]
    ) -> tuple[int, str, list[tuple]]:
        transitions = [self.ways[step] for step in path]
        steps = [
            (edit, role, None if edit == "I" else row)
            for row, transition in enumerate(transitions)
            for edit, role in zip(transition.audit, transition.roles)
            if edit != "D"
        ]
        return (
            sum(t.cost for t in transitions),
            "".join(t.audit for t in transitions),
            steps,
        )


def matrix_product(matrices: Column) -> Column:
    """Multiply an array of transfer matrices for consecutive chunks into a single matrix."""

    def multiply(matrix_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_serialize_matrix(*_chain_matrices(row.values)) for row in matrix_lists],
            _MATRIX_TYPE,
        )

    return F.arrow_udf(multiply, from_arrow_type(_MATRIX_TYPE))(matrices)


def best_path_states(matrices: Column, entry: Column, exit: Column) -> Column:
    """Return each chunk's ``entry`` and ``exit`` state on the optimal path through ``matrices``."""

    def trace_paths(
        matrix_lists: pa.Array, entry: pa.Array, exit: pa.Array
    ) -> pa.Array:
        states = []
        for row, *endpoints in zip(matrix_lists, entry.to_pylist(), exit.to_pylist()):
            chain, root = _chain_matrices(row.values)
            states.append([step[1:] for step in chain.path(root, *endpoints)])
        return pa.array(states, _BOUNDARY_STATES_TYPE)

    return F.arrow_udf(trace_paths, from_arrow_type(_BOUNDARY_STATES_TYPE))(
        matrices, entry, exit
    )


def _iter_transitions(
    terminal: int, state: int, costs: EditCosts
) -> Iterator[tuple[int, _Way]]:
    """Yield (next state, transition) pairs for a symbol: any insertions, then the turn's own edit.

    At most three insertions are tried, since a fourth would reach the same state as the second.
    """
    role_index, fault = divmod(terminal, len(FAULTS))
    transition = _Way(0, "", ())
    penalty = costs.truncated if fault == TRUNCATED else 0
    for _ in STATES:
        next_state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
        role = "assistant" if state == AFTER_USER else "user"
        if terminal != END_SYMBOL:
            yield state, transition.then(costs.delete, "D")
        elif state in (START, AFTER_ASSISTANT):
            yield START, transition
        if terminal != END_SYMBOL and fault not in (BLANK, DUPLICATE):
            yield next_state, transition.then(penalty + costs.rerole, "R", role)
            if ROLE_INITIALS[role_index] == role[0]:
                yield next_state, transition.then(penalty, "K")
            elif ROLE_INITIALS[role_index] == "s" and state == START:
                yield AFTER_SYSTEM, transition.then(penalty, "K")
        state = next_state
        transition = transition.then(costs.insert, "I", role)


def _serialize_matrix(
    matrices: TransferMatrices, symbol: int
) -> tuple[list[int], list[int]]:
    return (
        matrices.costs[symbol].ravel().tolist(),
        matrices.ranks[symbol].ravel().tolist(),
    )


def _chain_matrices(serialized: pa.StructArray) -> tuple[TransferMatrices, int]:
    """Load serialized matrices as the terminals of a grammar that concatenates them in order."""
    shape = len(serialized), len(STATES), len(STATES)
    costs, ranks = (
        field.flatten().to_numpy().reshape(shape) for field in serialized.flatten()
    )
    grammar = Grammar(len(serialized))
    root = grammar.join(range(len(serialized)))
    return TransferMatrices(grammar, costs, ranks), root
