"""Test conversation repair against a brute-force edit search. All conversations are synthetic."""

import random
from dataclasses import astuple

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from masterloom.llm import conversation_repair
from masterloom.llm.conversation_repair import repair_conversations
from masterloom.llm.re_pair import Grammar
from masterloom.llm.turn_edits import EditCosts
from tests.llm import brute_force
from tests.support import collect_sorted

ROLES = (
    ["user"] * 5
    + ["assistant"] * 5
    + ["system", "system", "agent", "tool", "User", "", None]
)
ENDINGS = [".", ".", ".", "!", "? \n", "", ".\N{NO-BREAK SPACE}"]


def random_conversations(count, max_turns, seed):
    rng = random.Random(seed)

    def make_row(size):
        turn = rng.choice([None, *range(-2, 2 * size)])
        text = f"Text {rng.randrange(size)}{rng.choice(ENDINGS)}"
        return turn, rng.choice(ROLES), rng.choice([*[text] * 20, None, "", " \t"])

    sizes = {conv_id: rng.randint(1, max_turns) for conv_id in [None, *range(count)]}
    return {
        conv_id: [make_row(size) for _ in range(size)]
        for conv_id, size in sizes.items()
    }


def expected_reports(conversations, costs=EditCosts()):
    return {
        (conv_id, *brute_force.repair_conversation(rows, *astuple(costs)))
        for conv_id, rows in conversations.items()
    }


def test_single_large_conversation_is_repaired_in_bounded_chunks(spark):
    role_expr = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    text_expr = "IF(id < 20000, id || '.', 'Over and over.') AS text"
    turns_df = spark.range(30_000).selectExpr(
        "7 AS conv_id", "least(id, 20000) AS turn", role_expr, text_expr
    )
    repair = repair_conversations(turns_df, piece_bytes=100_000)
    assert repair.pieces.agg(F.max(F.length("audit"))).first()[0] < 800
    assert collect_sorted(repair.counts()) == [(7, 0, 0, 9998, 0, 9999, 2 * 9998 + 2)]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=6))
def test_grammar_compression_round_trips(sequences):
    grammar = Grammar(3)
    roots = grammar.compress(sequences)
    expansions = [[0], [1], [2]]
    for first, second in grammar.rules:
        expansions.append(expansions[first] + expansions[second])
    assert [expansions[root] for root in roots] == sequences


def test_grammar_shares_rules_for_common_subsequences():
    grammar = Grammar(3)
    grammar.compress([[2] * (n % 2) + [0, 1] * (1000 + n) for n in range(20)])
    assert next(iter(grammar.rules)) == (0, 1) and len(grammar.rules) < 80


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="inserting must cost"):
        EditCosts(insert=0)
