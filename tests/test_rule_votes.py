"""Tests that label probabilities are computed without shuffling every article-feature pair."""

import pytest

from masterloom.learning.rules import compute_label_probabilities
from tests.support import (
    session_with_broadcast_limit,
    physical_plan,
    recorded_work,
    collect_sorted,
)

NUM_EXAMPLES = 1000


def run_rule_votes(session):
    """Compute label probabilities for a two-class dataset with one mislabelled example.

    Each class has 30 frequent features, and each rare feature occurs in two examples.
    """
    examples = session.range(NUM_EXAMPLES).selectExpr(
        "id",
        "if(id % 2 = 0 AND id > 0, 'even', 'odd') AS label",
        "array_append(sequence(id % 2, 59, 2), 100 + id % 500) AS features",
    )
    return compute_label_probabilities(examples, "label", "id")


def test_only_rare_features_are_shuffled_when_votes_exceed_broadcast_limit(spark):
    with recorded_work(spark) as stages:
        scored_df = run_rule_votes(session_with_broadcast_limit(spark, 20_000))
        actual = collect_sorted(scored_df)
    assert (
        max(max(stage.shuffled, stage.written) for stage in stages) < 3 * NUM_EXAMPLES
    )
    assert "SortAggregate" not in physical_plan(scored_df)
    assert actual[:2] == [(0, "odd", 0.0, "even"), (1, "odd", 1.0, None)]
    assert actual == [
        pytest.approx(row) for row in collect_sorted(run_rule_votes(spark))
    ]
