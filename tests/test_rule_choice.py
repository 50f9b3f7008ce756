"""Tests that the best rule is selected without sorting exploded article-feature rows."""

from masterloom.learning.rules import apply_rules, train_rules
from tests.support import physical_plan, collect_sorted


def test_selects_highest_confidence_rule_and_breaks_ties_by_smallest_label(spark):
    train_rows = [("b", [0, 1])] * 2 + [("a", [0, 2])] * 2 + [("c", [0, 3])] * 3
    train_df = spark.createDataFrame(train_rows, "label string, features array<bigint>")
    test_rows = enumerate([[0, 1], [0, 1, 2], [0, 2, 3], [0, 9]])
    test_df = spark.createDataFrame(
        list(test_rows), "id bigint, features array<bigint>"
    )
    predictions = apply_rules(test_df, train_rules(train_df, "label"), "id")
    assert "Sort" not in physical_plan(predictions)
    assert collect_sorted(predictions) == [
        (0, "b", 3 / 4),
        (1, "a", 3 / 4),
        (2, "c", 4 / 5),
        (3, "c", 4 / 9),
    ]
