"""Test that the documented list of queries stays in sync with the code."""

import re
from pathlib import Path

from masterloom.queries import get_available_queries

QUERY_LIST = Path(__file__).parents[1] / "docs" / "queries.md"
TABLE_ROW = re.compile(r"^\| \[?`(\w+)`.* \| (.+) \|$", re.MULTILINE)


def test_every_query_is_listed_with_its_description():
    documented = TABLE_ROW.findall(QUERY_LIST.read_text(encoding="utf-8"))
    assert dict(documented) == {
        name: query.__doc__ for name, query in get_available_queries().items()
    }
