"""Reference DuckDB SQL that defines each query's expected result. Not optimized for scale.

The tests compare every query with its definition. Each file in ``sql/`` holds one SELECT over the
input tables and declares its dependencies in lines like ``-- uses: articles, x AS y``.
"""

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (SQL_DIR / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for ``name``, with all its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _collect_ctes(reference: str, ctes: dict[str, str]) -> None:
    name, _, alias = reference.partition(" AS ")
    sql = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_ctes(dependency, ctes)
    ctes.setdefault(alias or name, sql)
