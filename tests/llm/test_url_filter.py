"""Compare the URL filter's as-of join with a replay of each blocklist's change log."""

import random
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from masterloom.llm import queries
from masterloom.llm.url_filter import classify_captures, build_validity_intervals
from masterloom.llm.urls import path_segments, url_host
from tests.support import make_arrow_table, collect_sorted, table

CHANGES_SCHEMA = {
    **dict.fromkeys(("list_name", "pattern", "action"), "string"),
    "changed_at": "timestamp_ntz",
}
CAPTURES_SCHEMA = {"url": "string", "fetched_at": "timestamp_ntz"}
ACTIONS = ["remove", "allow", "block"]


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def reference_verdict(changes, host, path, fetched_at):
    latest_rules = {}
    for name, pattern, action, ts in sorted(
        changes, key=lambda c: (c[3], ACTIONS.index(c[2]))
    ):
        domain, slash, prefix = pattern.partition("/")
        matches = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if matches and ts <= fetched_at:
            latest_rules[name, pattern] = (
                pattern.count("/"),
                len(domain),
                action,
                pattern,
            )
    active_rules = [rule for rule in latest_rules.values() if "remove" not in rule]
    *_, action, pattern = max(active_rules, default=(None, None))
    return action == "block", pattern


def test_blocklist_results_match_replay_and_sql_definition(spark):
    rng = random.Random(7)
    patterns = ["a.example", "x.a.example", "a.example/p", "example"]
    changes = [
        (name, pattern, rng.choice(ACTIONS), day(day_of_month))
        for name in ("spam", "appeals")
        for pattern in patterns
        for day_of_month in rng.sample(range(3, 21), 6)
    ]
    hosts = ["a.example", "x.a.example", "b.org"]
    host_paths = [(host, path) for host in hosts for path in ("", "/p/q")]
    fetches = [(*rng.choice(host_paths), day(rng.randint(1, 24))) for _ in range(300)]
    captures = [
        (n, f"https://{host}{path}", ts) for n, (host, path, ts) in enumerate(fetches)
    ]
    schema_with_id = {"page_id": "bigint", **CAPTURES_SCHEMA}
    inputs = {
        "captures": (schema_with_id, captures),
        "changes": (CHANGES_SCHEMA, changes),
    }

    rows = collect_sorted(
        queries.capture_verdicts(*(table(spark, *spec) for spec in inputs.values()))
    )
    assert [row[3:5] for row in rows] == [
        reference_verdict(changes, *fetch) for fetch in fetches
    ]
    with duckdb.connect() as connection:
        for name, spec in inputs.items():
            connection.register(name, make_arrow_table(*spec))
        assert rows == sorted(
            connection.sql(queries.get_query_sql("capture_verdicts")).fetchall()
        )


def test_empty_tables(spark):
    empty_intervals = build_validity_intervals(table(spark, CHANGES_SCHEMA, []))
    captures = table(spark, CAPTURES_SCHEMA, [("a.example", day(1))])
    assert collect_sorted(
        classify_captures(captures, empty_intervals), "verdict.blocked"
    ) == [(False,)]
    assert classify_captures(captures.limit(0), empty_intervals).isEmpty()


def test_parses_host_and_path_segments(spark):
    cases = {
        " HTTPS://user:pw@WWW.A.example.:8080//P/q/?x=/y#z": (
            "www.a.example",
            ["P", "q"],
        ),
        "a.example:80?to=b@c.example": ("a.example", []),
        "http://[::1]:80/p": ("[::1]", ["p"]),
        "file:///p": (None, ["p"]),
    }
    url = F.col("url")
    parsed = table(spark, CAPTURES_SCHEMA, zip(cases)).select(
        url, url_host(url), path_segments(url)
    )
    assert {raw_url: (host, path) for raw_url, host, path in parsed.collect()} == cases
