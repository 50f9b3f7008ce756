"""Point-in-time filtering of captures against blocklists and allowlists.

A domain that was sold, or hacked and later cleaned, should be blocked for only some captures. The
lists are therefore stored as a change log with the columns ``list_name``, ``pattern``, ``action``
and ``changed_at``. An action is ``block``, ``allow`` or ``remove``. A pattern is a domain, which
also matches its subdomains, optionally followed by whole path segments: ``example.org/forum``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.llm.urls import path_segments, url_host
from masterloom.operators.dedupe import keep_first
from masterloom.operators.joins import attach
from masterloom.operators.ordering import forward_fill, with_neighbours
from masterloom.workspace import stage

# In order of precedence, which breaks ties between changes to an entry at the same timestamp.
ACTIONS = ("block", "allow", "remove")

_ENTRY_KEYS = ["pattern", "list_name"]
_CAPTURE_KEYS = ["url", "fetched_at"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return one row per interval (``valid_from``, ``valid_to``) of each entry's ``action``.

    The end is exclusive, and null while the entry is active. No-op changes are dropped, as are
    those without a host, a timestamp or a known action. A null list name counts as a separate list.
    """
    pattern = F.col("pattern")
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    valid_changes = changes.filter(
        url_host(pattern).isNotNull() & (precedence > 0)
    ).select(
        F.concat_ws("/", url_host(pattern), path_segments(pattern)).alias("pattern"),
        "list_name",
        "action",
        F.col("changed_at").alias("valid_from"),
    )
    deduplicated = keep_first(
        valid_changes.dropna(subset="valid_from"),
        [*_ENTRY_KEYS, "valid_from"],
        [precedence],
    )
    effective_changes = (
        with_neighbours(deduplicated, _ENTRY_KEYS, ["valid_from"], ["action"])
        .filter("action <> coalesce(previous.action, 'remove')")
        .select(*deduplicated.columns)
    )
    return (
        with_neighbours(effective_changes, _ENTRY_KEYS, ["valid_from"], [])
        .filter("action <> 'remove'")
        .select(*deduplicated.columns, F.col("next.valid_from").alias("valid_to"))
    )


def classify_captures(
    captures: DataFrame, intervals: DataFrame, output_col: str = "verdict"
) -> DataFrame:
    """Add or replace a struct column that classifies each row's ``url`` as of its ``fetched_at``.

    Matching entries active at that time are ranked by most path segments, then longest domain, then
    block over allow. The struct holds ``blocked`` and the top entry's columns, which are null if no
    entry matches. Rows without a host or a timestamp are never blocked, and nothing is blocked if
    ``intervals`` is empty. Empty ``captures`` give an empty result.

    Only candidate patterns that were ever listed enter the as-of join. The join is range-partitioned
    by entry and time, so the captures of one large host are spread over many tasks.
    """
    intervals = stage(intervals).rows
    keyed_captures = captures.select(*_CAPTURE_KEYS, F.struct("*").alias("row"))

    pattern = F.col("pattern")
    n_labels = F.size(F.split(url_host(pattern), r"\."))
    n_segments = F.size(path_segments(pattern))
    max_depths = intervals.agg(F.max(n_labels), F.max(n_segments)).first()
    candidates = keyed_captures.dropna(subset="fetched_at").select(
        *_CAPTURE_KEYS,
        F.explode(
            _candidate_patterns(F.col("url"), *(n or 0 for n in max_depths))
        ).alias("pattern"),
    )
    lists_by_pattern = intervals.groupBy("pattern").agg(
        F.collect_set(F.struct("list_name")).alias("lists")
    )
    probes = attach(candidates, lists_by_pattern, ["pattern"], "inner").select(
        *_CAPTURE_KEYS, "pattern", F.inline("lists")
    )

    order_by = [n_segments.desc(), n_labels.desc(), F.desc("action"), "list_name"]
    best_matches = keep_first(
        _join_active_intervals(probes.distinct(), intervals), _CAPTURE_KEYS, order_by
    )
    blocked = F.col("action").eqNullSafe("block").alias("blocked")
    verdict = F.struct(blocked, *_ENTRY_KEYS, "action", "valid_from", "valid_to")
    return (
        attach(keyed_captures, best_matches, _CAPTURE_KEYS)
        .select(F.col("row").withField(output_col, verdict).alias("row"))
        .select("row.*")
    )


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every pattern that matches a URL, up to the given domain and path depths."""
    labels = F.split(url_host(url), r"\.")
    segments = path_segments(url)
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(max_labels, 1)))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments))),
        lambda n: F.slice(segments, 1, n),
    )
    # Wrap both in an array so they are evaluated once rather than once per pattern.
    parts = F.array(F.struct(domains.alias("domains"), paths.alias("paths")))
    patterns = F.transform(
        parts,
        lambda part: F.transform(
            part["domains"],
            lambda domain: F.transform(
                part["paths"], lambda path: F.concat_ws("/", domain, path)
            ),
        ),
    )
    return F.when(labels.isNotNull(), F.flatten(patterns[0]))


def _join_active_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each probe to its entry's active interval, dropping probes that have none."""
    interval_starts = intervals.select(
        *_ENTRY_KEYS,
        F.col("valid_from").alias("fetched_at"),
        F.struct("action", "valid_from", "valid_to").alias("latest"),
    )
    # Interval starts have a null URL, so they sort before captures with the same timestamp.
    timeline = probes.unionByName(interval_starts, allowMissingColumns=True)
    return (
        forward_fill(timeline, _ENTRY_KEYS, ["fetched_at", "url"], "latest")
        .filter("url IS NOT NULL AND latest IS NOT NULL")
        .filter("latest.valid_to IS NULL OR fetched_at < latest.valid_to")
        .select(*_CAPTURE_KEYS, *_ENTRY_KEYS, "latest.*")
    )
