"""Finding credentials in text, and telling leaked ones from examples by who holds them.

A key from a tutorial turns up under many owners. A real one stays with its owner, however often
that owner copies it. Everything here runs in built-in functions, and only hashes of the
candidates are stored or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterloom.operators.joins import attach
from masterloom.workspace import stage


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match of ``pattern`` that ends in a long enough value, its ``group``.

    Matches are leftmost and don't overlap. Those of a ``certain`` rule are always reported. Others
    are reported if they look live and don't overlap a certain one.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = True


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        certain=False,
    ),
)

# Words and runs that people write where a credential is to be filled in.
PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|your_|placeholder|redacted|password|(.)\1{5}"
)


@dataclass(frozen=True)
class SecretScan:
    """The ``findings``, a row per span, and the ``rows`` they were sought in.

    A finding has ``doc_id``, ``kind``, ``start`` and ``end`` in code points with the end exclusive,
    and ``certain``. Its value runs from ``value_start`` to the end, and has a ``value_sha256``, its
    ``n_repositories`` and ``n_owners`` in the whole corpus, and a ``verdict``:

    - ``example``: too many owners hold it for it to be private;
    - ``placeholder``: it reads like a blank to be filled in;
    - ``live``: few owners hold it, and it has digits as well as letters;
    - ``unclear``: few owners hold it, but it may be an ordinary word or number.
    """

    rows: DataFrame
    findings: DataFrame

    def per_document(self) -> DataFrame:
        """A row per input row: ``doc_id`` and its ``findings``, by start and then by rule."""
        fields = ["start", "rule", "kind", "end", "certain", "verdict"]
        listed = self.findings.groupBy("row_no").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("findings")
        )
        return self.rows.join(listed, "row_no", "left").select(
            "doc_id", F.coalesce("findings", F.array()).alias("findings")
        )


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_private_owners: int = 2,
    rules: Sequence[Rule] = RULES,
) -> SecretScan:
    """Scan each whole ``text``, and judge every candidate by its spread over the whole corpus.

    ``owner`` and ``repository`` name columns; a repository is known by both together. Rows with a
    null in either count as one more owner or repository. Null texts are empty. A repeated row is
    reported each time, but adds no owner. No rows give no findings.
    """
    matches = F.concat(
        *(_find_matches(number, rule) for number, rule in enumerate(rules))
    )
    rows = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            F.col(owner).alias("owner"),
            F.col(repository).alias("repository"),
            matches.alias("matches"),
        )
    ).rows
    candidates = stage(_locate_matches(rows)).rows

    # Two steps, so that a value which a third of the corpus holds is counted by many tasks.
    spread = (
        candidates.groupBy("value_sha256", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("n"))
        .groupBy("value_sha256")
        .agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))
        .filter("n_repositories > 1")
    )
    verdict = (
        F.when(F.col("n_owners") > max_private_owners, "example")
        .when(F.col("is_placeholder"), "placeholder")
        .when(F.col("is_mixed"), "live")
        .otherwise("unclear")
    )
    findings = (
        attach(candidates, spread, ["value_sha256"])
        .fillna({"n_repositories": 1, "n_owners": 1})
        .withColumn("verdict", verdict)
        .filter("certain OR (verdict = 'live' AND NOT overlaps)")
        .drop("is_placeholder", "is_mixed", "overlaps")
    )
    return SecretScan(rows.select("row_no", "doc_id"), findings)


def _find_matches(number: int, rule: Rule) -> Column:
    """Every match of a rule, with its ``stride``: how far it ends behind the match before it."""
    pattern = F.lit(rule.pattern)

    def describe(pair: Column, position: Column) -> Column:
        value = pair["value"]
        return F.struct(
            F.lit(number).alias("rule"),
            position.alias("position"),
            (F.length(pair["gap"]) + F.length(pair["match"])).alias("stride"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.certain).alias("certain"),
            F.when(F.length(value) >= rule.min_length, F.length(pair["match"])).alias(
                "length"
            ),
            F.length(value).alias("value_length"),
            F.sha2(value, 256).alias("value_sha256"),
            value.rlike(PLACEHOLDER).alias("is_placeholder"),
            (value.rlike("[0-9]") & value.rlike("[A-Za-z]")).alias("is_mixed"),
        )

    pairs = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    described = F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), describe
    )
    return F.when(F.col("text").rlike(rule.pattern), described).otherwise(F.array())


def _locate_matches(rows: DataFrame) -> DataFrame:
    """A row per match that is long enough, with its place. No window exceeds one document."""
    document = Window.partitionBy("row_no")
    of_rule = Window.partitionBy("row_no", "rule").orderBy("position")
    # An uncertain span sorts behind just those certain ones that start before it ends.
    sweep = document.orderBy(F.expr("IF(certain, start, end)"), "certain")
    reach = F.max(F.expr("IF(certain, end, 0)")).over(sweep)
    return (
        rows.select("row_no", "doc_id", "owner", "repository", F.inline("matches"))
        .repartition("row_no")
        .withColumn("end", F.sum("stride").over(of_rule))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("value_start", F.col("end") - F.col("value_length"))
        .dropna(subset="length")
        .withColumn("overlaps", reach > F.col("start"))
        .drop("position", "stride", "length", "value_length")
    )
