"""Reports on gaps and many-to-one mappings in the ECLASS version crosswalk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.functions.identifiers import is_eight_digits
from masterloom.operators.graph import assign_family_ids
from masterloom.operators.imputation import mode_from_counts
from masterloom.operators.joins import attach
from masterloom.schemas import ECLASS_SOURCE, ECLASS_TARGETS
from masterloom.sources.crosswalk import Crosswalk


def profile_targets(crosswalk: Crosswalk) -> DataFrame:
    """Return the crosswalk with counts of missing and malformed targets for each source code."""
    targets = [F.col(version) for version in ECLASS_TARGETS]
    malformed_flags = [code.isNotNull() & ~is_eight_digits(code) for code in targets]
    return crosswalk.codes.rows.withColumns(
        {
            "missing_targets": sum(code.isNull().cast("int") for code in targets),
            "malformed_targets": sum(flag.cast("int") for flag in malformed_flags),
        }
    )


def find_crosswalk_gaps(articles: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Return codes in use that are unmapped in a target version, with affected article counts."""
    joined = _count_articles_by_code(articles).join(
        crosswalk.codes.rows, F.col("eclass") == F.col(ECLASS_SOURCE), "left"
    )
    reason = F.when(F.col(ECLASS_SOURCE).isNull(), "unknown_code").otherwise(
        "no_target"
    )
    return (
        _unpivot_targets(joined)
        .filter(F.col("target_code").isNull())
        .select(
            "eclass",
            "target_version",
            reason.alias("reason"),
            "articles",
            "first_partnum",
        )
    )


def build_reverse_lookup(articles: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """For each target code, count its 5.1 source codes and pick the one with the most articles."""
    targets = _unpivot_targets(_with_article_counts(articles, crosswalk)).dropna(
        subset="target_code"
    )
    return targets.groupBy("target_version", "target_code").agg(
        F.count("*").alias("source_codes"),
        F.sum("articles").alias("articles"),
        mode_from_counts(F.col(ECLASS_SOURCE), F.col("articles")).alias(
            f"likely_{ECLASS_SOURCE}"
        ),
    )


def build_code_families(articles: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Group 5.1 codes into connected components linked by shared target codes."""
    codes = assign_family_ids(
        _with_article_counts(articles, crosswalk), ECLASS_SOURCE, ECLASS_TARGETS
    )
    family_totals = codes.groupBy("family_id").agg(
        F.sum("articles").alias("family_articles")
    )
    return attach(codes, family_totals, ["family_id"]).selectExpr(
        ECLASS_SOURCE,
        "family_id AS family_code",
        "family_size AS family_codes",
        "family_articles",
    )


def _count_articles_by_code(articles: DataFrame) -> DataFrame:
    by_code = articles.dropna(subset="eclass").groupBy("eclass")
    return by_code.agg(
        F.count("*").alias("articles"),
        F.min_by("partnum", "src_row").alias("first_partnum"),
    )


def _with_article_counts(articles: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    counts = _count_articles_by_code(articles).selectExpr(
        f"eclass AS {ECLASS_SOURCE}", "articles"
    )
    return crosswalk.codes.rows.join(counts, ECLASS_SOURCE, "left").fillna(
        {"articles": 0}
    )


def _unpivot_targets(df: DataFrame) -> DataFrame:
    id_columns = [name for name in df.columns if name not in ECLASS_TARGETS]
    return df.unpivot(id_columns, list(ECLASS_TARGETS), "target_version", "target_code")
