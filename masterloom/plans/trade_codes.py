"""Completeness and reliability reports for customs and export-control codes.

``coded_articles`` is the output of ``operators.enrichment.attach_trade_codes``, before imputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.functions.identifiers import match_key
from masterloom.operators.articles import ARTICLE_KEY, with_article_key
from masterloom.operators.dedupe import keep_first, keep_top_n
from masterloom.operators.enrichment import TRADE_CODES
from masterloom.operators.imputation import mode_from_counts
from masterloom.operators.joins import attach, join_null_safe
from masterloom.workspace import checkpoint, stage


def unpivot_trade_codes(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and ``code_kind``, with a nullable ``code``."""
    return df.unpivot(list(id_columns), list(TRADE_CODES), "code_kind", "code")


def missing_codes_by_category(coded_articles: DataFrame) -> DataFrame:
    """Count the articles missing each code per category, and report the value to be imputed."""
    code_counts = (
        unpivot_trade_codes(coded_articles, ["level2", "matched"])
        .groupBy("level2", "code_kind", "code")
        .agg(
            F.count("*").alias("votes"),
            F.count_if(~F.col("matched")).alias("unmatched"),
        )
    )
    kind = F.col("code_kind")
    code = F.col("code")
    count = F.col("votes")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    once_per_article = kind == TRADE_CODES[0]
    return code_counts.groupBy("level2").agg(
        sum_if("votes", once_per_article).alias("articles"),
        sum_if("unmatched", once_per_article).alias("unmatched"),
        *(
            sum_if("votes", (kind == k) & code.isNull()).alias(f"missing_{k}")
            for k in TRADE_CODES
        ),
        *(
            mode_from_counts(F.when(kind == k, code), count).alias(f"fill_{k}")
            for k in TRADE_CODES
        ),
    )


def backtest_group_imputation(coded_articles: DataFrame) -> DataFrame:
    """Compute the leave-one-out accuracy of per-category mode imputation.

    Holding out a code lowers its count by one. Only the mode can be imputed correctly, and only if
    it is still the mode afterwards, so the top two counts determine the result without simulation.
    """
    group_keys = ["code_kind", "level2"]
    known_codes = unpivot_trade_codes(coded_articles, ["level2"]).dropna(subset="code")
    code_counts = checkpoint(known_codes.groupBy(*group_keys, "code").count()).rows
    top_codes = keep_top_n(
        code_counts, group_keys, [F.desc("count"), "code"], 2, "place"
    )
    is_mode = F.col("place") == 1
    remaining_count = F.col("count") - is_mode.cast("long")
    imputed_code = mode_from_counts(
        F.when(remaining_count > 0, F.col("code")), remaining_count
    )
    is_mode_unchanged = imputed_code == F.max(F.when(is_mode, F.col("code")))
    hits = top_codes.groupBy(*group_keys).agg(
        F.when(is_mode_unchanged, F.max("count")).otherwise(0).alias("guessed_right")
    )
    totals = code_counts.groupBy(*group_keys).agg(F.sum("count").alias("known"))
    return join_null_safe(totals, hits, group_keys).selectExpr(
        "*", "guessed_right / known AS accuracy"
    )


def find_item_conflicts(item_master: DataFrame) -> DataFrame:
    """Find items with conflicting codes that deduplicating to the first row would discard."""
    items = item_master.filter(F.col("item_number").isNotNull())
    codes = F.struct(*TRADE_CODES)
    conflicting_items = (
        items.groupBy("item_number")
        .agg(
            F.count("*").alias("item_rows"),
            F.min_by(codes, "src_row").alias("kept"),
            (F.min(codes) != F.max(codes)).alias("varies"),
        )
        .filter("varies")
    )
    conflicting_rows = attach(items, conflicting_items, ["item_number"], "inner")
    kept_code = F.coalesce(
        *(F.when(F.col("code_kind") == k, F.col("kept")[k]) for k in TRADE_CODES)
    )
    group_keys = ["item_number", "code_kind", "kept_code", "item_rows"]
    return (
        unpivot_trade_codes(conflicting_rows, ["item_number", "item_rows", "kept"])
        .withColumn("kept_code", kept_code)
        .filter("code IS NOT NULL AND NOT code <=> kept_code")
        .groupBy(*group_keys, "code")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("disagreeing_rows"),
            F.count("*").alias("other_codes"),
            mode_from_counts(F.col("code"), F.col("count")).alias("top_other_code"),
        )
    )


def suggest_item_matches(articles: DataFrame, item_master: DataFrame) -> DataFrame:
    """Suggest items with the same normalized key for articles missing from the item master."""
    item_keys = (
        with_article_key(item_master, "item_number").select(ARTICLE_KEY).distinct()
    )
    unmatched = stage(
        articles.filter(F.col("partnum").isNotNull())
        .join(item_keys, ARTICLE_KEY, "anti")
        .select("partnum", match_key("partnum").alias("match_key"))
    ).rows
    unmatched_keys = unmatched.select("match_key").filter("match_key <> ''").distinct()
    keyed_items = item_master.withColumn("match_key", match_key("item_number"))
    matching_items = attach(keyed_items, unmatched_keys, ["match_key"], "semi")
    candidates = (
        keep_first(matching_items, ["item_number"], ["src_row"])
        .groupBy("match_key")
        .agg(
            F.count("*").alias("candidate_numbers"),
            F.min_by(F.struct("item_number", *TRADE_CODES), "src_row").alias("first"),
        )
    )
    suggestions = attach(unmatched, candidates, ["match_key"]).fillna(
        {"candidate_numbers": 0}
    )
    return suggestions.select("partnum", "candidate_numbers", "first.*")
