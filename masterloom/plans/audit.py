"""Reconciliation of master prices against price readings from the web shop.

``articles`` has one row per ``partnum`` with its ``price`` and ``article_key``, as returned by
``operators.articles.get_sellable_articles``. Audit failures are returned as data, never raised.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.config import AuditRules
from masterloom.functions.media import build_product_check_url
from masterloom.functions.prices import (
    MATCH,
    MISMATCH,
    MISSING,
    to_cents,
    price_status,
    round_price,
)
from masterloom.operators.articles import (
    ARTICLE_KEY,
    BASE_TIER,
    join_by_article,
    with_article_key,
)
from masterloom.operators.dedupe import keep_first
from masterloom.operators.joins import attach
from masterloom.operators.sampling import draw_sample
from masterloom.workspace import checkpoint


def get_latest_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest reading per key, even if it has no price. Arrival order breaks ties."""
    return keep_first(readings, keys, [F.desc("observed_at"), F.desc("reading_id")])


def reconcile_prices(
    articles: DataFrame, readings: DataFrame, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Add each article's latest reading and a ``status``: match, mismatch or missing."""
    currency_readings_df = readings.filter(F.col("currency") == rules.currency)
    return compare_prices(articles, currency_readings_df, rules.tolerance)


def compare_prices(
    articles: DataFrame, readings: DataFrame, tolerance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`reconcile_prices`, with no currency filter and ``by`` as extra join keys."""
    keys = [*by, ARTICLE_KEY]
    latest_df = get_latest_readings(
        with_article_key(readings.dropna(subset="partnum")), keys
    ).select(
        *keys,
        "reading_id",
        round_price(F.col("observed_price")).alias("observed_price"),
        "observed_at",
    )
    status = price_status(F.col("price"), F.col("observed_price"), tolerance)
    return join_by_article(articles, latest_df, by).withColumn("status", status)


def reconcile_sample(
    sample: DataFrame, readings: DataFrame, rules: AuditRules
) -> DataFrame:
    """Like :func:`reconcile_prices` for a small sample, shuffling only its articles' readings."""
    keyed_sample = checkpoint(with_article_key(sample))
    currency_readings_df = readings.filter(F.col("currency") == rules.currency)
    sample_readings_df = attach(currency_readings_df, keyed_sample, ["partnum"], "semi")
    return compare_prices(keyed_sample.rows, sample_readings_df, rules.tolerance)


def draw_audit_sample(
    articles: DataFrame,
    rules: AuditRules = AuditRules(),
    by: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Sample one in ``rules.one_in`` articles, rounding down, and add each price check URL.

    ``by`` identifies each master if the table holds several. ``extra_cols`` are passed through.
    """
    sample_df = draw_sample(
        articles.select(*by, "partnum", "price", *extra_cols),
        "partnum",
        lambda population: F.floor(population / rules.one_in),
        rules.seed,
        by,
    )
    url = build_product_check_url("partnum", rules.shop_url)
    return sample_df.select(
        *by, "draw", "partnum", "price", url.alias("check_url"), *extra_cols
    )


def draw_stratified_sample(
    articles: DataFrame, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Sample one in ``rules.one_in`` articles per category, rounding up to cover every category."""
    sample_df = draw_sample(
        articles.select("level2", "partnum", "price"),
        "partnum",
        lambda population: F.ceil(population / rules.one_in),
        rules.seed,
        by=["level2"],
    )
    return sample_df.selectExpr(
        "level2", "draw", "partnum", "price", "population AS group_articles"
    )


def build_audit_worklist(
    articles: DataFrame, readings: DataFrame, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Return the audit sample with each article's observed shop price and status."""
    reconciled_df = reconcile_sample(
        draw_audit_sample(articles, rules), readings, rules
    )
    return reconciled_df.select(
        "draw", "partnum", "price", "check_url", "observed_price", "status"
    )


def summarize_audit(worklist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one summary row per worklist. ``passed`` is null if the sample is empty."""
    return worklist.groupBy(*by).agg(
        F.count("*").alias("checked"),
        F.count_if(_is_failure()).alias("failed"),
        _first_failure("draw"),
        F.bool_and(~_is_failure()).alias("passed"),
    )


def verdict_by_category(reconciled_df: DataFrame) -> DataFrame:
    """Summarize reconciliation results per category, to show where failures occur."""
    is_mismatch = F.col("status") == MISMATCH
    return reconciled_df.groupBy("level2").agg(
        F.count("*").alias("checked"),
        F.count_if(is_mismatch).alias("mismatched"),
        F.count_if(F.col("status") == MISSING).alias("missing"),
        _first_failure("src_row"),
        F.max(F.when(is_mismatch, F.expr("abs(price - observed_price)"))).alias(
            "largest_gap"
        ),
        F.bool_and(~_is_failure()).alias("passed"),
    )


def estimate_status_shares(
    articles: DataFrame,
    readings: DataFrame,
    rules: AuditRules = AuditRules(),
    sample_size: int = 10_000,
) -> DataFrame:
    """Estimate the share of articles per status. A sample of 10,000 gives a 0.5% standard error."""
    sample_df = draw_sample(
        articles.select("partnum", "price"),
        "partnum",
        lambda population: F.least(population, F.lit(sample_size)),
        rules.seed,
    )
    shares_df = reconcile_sample(sample_df, readings, rules).agg(
        F.zeroifnull(F.max("population")).alias("articles"),
        F.count("*").alias("sampled"),
        *(
            F.avg((F.col("status") == s).cast("int")).alias(s)
            for s in (MATCH, MISMATCH, MISSING)
        ),
    )
    unpivoted_df = shares_df.unpivot(
        ["articles", "sampled"], None, "status", "estimated_share"
    )
    return unpivoted_df.select("status", "articles", "sampled", "estimated_share")


def explain_mismatches(reconciled_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each mismatch's likely ``cause`` and the catalog row that matches the shop price."""
    quantity = F.col("qtyamount")
    catalog_prices_df = (
        catalog.filter(quantity >= BASE_TIER)
        .groupBy("partnum", to_cents(F.col("volumeprice")).alias("shop_cents"))
        .agg(
            F.min(F.when(quantity == BASE_TIER, F.col("src_row"))).alias(
                "duplicate_row"
            ),
            F.min(F.when(quantity > BASE_TIER, F.col("src_row"))).alias("bulk_tier"),
        )
    )
    master_cents = to_cents(F.col("price"))
    shop_cents = F.col("shop_cents")
    is_decimal_shift = master_cents.isin(
        shop_cents * 10, shop_cents * 100
    ) | shop_cents.isin(master_cents * 10, master_cents * 100)
    cause = (
        F.when(F.col("duplicate_row").isNotNull(), "duplicate_row")
        .when(F.col("bulk_tier").isNotNull(), "bulk_tier")
        .when(is_decimal_shift, "decimal_shift")
        .otherwise("unexplained")
    )
    return (
        reconciled_df.filter(F.col("status") == MISMATCH)
        .withColumn("shop_cents", to_cents(F.col("observed_price")))
        .join(catalog_prices_df, ["partnum", "shop_cents"], "left")
        .select(
            "partnum",
            "price",
            "observed_price",
            cause.alias("cause"),
            F.coalesce("duplicate_row", "bulk_tier").alias("evidence_src_row"),
        )
    )


def _is_failure() -> Column:
    return F.col("status") != MATCH


def _first_failure(order_by: str) -> Column:
    return F.min_by("partnum", F.when(_is_failure(), F.col(order_by))).alias(
        "first_failure"
    )
