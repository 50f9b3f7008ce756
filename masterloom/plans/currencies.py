"""Cross-currency comparisons of monthly price lists.

See ``plans.history`` for ``labels`` and ``history``. An article has at most four prices per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterloom.functions.prices import is_positive_price
from masterloom.functions.text import join_matching_names
from masterloom.functions.versions import CURRENCIES
from masterloom.operators.joins import attach
from masterloom.operators.ordering import lower_median
from masterloom.plans.history import get_delivery_articles
from masterloom.sinks.versions import VERSION_KEYS
from masterloom.workspace import stage


def build_currency_matrix(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Pivot prices by currency per period and article, listing the versions missing the article."""
    period_currencies = (
        F.collect_set("currency").over(Window.partitionBy("period")).alias("offered")
    )
    versions = labels.filter("is_current").select(
        "delivery_id", *VERSION_KEYS, period_currencies
    )
    currency = F.col("currency")
    price_aggs = [
        F.max(F.when(currency == code, F.col("price"))).alias(f"price_{code.lower()}")
        for code in CURRENCIES
    ]
    missing_flags = {
        code: F.bool_and(F.array_contains("offered", code) & (currency != code))
        for code in sorted(CURRENCIES)
    }
    grouped = get_delivery_articles(versions, history).groupBy("period", "partnum")
    return grouped.agg(
        *price_aggs, join_matching_names(missing_flags).alias("absent_from")
    )


def cross_currency_outliers(
    labels: DataFrame,
    history: DataFrame,
    lower_bound: float = 0.95,
    upper_bound: float = 1.05,
) -> DataFrame:
    """Return prices whose ratio to the EUR price deviates from their version's median ratio."""
    versions = labels.filter("is_current").select("delivery_id", *VERSION_KEYS)
    price = F.col("price")
    is_eur = F.col("currency") == "EUR"
    article_window = Window.partitionBy("period", "partnum")
    price_ratios = stage(
        get_delivery_articles(versions, history)
        .filter(F.col("partnum").isNotNull() & is_positive_price(price))
        .withColumn("eur_price", F.max(F.when(is_eur, price)).over(article_window))
        .filter(~is_eur & F.col("eur_price").isNotNull())
        .selectExpr(
            *VERSION_KEYS, "partnum", "price", "eur_price", "price / eur_price AS ratio"
        )
    ).rows
    median_ratios = lower_median(price_ratios, VERSION_KEYS, "ratio", "usual_ratio")
    deviation = F.col("ratio") / F.col("usual_ratio")
    return attach(price_ratios, median_ratios, VERSION_KEYS).filter(
        ~deviation.between(lower_bound, upper_bound)
    )
