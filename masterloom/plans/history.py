"""Article and price change history across versions and redeliveries.

``labels`` is the result of ``plans.deliveries.label_deliveries`` and ``history`` holds the
delivered rows. Each delivery is first deduplicated by article, so a per-article window has
one row per delivery even if the raw files contain duplicate part numbers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterloom.functions.prices import is_positive_price
from masterloom.operators.articles import ARTICLE_KEY, get_sellable_articles
from masterloom.operators.changes import (
    describe_changes,
    pair_consecutive_versions,
    pair_tables,
)
from masterloom.operators.joins import attach, build_pushdown_filter
from masterloom.operators.profiling import detect_currency
from masterloom.plans.deliveries import RUN_ORDER
from masterloom.sinks.versions import VERSION_KEYS
from masterloom.workspace import Measured, checkpoint, ensure_measured

TRACKED_COLUMNS = (
    "price",
    "ptitle",
    "units",
    "level2",
    "level3",
    "unspsccode",
    "eclass",
)
CHANGE_COLUMNS = (
    "change_type",
    "changed_columns",
    "old.price AS old_price",
    "new.price AS new_price",
)


def number_deliveries(labels: DataFrame, partition_keys: Sequence[str]) -> Measured:
    """Add a 1-based ``step``, adjacent periods and the previous delivery ID per partition key."""
    run_window = Window.partitionBy(*partition_keys).orderBy(*RUN_ORDER)
    return checkpoint(
        labels.select(
            "delivery_id",
            *VERSION_KEYS,
            F.row_number().over(run_window).alias("step"),
            F.lag("period").over(run_window).alias("previous_period"),
            F.lead("period").over(run_window).alias("next_period"),
            F.lag("delivery_id").over(run_window).alias("previous_delivery_id"),
        )
    )


def monthly_versions(labels: DataFrame) -> Measured:
    """Number the current deliveries consecutively per currency, ignoring missing months."""
    return number_deliveries(labels.filter("is_current"), ["currency"])


def get_delivery_articles(
    deliveries: DataFrame | Measured, history: DataFrame
) -> DataFrame:
    """Return each delivery's sellable articles, joined with the delivery columns.

    The delivery ID filter is pushed down so the scan skips other deliveries' files and row groups.
    """
    deliveries = ensure_measured(deliveries)
    rows = history.filter(build_pushdown_filter(deliveries, "delivery_id"))
    return get_sellable_articles(
        attach(rows, deliveries, ["delivery_id"], "inner"), by=["delivery_id"]
    )


def diff_versions(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Return articles added, removed or changed since the previous version in the same currency."""
    pairs = _pair_consecutive_deliveries(
        monthly_versions(labels), history, ["currency"], TRACKED_COLUMNS
    )
    return describe_changes(pairs, TRACKED_COLUMNS).selectExpr(
        *VERSION_KEYS, "partnum", "previous_period", *CHANGE_COLUMNS
    )


def preview_changes(
    labels: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Diff ``catalog`` against the latest version in its currency without publishing it."""
    same_currency = F.col("currency") == detect_currency(catalog).scalar()
    versions = labels.filter(F.col("is_current") & same_currency)
    latest = versions.agg(F.max_by("delivery_id", "period").alias("delivery_id"))
    old, new = (
        articles.select(ARTICLE_KEY, "partnum", *TRACKED_COLUMNS)
        for articles in (
            get_delivery_articles(latest, history),
            get_sellable_articles(catalog),
        )
    )
    return describe_changes(
        pair_tables(old, new, ARTICLE_KEY), TRACKED_COLUMNS
    ).selectExpr("coalesce(new.partnum, old.partnum) AS partnum", *CHANGE_COLUMNS)


def summarize_redelivery_impact(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Count the added, removed, repriced and same-price articles in each redelivery."""
    delivery_count = F.count("*").over(Window.partitionBy(*VERSION_KEYS))
    redelivered_labels = (
        labels.filter("row_count > 0")
        .withColumn("rivals", delivery_count)
        .filter("rivals > 1")
    )
    deliveries = number_deliveries(redelivered_labels, VERSION_KEYS)
    change_conditions = {
        "added": "old IS NULL",
        "removed": "new IS NULL",
        "repriced": "old <> new",
        "same_price": "old = new",
    }
    counts = (
        _pair_consecutive_deliveries(deliveries, history, VERSION_KEYS, ["price"])
        .groupBy("delivery_id")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )
    redeliveries = deliveries.rows.filter("step > 1").selectExpr(
        "delivery_id", "previous_delivery_id AS replaced_delivery_id", *VERSION_KEYS
    )
    return redeliveries.join(counts, "delivery_id", "left").fillna(
        0, list(change_conditions)
    )


def compute_category_price_index(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the geometric mean of like-for-like price ratios per version and category."""
    old_price = F.col("old.price")
    new_price = F.col("new.price")
    return (
        _pair_consecutive_deliveries(
            monthly_versions(labels), history, ["currency"], ["price", "level2"]
        )
        .filter(
            F.col("partnum").isNotNull()
            & is_positive_price(old_price)
            & is_positive_price(new_price)
        )
        .groupBy(*VERSION_KEYS, "new.level2", "previous_period")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(new_price > old_price).alias("raised"),
            F.count_if(new_price < old_price).alias("lowered"),
            F.exp(F.avg(F.log(new_price) - F.log(old_price))).alias("price_index"),
        )
    )


def build_price_intervals(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Collapse consecutive versions listing an article at the same price into SCD Type 2 intervals.

    ``valid_to`` is the period of the version that closed the interval, or null if it is still open.
    """
    article_window = Window.partitionBy("currency", "partnum").orderBy("step")
    expected_step_and_price = F.lag(F.struct(F.col("step") + 1, "price")).over(
        article_window
    )
    return (
        get_delivery_articles(monthly_versions(labels), history)
        .withColumn(
            "starts", ~expected_step_and_price.eqNullSafe(F.struct("step", "price"))
        )
        .withColumn("spell", F.count_if("starts").over(article_window))
        .groupBy("currency", "partnum", "spell")
        .agg(
            F.min("period").alias("valid_from"),
            F.max_by("next_period", "step").alias("valid_to"),
            F.max("price").alias("price"),
            F.count("*").alias("versions"),
        )
        .drop("spell")
    )


def _pair_consecutive_deliveries(
    deliveries: Measured,
    history: DataFrame,
    partition_keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Pair each article in a numbered delivery with its record in the previous delivery."""
    pairs = pair_consecutive_versions(
        get_delivery_articles(deliveries, history),
        [*partition_keys, "partnum"],
        "step",
        columns,
    )
    return attach(
        pairs.filter("step > 1"), deliveries, [*partition_keys, "step"], "inner"
    )
