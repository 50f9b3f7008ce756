"""Master columns derived from an article's own row. These steps collapse into one projection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.config import MasterRules
from masterloom.functions.media import large_image_url, extract_media_file_name
from masterloom.functions.text import description, strip_title_markup
from masterloom.functions.units import (
    content_unit,
    order_unit,
    pack_quantity,
    map_unit_alias,
)
from masterloom.layout import FEATURES, MASTER_LAYOUT, Feature, MasterColumn

# Constant master columns that describe an article's image and product page.
MEDIA_DESCRIPTORS = {
    "image_purpose": "normal",
    "image_descr": "Thumbnail",
    "image_type": "image/jpeg",
    "page_purpose": "detail",
    "page_type": "url",
    "page_descr": "Web URL",
}


def add_descriptions(df: DataFrame, rules: MasterRules = MasterRules()) -> DataFrame:
    """Add the long description (the title without markup) and a truncated short description."""
    short_description = description(
        F.col("description_long"), rules.short_description_length
    )
    cleaned = df.withColumn("description_long", strip_title_markup(F.col("ptitle")))
    return cleaned.withColumn("description_short", short_description)


def add_units(df: DataFrame, rules: MasterRules = MasterRules()) -> DataFrame:
    """Add the unit columns and the pack quantity. Must run after :func:`add_descriptions`."""
    title = F.col("description_long")
    unit = F.col("order_unit")
    return df.withColumn(
        "order_unit", order_unit("units", rules.order_units)
    ).withColumns(
        {
            "unit_alias": map_unit_alias(unit, rules.unit_aliases),
            "content_unit": content_unit(title, unit),
            "pack_quantity": pack_quantity(title),
        }
    )


def add_image_variants(df: DataFrame, rules: MasterRules = MasterRules()) -> DataFrame:
    """Add the small and large image file names and the large image URL."""
    large_url = large_image_url(F.col("productimage"), rules.image_rewrites)
    return df.withColumn("image_large_url", large_url).withColumns(
        {
            "image_small": extract_media_file_name(
                "productimage", rules.small_image_base
            ),
            "image_large": extract_media_file_name(
                "image_large_url", rules.large_image_base
            ),
        }
    )


def add_media_descriptors(df: DataFrame, page_link: str = "pagelink") -> DataFrame:
    """Add the page URL and the image and page descriptors, even where the URLs are null."""
    descriptors = {name: F.lit(value) for name, value in MEDIA_DESCRIPTORS.items()}
    return df.withColumns({"page_url": F.col(page_link), **descriptors})


def add_trade_defaults(df: DataFrame, rules: MasterRules = MasterRules()) -> DataFrame:
    """Add the manufacturer and the terms of sale as constant columns."""
    return df.withColumns(
        {
            "manufacturer_name": F.lit(rules.manufacturer),
            "delivery_time": F.lit(rules.delivery_time),
            "quantity_min": F.lit(rules.quantity_min),
            "price_quantity": F.lit(rules.price_quantity),
        }
    )


def add_article_ids(df: DataFrame, number: str = "partnum") -> DataFrame:
    """Set both article IDs to the part number, since the manufacturer is also the supplier."""
    return df.withColumns(
        dict.fromkeys(("supplier_aid", "manufacturer_aid"), F.col(number))
    )


def add_feature_blocks(
    df: DataFrame, features: Sequence[Feature] = FEATURES
) -> DataFrame:
    """Expand each feature code into four columns. Labels are set even where the code is null."""
    feature_columns = {}
    for feature in features:
        label = F.lit(feature.label)
        code = F.col(feature.source)
        names = [column.name for column in feature.columns()]
        feature_columns.update(zip(names, (label, code, label, code), strict=True))
    return df.withColumns(feature_columns)


def feature_rows(df: DataFrame, features: Sequence[Feature] = FEATURES) -> DataFrame:
    """Unpivot to one row per article and feature, the long form of :func:`add_feature_blocks`."""
    feature_structs = [
        F.struct(
            F.lit(feature_no).alias("feature_no"),
            F.lit(feature.label).alias("fname"),
            F.col(feature.source).alias("fvalue"),
        )
        for feature_no, feature in enumerate(features, start=1)
    ]
    return df.select("partnum", F.inline(F.array(*feature_structs)))


def export_layout(
    df: DataFrame,
    layout: Sequence[MasterColumn] = MASTER_LAYOUT,
    headers: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep`` and then the layout's columns, aliased to their headers by default."""
    columns = [f"{c.name} AS `{c.header}`" if headers else c.name for c in layout]
    return df.selectExpr(*keep, *columns)
