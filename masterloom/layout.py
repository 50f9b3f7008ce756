"""The 62 product master columns and their export headers."""

from typing import NamedTuple

from masterloom.schemas import ECLASS_SOURCE, ECLASS_VERSIONS, Schema


class MasterColumn(NamedTuple):
    """A master column. ``boilerplate`` marks constants and duplicates of other columns."""

    name: str
    header: str
    type: str = "string"
    boilerplate: bool = False


class Feature(NamedTuple):
    """A code that is exported as a block of four columns: label, code, label, code."""

    prefix: str
    label: str
    source: str
    system_suffix: str
    group_suffix: str
    value_suffix: str

    def columns(self) -> tuple[MasterColumn, ...]:
        system_header = f"Reference_feature_System_Name{self.system_suffix}"
        group_header = f"Reference feature group ID_{self.group_suffix}"
        return (
            MasterColumn(f"{self.prefix}_system", system_header, boilerplate=True),
            MasterColumn(f"{self.prefix}_group_id", group_header, boilerplate=True),
            MasterColumn(
                f"{self.prefix}_fname", f"FNAME{self.value_suffix}", boilerplate=True
            ),
            MasterColumn(f"{self.prefix}_fvalue", f"FVALUE{self.value_suffix}"),
        )


def _build_eclass_feature(column: str) -> Feature:
    version = column.removeprefix("v")
    dotted = version.replace("_", ".")
    suffix = f"e{dotted}"
    system_suffix = f"_{suffix}" if column == ECLASS_SOURCE else suffix
    return Feature(
        f"eclass_{version}", f"ECLASS-{dotted}", column, system_suffix, suffix, suffix
    )


# Labels and header suffixes must match what customer imports expect, irregular underscores included.
FEATURES = (
    Feature(
        "eccn",
        "Export Classification Number (ECCN)",
        "eccn",
        "(ECCN)",
        "(ECCN)",
        "(ECCN)",
    ),
    Feature(
        "commodity",
        "Commodity Code",
        "commodity",
        "CommodityCode",
        "CommodityCode",
        "_CommodityCode",
    ),
    *map(_build_eclass_feature, ECLASS_VERSIONS),
)

# The export format: every column in order, with the header that customer imports expect.
MASTER_LAYOUT = (
    MasterColumn("unspsc", "UNSPSCCODE"),
    MasterColumn("supplier_aid", "SUPPLIER_AID"),
    MasterColumn("price", "PREIS", "double"),
    MasterColumn("order_unit", "ORDER_UNIT"),
    MasterColumn("content_unit", "CONTENT_UNIT"),
    MasterColumn("unit_alias", "Mengeneinheit"),
    MasterColumn("pack_quantity", "Menge pro Verkaufseinheit/ NO_CU_PER_OU", "int"),
    MasterColumn("quantity_min", "QUANTITY_MIN", "int", boilerplate=True),
    MasterColumn("price_quantity", "PRICE_QUANTITY", "int", boilerplate=True),
    MasterColumn("description_short", "DESCRIPTION_SHORT (80)"),
    MasterColumn("description_long", "DESCRIPTION_LONG"),
    MasterColumn("catalog_group_id", "CATALOG_GROUP_ID", "bigint"),
    MasterColumn("manufacturer_name", "MANUFACTURER_NAME", boilerplate=True),
    MasterColumn("manufacturer_aid", "MANUFACTURER_AID", boilerplate=True),
    MasterColumn("delivery_time", "DELIVERY_TIME", "int", boilerplate=True),
    MasterColumn("keyword", "KEYWORD (max 50)"),
    MasterColumn("image_small", "MIME_SOURCE1"),
    MasterColumn("image_large", "MIME_SOURCE1_lrg"),
    MasterColumn("image_large_url", "MIME_SOURCE1_lrg_weblink"),
    MasterColumn("image_purpose", "MIME_PURPOSE1", boilerplate=True),
    MasterColumn("image_descr", "MIME_DESCR1", boilerplate=True),
    MasterColumn("image_type", "MIME_TYPE1", boilerplate=True),
    MasterColumn("page_url", "MIME_SOURCE2"),
    MasterColumn("page_purpose", "MIME_PURPOSE2", boilerplate=True),
    MasterColumn("page_type", "MIME_TYPE2", boilerplate=True),
    MasterColumn("page_descr", "MIME_DESCR2", boilerplate=True),
    *(column for feature in FEATURES for column in feature.columns()),
)

MASTER: Schema = {column.name: column.type for column in MASTER_LAYOUT}
EXPORT: Schema = {column.header: column.type for column in MASTER_LAYOUT}

# The 24 columns with article-specific data, excluding constants and duplicates.
CONTENT_COLUMNS = tuple(
    column.name for column in MASTER_LAYOUT if not column.boilerplate
)
