"""Order units, content units and pack sizes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from masterloom.functions.text import contains_any, empty_to_null

# Sales units mapped to UN/ECE codes, and the aliases some customers use for those codes.
ORDER_UNITS = {"EACH": "C62", "METER": "MTR"}
UNIT_ALIASES = {"C62": "PCE"}
PACK_UNIT = "PK"
PAIR_UNIT = "PR"

# Case-insensitive, whole-word pack and pair patterns. Word boundaries are explicit because \b
# varies by JVM version. Running the lookbehind only where a phrase starts is much faster.
PACK_OF_N = r"(?i)pack(?<!\wpack)(?:age)?\s+of\s+(\d+)(?!\w)"
N_PACK = r"(?i)(\d(?<!\w\d)\d*)\s*pack(?:et|age)?s?(?!\w)"
PAIR = r"(?i)pair(?<!\wpair)(?!\w)"


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Map a value with a single lookup, leaving unmapped values unchanged."""
    if not mapping:
        return value
    lookup = F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))
    return F.coalesce(F.try_element_at(lookup, value), value)


def order_unit(units: Column | str, mapping: Mapping[str, str] = ORDER_UNITS) -> Column:
    """Uppercase the sales unit and map it to its unit code, if there is one."""
    return recode(F.upper(units), mapping)


def map_unit_alias(unit: Column, mapping: Mapping[str, str] = UNIT_ALIASES) -> Column:
    """Map an order unit to its alias, if there is one."""
    return recode(unit, mapping)


def content_unit(title: Column, unit: Column) -> Column:
    """Infer the content unit from the title: pair, then pack, falling back to the order unit."""
    return (
        F.when(~_may_contain_pack_or_pair(title), unit)
        .when(title.rlike(PAIR), PAIR_UNIT)
        .when(title.rlike(PACK_OF_N) | title.rlike(N_PACK), PACK_UNIT)
        .otherwise(unit)
    )


def pack_quantity(title: Column, default: int = 1) -> Column:
    """Extract the pack size from "Pack of 25", else "25 Pack", skipping sizes that overflow int."""
    # A failed cast costs one exception per row, so non-matches are set to null before the cast.
    sizes = [
        empty_to_null(F.regexp_extract(title, pattern, 1)).try_cast("int")
        for pattern in (PACK_OF_N, N_PACK)
    ]
    return F.coalesce(
        F.when(_may_contain_pack_or_pair(title), F.coalesce(*sizes)), F.lit(default)
    )


def _may_contain_pack_or_pair(title: Column) -> Column:
    return contains_any(title, "Pa", "pa", "PA", "pA")
