"""Business rules that vary by manufacturer, shop or customer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from masterloom.functions.media import IMAGE_REWRITES
from masterloom.functions.units import ORDER_UNITS, UNIT_ALIASES


@dataclass(frozen=True)
class MasterRules:
    """Settings for mapping catalog values to master columns."""

    manufacturer: str = "Example Works"
    delivery_time: int = 2
    quantity_min: int = 1
    price_quantity: int = 1
    first_group_id: int = 201
    short_description_length: int = 80
    keyword_length: int = 50
    order_units: Mapping[str, str] = field(default_factory=ORDER_UNITS.copy)
    unit_aliases: Mapping[str, str] = field(default_factory=UNIT_ALIASES.copy)
    small_image_base: str = "http://www.shop.example/images/small/"
    large_image_base: str = "http://www.shop.example/images/large/"
    image_rewrites: Sequence[tuple[str, str]] = IMAGE_REWRITES


@dataclass(frozen=True)
class AuditRules:
    """Settings for auditing master prices against the web shop."""

    currency: str = "EUR"
    one_in: int = 1000
    seed: int = 42
    tolerance: float = 0.0
    shop_url: str = "https://www.shop.example/product?partnumber="
