"""Currency detection and labels for master versions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency labels of the catalog export and their ISO codes, from highest to lowest priority.
CURRENCY_PRIORITY = {"Dollar": "USD", "Euro": "EUR", "GBPound": "GBP"}
DEFAULT_CURRENCY = "SEK"
CURRENCIES = (*CURRENCY_PRIORITY.values(), DEFAULT_CURRENCY)


def file_currency(
    label: Column,
    priority: Mapping[str, str] = CURRENCY_PRIORITY,
    default: str = DEFAULT_CURRENCY,
) -> Column:
    """Aggregate a file's labels to the highest-priority currency found, regardless of frequency."""
    candidates = [
        F.when(F.bool_or(label == name), code) for name, code in priority.items()
    ]
    return F.coalesce(*candidates, F.lit(default))


def build_version_labels(run_date: Column, currency: Column) -> dict[str, Column]:
    """Build ``period`` (2024-03), ``folder_label`` (MAR 2024) and ``artifact`` (2024USD-MAR)."""
    day = run_date.cast("date")
    year = F.date_format(day, "yyyy")
    month = F.upper(F.date_format(day, "MMM"))
    return {
        "period": F.date_format(day, "yyyy-MM"),
        "folder_label": F.concat(month, F.lit(" "), year),
        "artifact": F.concat(year, currency, F.lit("-"), month),
    }
