"""All jobs and reports, as functions of ``(spark, data_dir)`` over a directory of input tables.

Queries that write tables take an optional output ``root``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be specified exactly, ``sql/<name>.sql`` defines it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from masterloom.queries import (
    articles,
    audits,
    catalog,
    codes,
    deliveries,
    proposals,
    streams,
    uploads,
    versions,
)

MODULES = (
    articles,
    uploads,
    deliveries,
    versions,
    audits,
    catalog,
    codes,
    proposals,
    streams,
)


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
