"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from masterloom import schemas
from masterloom.operators.joins import BROADCAST_LIMIT_SETTING
from masterloom.queries.definitions import build_sql_definition

TABLE_SCHEMAS = {
    "price_catalog": schemas.CATALOG,
    "item_master": schemas.ITEM_MASTER,
    "eclass_crosswalk": schemas.CROSSWALK,
    "catalog_deliveries": schemas.DELIVERIES,
    "catalog_history": schemas.HISTORY,
    "catalog_edits": schemas.EDITS,
    "shop_prices": schemas.READINGS,
    "buyer_unit_names": schemas.BUYER_UNITS,
    "sheet_lines": schemas.SHEET_LINES,
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class Stage(NamedTuple):
    scanned: int
    shuffled: int
    written: int


def make_arrow_table(
    schema: schemas.Schema, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from mappings or tuples in column order; missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    arrow_schema = pa.schema({name: ARROW_TYPES[kind] for name, kind in schema.items()})
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def make_offers(*rows: Mapping) -> list[dict]:
    """Build catalog rows numbered in source order, with defaults that make them sellable."""
    defaults = {"qtyamount": 1, "volumeprice": 10.0, "curr": "Euro"}
    return [
        {"src_row": position, **defaults, **row}
        for position, row in enumerate(rows, start=1)
    ]


def catalog(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.CATALOG, make_offers(*rows))


def write_tables(folder: Path, **rows: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_nulls_first_key)


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = collect_sorted(df, key, value)
    assert len(pairs) == len(dict(pairs)), f"{key} repeats"
    return dict(pairs)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on DuckDB over the tables in ``data_dir`` and return the Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = map(_spark_type, result.types)
        return list(zip(result.columns, types)), result.fetchall()


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows as dicts."""
    dtypes, rows = run_sql(data_dir, build_sql_definition(name))
    return [dict(zip(dict(dtypes), row)) for row in rows]


def assert_matches_definition(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result has the same schema and rows as the SQL definition.

    Only means are compared with a tolerance, because they depend on summation order.
    """
    dtypes, expected = run_sql(data_dir, build_sql_definition(name))
    assert result.dtypes == dtypes
    actual = list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    if result.columns[-1] in ("mean_price", "price_index"):
        means = {row[:-1]: row[-1] for row in expected}
        actual = [
            (*row[:-1], _snap_to_expected(row[-1], means.get(row[:-1])))
            for row in actual
        ]
    actual, expected = _to_hashable(actual), _to_hashable(expected)
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert not extra and not missing, (
        f"{extra.total()} surplus rows like {sorted(extra, key=_nulls_first_key)[:1]}, "
        f"{missing.total()} lacking rows like {sorted(missing, key=_nulls_first_key)[:1]}"
    )


@contextmanager
def fail_once(
    monkeypatch: pytest.MonkeyPatch, owner: object, name: str, after: int = 0
):
    """Patch ``owner.name`` to fail once after ``after`` calls and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) == after:
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def session_with_broadcast_limit(spark: SparkSession, limit: int) -> SparkSession:
    """Create a session with the given broadcast limit and automatic broadcast joins disabled.

    This lets small test tables exercise the non-broadcast join path.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_work(spark: SparkSession):
    """Yield a list that is filled on exit with each stage's input, shuffle and output row counts."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    stages: list[Stage] = []
    with TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(folder).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield stages
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(folder, "events").read_bytes().splitlines())
    for event in (e for e in events if e["Event"] == "SparkListenerStageCompleted"):
        metrics = {
            acc.get("Name"): acc["Value"] for acc in event["Stage Info"]["Accumulables"]
        }
        names = (
            "input.recordsRead",
            "shuffle.write.recordsWritten",
            "output.recordsWritten",
        )
        stages.append(
            Stage(*(metrics.get(f"internal.metrics.{name}", 0) for name in names))
        )


def _spark_type(kind) -> str:
    if kind.id == "list":
        return f"array<{_spark_type(kind.child)}>"
    if kind.id == "struct":
        return f"struct<{','.join(f'{name}:{_spark_type(t)}' for name, t in kind.children)}>"
    return SPARK_TYPES.get(str(kind), str(kind))


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _snap_to_expected(value: float | None, expected: float | None) -> float | None:
    both_non_null = value is not None and expected is not None
    return (
        expected
        if both_non_null and math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
        else value
    )


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
