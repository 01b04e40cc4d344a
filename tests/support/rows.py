"""Helpers to build rows as dictionaries, store them and compare them regardless of order."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = DataFrame | pa.Table | Iterable[dict]

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def staged(order_id: str | None = "A", **overrides) -> dict:
    """Build a default staged row with ``overrides`` applied."""
    timestamp = overrides.get("updated_at") or START
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": Decimal(10),
        "order_total": Decimal(10),
        "order_status": "PLACED",
        "region": "North",
        "created_at": timestamp,
        "updated_at": timestamp,
        "order_date": timestamp.date(),
        "source": "streaming",
        "ingested_at": timestamp,
    } | overrides


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


@cache
def stored_rows(data_dir: str, table: str) -> list[dict]:
    return to_dicts(pq.read_table(f"{data_dir}/{table}.parquet"))


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def to_dicts(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    records = rows.to_pylist() if isinstance(rows, pa.Table) else rows
    return [{name: _to_utc(value) for name, value in row.items()} for row in records]


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as sorted tuples, or as sorted values for a single column."""
    rows = sorted(to_dicts(df.select(*columns)), key=_sort_key)
    return [tuple(row.values()) if len(row) > 1 else row[columns[0]] for row in rows]


def pick(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def assert_same_rows(actual: DataFrame | pa.Table, expected: Rows) -> None:
    """Assert equal rows on the columns of ``actual``, in any order. Only floats get a tolerance."""
    columns = actual.schema.names
    actual_rows = sorted(to_dicts(actual), key=_sort_key)
    expected_rows = sorted(
        (pick(row, *columns) for row in to_dicts(expected)), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }
    assert len(actual_rows) == len(expected_rows)


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row: dict) -> list[tuple]:
    rounded = (
        round(value, 6) if isinstance(value, float) else value for value in row.values()
    )
    return [(value is not None, value) for value in rounded]
