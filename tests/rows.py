"""Helpers for building small test inputs and collecting results."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.dataset import TABLE_SCHEMAS

_ids = count()


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 December 2025."""
    return date(2025, 12, 1) + timedelta(days=day_number - 1)


def at(day_number: int, hour: float = 0) -> datetime:
    return datetime.combine(day(day_number), time(), timezone.utc) + timedelta(
        hours=hour
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Any]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_dataset(dataset_dir: Path, **tables: Iterable[Any]) -> str:
    """Write the given tables to ``dataset_dir`` as Parquet. All other tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


def _to_arrow_table(schema: StructType, rows: Iterable[Any]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return a Counter of row tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = [
            tuple(row.values())
            for row in records(rows.select(*columns) if columns else rows)
        ]
    return Counter(rows)


def get_file_mtimes(
    directory: str | Path, pattern: str = "dt=*/*.parquet"
) -> dict[str, int]:
    """Return the modification time of each matching file, keyed by relative path."""
    return {
        str(p.relative_to(directory)): p.stat().st_mtime_ns
        for p in Path(directory).glob(pattern)
    }


def make_sale(
    on: int = 1, sku: int = 1, quantity: int = 1, price: float = 10.0, **overrides: Any
) -> dict:
    return {
        "transaction_id": f"sale-{next(_ids)}",
        "sku": sku,
        "store_id": 1,
        "quantity": quantity,
        "unit_price": price,
        "total_price": price * quantity,
        "ts": at(on, 12),
        "ingested_at": at(on, 13),
        "dt": day(on),
        **overrides,
    }


def stock(
    on: int = 1, sku: int = 1, on_hand: int | None = 20, **overrides: Any
) -> dict:
    return {
        "sku": sku,
        "store_id": 1,
        "stock_on_hand": on_hand,
        "stock_reserved": 0,
        "ingested_at": at(on, 6),
        "dt": day(on),
        **overrides,
    }


def make_product(
    on: int = 1, sku: int | None = 1, price: float | None = 10.0, **overrides: Any
) -> dict:
    return {
        "sku": sku,
        "name": f"Product {sku}",
        "category": "Kitchen",
        "regular_price": price,
        "sale_price": price,
        "ingested_at": at(on, 1),
        "dt": day(on),
        **overrides,
    }


def make_kpi(
    on: int = 1, sku: int | None = 1, units: int | None = 1, **overrides: Any
) -> dict:
    return {
        "dt": day(on),
        "sku": sku,
        "store_id": 1,
        "units_sold": units,
        "ingested_at": at(on + 1),
        **overrides,
    }
