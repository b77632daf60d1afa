"""Build landing folders for tests. All names and contact details are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.model import TABLES
from orderloom.sources.landing import DELIVERIES, delivery_schema

_file_numbers = count()


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def order(
    order_id, customer_id=1, created_at="2025-01-10", status="Delivered", employee_id=1
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "created_at": created_at,
        "current_status": status,
        "employee_id": employee_id,
    }


def lines(*rows: tuple) -> list[dict]:
    """Order lines from ``(order_id, product_id, quantity, unit_price)``, numbered from 1."""
    return [
        dict(zip(TABLES["orderitems"].columns, (line_id, *row)))
        for line_id, row in enumerate(rows, 1)
    ]


def customer(customer_id, **overrides) -> dict:
    contacts = {
        "telephone": f"+999 000 {customer_id:06d}",
        "email": f"c{customer_id}@shop.example",
    }
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Quill",
        **contacts,
        **overrides,
    }


def product(product_id, department_id=1, unit_price="10.00") -> dict:
    name = f"item {product_id}"
    return {
        "product_id": product_id,
        "product_name": name,
        "department_id": department_id,
        "unit_price": unit_price,
    }


def master_data_entry(entity: str, entry_id: int, **values) -> dict:
    return {"entity": entity, "entry_id": entry_id, **values}


def write_delivery_file(folder: Path, table_name: str, rows: list[dict]) -> Path:
    """Append a Parquet file to a landing table. Omitted columns are null; timestamps and decimals may be strings."""
    schema = to_arrow_schema(delivery_schema(table_name))

    def coerce_value(value, dtype):
        if value is not None and pa.types.is_decimal(dtype):
            return Decimal(value)
        return (
            parse_timestamp(value)
            if isinstance(value, str) and pa.types.is_timestamp(dtype)
            else value
        )

    columns = [
        [coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    ]
    file_path = folder / f"{table_name}.parquet" / f"{next(_file_numbers):06d}.parquet"
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), file_path)
    return file_path


def write_landing(folder: Path, rows: dict[str, list[dict]]) -> Path:
    for table_name in DELIVERIES:
        write_delivery_file(folder, table_name, rows.get(table_name, []))
    return folder


def read_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()
