"""Declarative schemas for the retailer's nineteen tables: columns, types and constraints.

Parquet enforces none of these constraints. Loads, inserts and integrity checks all read them from here,
so a constraint added to a table definition takes effect everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()

# Allowed values for the states the retailer operates in and for its team types.
STATES = ("Berlin", "Hamburg", "Brandenburg")
TEAM_TYPES = ("Sales", "HR", "IT", "Logistics")


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` names the table whose primary key it references."""

    name: str
    dtype: DataType
    max_chars: int | None = None
    max_bytes: int | None = None
    required: bool = True
    allowed: tuple[str, ...] = ()
    between: tuple[int, int] | None = None
    parent: str | None = None
    default: int | str | None = None


@dataclass(frozen=True)
class Key:
    """A primary or unique key. Primary keys compare text exactly; unique keys are case- and accent-insensitive."""

    columns: tuple[str, ...]
    primary: bool

    @property
    def rule(self) -> str:
        return "primary_key" if self.primary else "unique:" + ",".join(self.columns)


@dataclass(frozen=True)
class Table:
    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    @property
    def alternate_keys(self) -> list[Key]:
        return [Key(columns, primary=False) for columns in self.unique]

    @property
    def keys(self) -> list[Key]:
        return [Key(self.primary_key, primary=True), *self.alternate_keys]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def _status_table(name: str) -> Table:
    return Table(
        name, (Field("status_name", TEXT, max_chars=50),), primary_key=("status_name",)
    )


_ADDRESS_FIELDS = (
    Field("address", TEXT, max_chars=200, required=False),
    Field("postal_code", TEXT, max_chars=5, required=False, parent="locations"),
)
_PERSON_FIELDS = (
    Field("first_name", TEXT, max_chars=100),
    Field("last_name", TEXT, max_chars=100),
    Field("telephone", TEXT, max_chars=50),
    Field("email", TEXT, max_chars=75),
    *_ADDRESS_FIELDS,
)
_CONTACT_KEYS = (("telephone",), ("email",))
_TIMESTAMP_FIELDS = (
    Field("created_at", TIME),
    Field("updated_at", TIME, required=False),
)

# Parent tables come before their children, so this is also a valid load order.
_TABLE_DEFINITIONS = (
    Table(
        "locations",
        (
            Field("postal_code", TEXT, max_chars=5),
            Field("city", TEXT, max_chars=50),
            Field("state", TEXT, allowed=STATES),
        ),
        primary_key=("postal_code",),
    ),
    Table(
        "customers",
        (Field("customer_id", ID), *_PERSON_FIELDS),
        primary_key=("customer_id",),
        unique=_CONTACT_KEYS,
    ),
    Table(
        "warehouses",
        (
            Field("entry_id", ID),
            Field("warehouse_name", TEXT, max_chars=100),
            *_ADDRESS_FIELDS,
        ),
        primary_key=("entry_id",),
        unique=(("warehouse_name",),),
    ),
    Table(
        "teams",
        (
            Field("entry_id", ID),
            Field("team_name", TEXT, max_chars=50),
            Field("team_type", TEXT, allowed=TEAM_TYPES),
            Field("postal_code", TEXT, max_chars=5, parent="locations"),
            Field("warehouse_id", ID, required=False, parent="warehouses"),
        ),
        primary_key=("entry_id",),
        unique=(("team_name",),),
    ),
    Table(
        "employees",
        (Field("entry_id", ID), *_PERSON_FIELDS, Field("team_id", ID, parent="teams")),
        primary_key=("entry_id",),
        unique=_CONTACT_KEYS,
    ),
    Table(
        "prod_department",
        (Field("entry_id", ID), Field("department_name", TEXT, max_chars=50)),
        primary_key=("entry_id",),
        unique=(("department_name",),),
    ),
    Table(
        "products",
        (
            Field("product_id", ID),
            Field("product_name", TEXT, max_chars=100),
            Field("department_id", ID, parent="prod_department"),
            Field("unit_price", MONEY),
        ),
        primary_key=("product_id",),
    ),
    _status_table("order_status"),
    Table(
        "customer_orders",
        (
            Field("order_id", ID),
            Field("customer_id", ID, parent="customers"),
            *_TIMESTAMP_FIELDS,
            Field("current_status", TEXT, max_chars=50, parent="order_status"),
            Field("employee_id", ID, parent="employees"),
        ),
        primary_key=("order_id",),
    ),
    Table(
        "orderitems",
        (
            Field("orderitem_id", ID),
            Field("order_id", ID, parent="customer_orders"),
            Field("product_id", ID, parent="products"),
            Field("quantity", INT),
            Field("unit_price", MONEY),
        ),
        primary_key=("orderitem_id",),
        unique=(("order_id", "product_id"),),
    ),
    Table(
        "inventory",
        (
            Field("product_id", ID, parent="products"),
            Field("warehouse_id", ID, parent="warehouses"),
            Field("quantity_on_hand", INT, default=0),
            Field("reorder_threshold", INT),
            Field("updated_at", TIME, required=False),
        ),
        primary_key=("product_id", "warehouse_id"),
    ),
    _status_table("payment_status"),
    Table(
        "payments",
        (
            Field("payment_id", ID),
            Field("order_id", ID, parent="customer_orders"),
            Field("payment_method", TEXT, max_chars=50),
            *_TIMESTAMP_FIELDS,
            Field("amount", MONEY),
            Field("current_status", TEXT, max_chars=50, parent="payment_status"),
        ),
        primary_key=("payment_id",),
    ),
    _status_table("shipment_status"),
    Table(
        "shipments",
        (
            Field("shipment_id", ID),
            Field("order_id", ID, parent="customer_orders"),
            Field("warehouse_id", ID, parent="warehouses"),
            Field("current_status", TEXT, max_chars=50, parent="shipment_status"),
            *_TIMESTAMP_FIELDS,
            Field("delivered_at", TIME, required=False),
        ),
        primary_key=("shipment_id",),
    ),
    Table(
        "reviews",
        (
            Field("review_id", ID),
            Field("customer_id", ID, parent="customers"),
            Field("product_id", ID, parent="products"),
            Field("rating", INT, between=(1, 5)),
            Field("review_comment", TEXT, max_bytes=65_535, required=False),
            Field("created_at", TIME),
            Field("updated_at", TIME),
        ),
        primary_key=("review_id",),
        unique=(("customer_id", "product_id"),),
    ),
    _status_table("return_status"),
    Table(
        "order_returns",
        (
            Field("return_id", ID),
            Field("order_id", ID, parent="customer_orders"),
            Field("warehouse_id", ID, parent="warehouses"),
            *_TIMESTAMP_FIELDS,
            Field("return_status", TEXT, max_chars=50, parent="return_status"),
            Field("refund_amount", MONEY, required=False),
        ),
        primary_key=("return_id",),
        unique=(("order_id",),),
    ),
    Table(
        "returnitems",
        (
            Field("return_id", ID, parent="order_returns"),
            Field("orderitem_id", ID, parent="orderitems"),
            Field("quantity", INT),
            Field("reason", TEXT, max_chars=200, required=False),
        ),
        primary_key=("return_id", "orderitem_id"),
    ),
)

TABLES: dict[str, Table] = {table.name: table for table in _TABLE_DEFINITIONS}
