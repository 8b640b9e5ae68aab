"""Declared shape of the store: ten relational tables and their integrity rules.

Every job reads its types, defaults and constraints from here, so the operators
stay generic over tables.  Types are never inferred from data: columns such as
``postal_code`` or ``size`` look numeric but are text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY10 = T.DecimalType(10, 2)
MONEY12 = T.DecimalType(12, 2)

NOW = "now"  # default marker: the current time of the write


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = True
    default: object = None  # a literal, NOW, or None for "no default"
    max_len: int | None = None  # VARCHAR(n) length in characters
    enum: tuple[str, ...] | None = None  # declared values, in declared sort order
    check: str | None = None  # ">= 0" or "> 0"
    refresh_on_update: bool = False  # ON UPDATE CURRENT_TIMESTAMP


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str  # short table name
    on_delete: str  # "cascade" or "restrict"


@dataclass(frozen=True)
class Table:
    name: str  # short name, as in the export
    columns: tuple[Col, ...]
    unique: tuple[tuple[str, ...], ...] = ()  # unique keys besides id
    foreign_keys: tuple[ForeignKey, ...] = ()
    generated: tuple[Col, ...] = ()  # stored generated columns, not in the export
    version_column: str | None = None  # change-feed tables keep several versions per id

    @property
    def stored(self) -> str:
        return STORED_PREFIX + self.name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns + self.generated:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def keys(self) -> list[tuple[str, ...]]:
        return [("id",)] + list(self.unique)


STORED_PREFIX = "shop_"

# Declared enum values, in the order the store sorts them.
USER_ROLES = ("ADMIN", "MANAGER", "CLIENT")
ORDER_STATUSES = ("CART", "PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")
PAYMENT_STATUSES = ("PENDING", "COMPLETED", "FAILED", "REFUNDED")
SHIPMENT_STATUSES = ("PENDING", "SHIPPED", "IN_TRANSIT", "DELIVERED", "RETURNED")

# Order statuses that do not count as a placed sale.
NOT_PLACED = ("CART", "CANCELLED")


def _id() -> Col:
    return Col("id", LONG)


TABLES: dict[str, Table] = {}


def _add(t: Table) -> None:
    TABLES[t.name] = t


_add(Table("users", (
    _id(),
    Col("email", TEXT, max_len=150),
    Col("password", TEXT, max_len=255),
    Col("name", TEXT, max_len=100),
    Col("last_name", TEXT, max_len=100),
    Col("role", TEXT, default="CLIENT", enum=USER_ROLES),
    Col("active", BOOL, default=True),
    Col("created_at", TS, default=NOW),
    Col("updated_at", TS, default=NOW, refresh_on_update=True),
), unique=(("email",),)))

_add(Table("address", (
    _id(),
    Col("user_id", LONG),
    Col("street", TEXT, max_len=200),
    Col("number", TEXT, max_len=20),
    Col("city", TEXT, max_len=100),
    Col("postal_code", TEXT, required=False, max_len=20),
    Col("is_default", BOOL, default=False),
    Col("created_at", TS, default=NOW),
), foreign_keys=(ForeignKey("user_id", "users", "cascade"),)))

_add(Table("category", (
    _id(),
    Col("name", TEXT, max_len=100),
    Col("description", TEXT, required=False, max_len=255),
    Col("active", BOOL, default=True),
    Col("created_at", TS, default=NOW),
), unique=(("name",),)))

_add(Table("subcategory", (
    _id(),
    Col("category_id", LONG),
    Col("name", TEXT, max_len=100),
    Col("description", TEXT, required=False, max_len=255),
    Col("active", BOOL, default=True),
    Col("created_at", TS, default=NOW),
), unique=(("category_id", "name"),),
   foreign_keys=(ForeignKey("category_id", "category", "cascade"),)))

_add(Table("product", (
    _id(),
    Col("subcategory_id", LONG),
    Col("name", TEXT, max_len=150),
    Col("price", MONEY10, check=">= 0"),
    Col("size", TEXT, required=False, max_len=50),
    Col("stock", INT, default=0, check=">= 0"),
    Col("brand", TEXT, required=False, max_len=100),
    Col("active", BOOL, default=True),
    Col("created_at", TS, default=NOW),
    Col("updated_at", TS, default=NOW, refresh_on_update=True),
), foreign_keys=(ForeignKey("subcategory_id", "subcategory", "restrict"),)))

_add(Table("orders", (
    _id(),
    Col("user_id", LONG),
    Col("address_id", LONG),
    Col("order_date", TS, default=NOW),
    Col("status", TEXT, default="CART", enum=ORDER_STATUSES),
    Col("total", MONEY12, default="0.00"),
    Col("updated_at", TS, default=NOW, refresh_on_update=True),
), foreign_keys=(ForeignKey("user_id", "users", "restrict"),
                 ForeignKey("address_id", "address", "restrict")),
   version_column="updated_at"))

_add(Table("order_item", (
    _id(),
    Col("order_id", LONG),
    Col("product_id", LONG),
    Col("quantity", INT, default=1, check="> 0"),
    Col("unit_price", MONEY10),
), unique=(("order_id", "product_id"),),
   foreign_keys=(ForeignKey("order_id", "orders", "cascade"),
                 ForeignKey("product_id", "product", "restrict")),
   generated=(Col("subtotal", MONEY12),)))

_add(Table("payment", (
    _id(),
    Col("order_id", LONG),
    Col("amount", MONEY12, check="> 0"),
    Col("method", TEXT, max_len=50),
    Col("status", TEXT, default="PENDING", enum=PAYMENT_STATUSES),
    Col("paid_at", TS, required=False),
    Col("created_at", TS, default=NOW),
), foreign_keys=(ForeignKey("order_id", "orders", "restrict"),)))

_add(Table("shipment", (
    _id(),
    Col("order_id", LONG),
    Col("tracking_number", TEXT, required=False, max_len=100),
    Col("shipping_method", TEXT, max_len=50),
    Col("status", TEXT, default="PENDING", enum=SHIPMENT_STATUSES),
    Col("shipped_at", TS, required=False),
    Col("delivered_at", TS, required=False),
    Col("created_at", TS, default=NOW),
), foreign_keys=(ForeignKey("order_id", "orders", "restrict"),)))

_add(Table("bill", (
    _id(),
    Col("order_id", LONG),
    Col("reference", TEXT, max_len=50),
    Col("total", MONEY12),
    Col("created_at", TS, default=NOW),
), unique=(("reference",),),
   foreign_keys=(ForeignKey("order_id", "orders", "restrict"),)))

# Parents before children: the order in which batches are loaded.
LOAD_ORDER = ("users", "category", "address", "subcategory", "product",
              "orders", "order_item", "payment", "shipment", "bill")


def table(name: str) -> Table:
    """Look a table up by short name (``orders``) or stored name (``shop_orders``)."""
    if name.startswith(STORED_PREFIX) and name[len(STORED_PREFIX):] in TABLES:
        name = name[len(STORED_PREFIX):]
    return TABLES[name]


def children_of(parent: str) -> list[tuple[Table, ForeignKey]]:
    """Every (child table, foreign key) edge that points at ``parent``."""
    out = []
    for t in TABLES.values():
        for fk in t.foreign_keys:
            if fk.parent == parent:
                out.append((t, fk))
    return out
