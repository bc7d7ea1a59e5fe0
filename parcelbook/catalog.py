"""Definitions of the eleven warehouse tables and the two marketplaces."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

UNKNOWN_ID = -1
UNKNOWN_LABEL = "-1"
BLANK_KEY = ""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema (ordered column names and SQL types) and write rules.

    Rows are deduplicated by ``key``, keeping the highest ``version``, then the highest ``tie_breakers``.
    Rows with a null key, version or ``required`` column are rejected. ``defaults`` fill in columns
    missing from a batch.

    ``month_folders`` is a (partition column, date column) pair. If set, the table is partitioned by
    calendar month of the date column, and upserts sort each partition by the ``together`` columns,
    which should rarely differ between rows with the same key. If ``key_parts`` is set, upserts
    replace each ``BLANK_KEY`` with the ``unsigned_hash_key`` of those columns.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    version: str | None = "update_date"
    tie_breakers: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    month_folders: tuple[str, str] | None = None
    together: tuple[str, ...] = ()
    key_parts: tuple[str, ...] = ()

    @property
    def precedence(self) -> tuple[str, ...]:
        return (self.version, *self.tie_breakers) if self.version else self.tie_breakers

    @property
    def never_null(self) -> list[str]:
        return [
            name
            for name in self.columns
            if name in (*self.key, self.version, *self.required)
        ]


def columns_to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def _build_order_spec(name: str, *status_columns: str) -> TableSpec:
    return TableSpec(
        name,
        {
            "id": "bigint",
            "order_number": "string",
            "from_d": "timestamp_ntz",
            "to_d": "timestamp_ntz",
            "total_price": "float",
            **dict.fromkeys(status_columns, "string"),
            "customer_id": "bigint",
            "posting_number": "string",
            "update_date": "timestamp_ntz",
        },
        required=("order_number", "from_d", "total_price", "posting_number"),
    )


WB_ORDER = _build_order_spec("wb_order", "wb_status", "wb_customer_status")
OZON_ORDER = _build_order_spec("ozon_order", "ozon_status")

WB_ORDER_POSITION = TableSpec(
    "wb_order_position",
    {
        "id": "bigint",
        "good_id": "bigint",
        "total_price": "float",
        "sale_price": "float",
        "market_price": "float",
        "order_id": "bigint",
        "currency_code": "string",
        "quantity": "int",
        "update_date": "timestamp_ntz",
    },
)
OZON_ORDER_POSITION = replace(WB_ORDER_POSITION, name="ozon_order_position")

OZON_ORDER_RETURN = TableSpec(
    "ozon_order_return",
    {
        "id": "bigint",
        "good_id": "bigint",
        "market_price": "float",
        "quantity": "int",
        "order_id": "bigint",
        "return_id": "string",
        "update_date": "timestamp_ntz",
    },
)

ERP_POSITION = TableSpec(
    "erp_position",
    {
        "id": "bigint",
        "good_id": "bigint",
        "quantity": "int",
        "total_price": "float",
        "last_date": "timestamp_ntz",
        "update_date": "timestamp_ntz",
    },
    required=("quantity", "last_date"),
)

ERP_MARKING = TableSpec(
    "erp_marking",
    {
        "id": "bigint",
        "weight": "float",
        "type_name": "string",
        "type_code": "string",
        "country": "string",
        "season": "string",
        "color": "string",
        "create_date": "timestamp_ntz",
        "last_date": "timestamp_ntz",
        "update_date": "timestamp_ntz",
    },
    required=("type_name", "type_code", "last_date"),
    defaults=dict.fromkeys(("country", "season", "color"), UNKNOWN_LABEL),
)

POSITION = replace(ERP_POSITION, name="position")
MARKING = replace(ERP_MARKING, name="marking")

ORDER_TYPE = TableSpec(
    "type_order",
    {
        "id": "bigint",
        "status_name": "string",
        "customer_status": "string",
        "src": "string",
    },
    version=None,
    required=("status_name",),
)

FACT_VALUE_COLUMNS = {
    "order_number": "string",
    "posting_number": "string",
    "order_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "type_id": "bigint",
    "customer_id": "bigint",
    "position_id": "bigint",
    "price": "float",
    "sale_price": "float",
    "market_price": "float",
    "quantity": "int",
}

# The marketplaces share this table and their ids can collide; the fact load resolves collisions within each batch.
FACT = TableSpec(
    "order",
    {"id": "string", **FACT_VALUE_COLUMNS, "update_date": "timestamp_ntz"},
    required=(
        "order_number",
        "posting_number",
        "order_date",
        "price",
        "sale_price",
        "market_price",
        "quantity",
    ),
    defaults=dict.fromkeys(("type_id", "customer_id", "position_id"), UNKNOWN_ID),
    month_folders=("order_month", "order_date"),
    together=("order_number", "posting_number"),
    key_parts=("order_number", "posting_number", "position_id"),
)

STAGING_TABLES = (
    WB_ORDER,
    WB_ORDER_POSITION,
    OZON_ORDER,
    OZON_ORDER_POSITION,
    OZON_ORDER_RETURN,
    ERP_POSITION,
    ERP_MARKING,
)
CORE_TABLES = (FACT, ORDER_TYPE, POSITION, MARKING)

# Maps each dimension to its source staging table, in load order.
DIMENSION_SOURCES = {MARKING: ERP_MARKING, POSITION: ERP_POSITION}


@dataclass(frozen=True, eq=False)
class Marketplace:
    """A marketplace's staging tables (named after its source tables) and order status conventions.

    ``statuses`` maps columns of the status lookup table to the corresponding order header columns.
    """

    name: str
    orders: TableSpec
    lines: TableSpec
    returns: TableSpec | None
    statuses: Mapping[str, str]
    cancelled: str

    @property
    def children(self) -> tuple[TableSpec, ...]:
        return (self.lines, self.returns) if self.returns else (self.lines,)

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        return (self.orders, *self.children)

    @property
    def seller_status(self) -> str:
        return self.statuses["status_name"]

    @property
    def buyer_status(self) -> str:
        """Name of the order header column that holds the customer-facing status."""
        return self.statuses.get("customer_status", self.seller_status)


WB = Marketplace(
    "WB",
    WB_ORDER,
    WB_ORDER_POSITION,
    returns=None,
    statuses={"status_name": "wb_status", "customer_status": "wb_customer_status"},
    cancelled="cancel",
)
OZON = Marketplace(
    "OZON",
    OZON_ORDER,
    OZON_ORDER_POSITION,
    returns=OZON_ORDER_RETURN,
    statuses={"status_name": "ozon_status"},
    cancelled="cancelled",
)
MARKETPLACES = (WB, OZON)
MARKETPLACE_BY_TABLE = {
    spec: marketplace for marketplace in MARKETPLACES for spec in marketplace.tables
}
