"""Test data builders for small landing zones. All orders, customers and products are synthetic."""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelbook.catalog import MARKETPLACE_BY_TABLE
from parcelbook.sources.feeds import RESPONSE_COLUMNS
from parcelbook.sources.landing import STATUS_EDIT_COLUMNS, capture_columns

ts = datetime.fromisoformat

SOURCE_SCHEMAS = {
    **{spec.name: capture_columns(spec) for spec in MARKETPLACE_BY_TABLE},
    "erp_position_feed": RESPONSE_COLUMNS,
    "erp_marking_feed": RESPONSE_COLUMNS,
    "type_order_edit": STATUS_EDIT_COLUMNS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class LandingBuilder:
    """Build a landing zone with all sources initially empty. Each call appends one Parquet file per given source."""

    def __init__(self, landing_dir: Path):
        self.location = str(landing_dir)
        self(**dict.fromkeys(SOURCE_SCHEMAS, ()))

    def __call__(self, **rows_by_source) -> None:
        for source, rows in rows_by_source.items():
            columns = {
                column: pa.array(
                    [_coerce_value(row[column], sql_type) for row in rows],
                    _ARROW_TYPES[sql_type],
                )
                for column, sql_type in SOURCE_SCHEMAS[source].items()
            }
            source_dir = Path(self.location, f"{source}.parquet")
            source_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.table(columns), source_dir / f"{uuid.uuid4().hex}.parquet"
            )


def _coerce_value(value, sql_type: str):
    return (
        ts(value) if sql_type == "timestamp_ntz" and isinstance(value, str) else value
    )


def header(id: int, **overrides) -> dict:
    """Build a completed order header that is valid for either marketplace."""
    return {
        "id": id,
        "order_number": f"N{id}",
        "posting_number": f"P{id}",
        "from_d": "2021-03-05",
        "to_d": "2021-03-20",
        "total_price": 100.0,
        "wb_status": "complete",
        "wb_customer_status": "sold",
        "ozon_status": "delivered",
        "customer_id": 7,
        "captured_at": "2021-03-21",
    } | overrides


def line(id: int, order_id: int | None, good_id: int | None = 100, **overrides) -> dict:
    return {
        "id": id,
        "order_id": order_id,
        "good_id": good_id,
        "total_price": 10.0,
        "sale_price": 9.0,
        "market_price": 11.0,
        "currency_code": "RUB",
        "quantity": 1,
        "captured_at": "2021-03-21",
    } | overrides


def claim(
    id: int,
    order_id: int | None,
    return_id: str | None,
    good_id: int | None = 100,
    **overrides,
) -> dict:
    return line(id, order_id, good_id, return_id=return_id) | overrides


def position(id: int, **overrides) -> dict:
    return {
        "id": id,
        "goodId": 100,
        "count": 2,
        "totalPrice": 50.5,
        "lastDate": "2021-03-05 01:02:03",
    } | overrides


def marking(id: int, **overrides) -> dict:
    return {
        "id": id,
        "weight": 0.5,
        "typeName": "Платье",
        "typeCode": "007",
        "country": "Тарвия",
        "season": "лето",
        "color": "синий",
        "createdDate": "2020-01-02 03:04:05",
        "updatedDate": "2021-03-05 01:02:03",
    } | overrides


def make_response(
    response_id: int,
    body: list | str | None,
    fetched_at="2021-03-06",
    requested_since="2021-03-01",
) -> dict:
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "requested_since": requested_since,
        "body": body_text,
    }


def edit(
    write_seq: int,
    id: int,
    status_name: str,
    customer_status: str | None,
    src: str | None,
) -> dict:
    return dict(
        zip(STATUS_EDIT_COLUMNS, (write_seq, id, status_name, customer_status, src))
    )


def compute_fact_id(*key_parts: object) -> str:
    hash_input = "".join(f"{len(str(part))}:{part}" for part in key_parts)
    return str(int.from_bytes(hashlib.md5(hash_input.encode()).digest()[:8]))


def values(df, *columns: str) -> list[tuple]:
    """Collect the given DataFrame columns (all by default) as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_data_file_mtimes(root_dir) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*.parquet")
        if path.is_file()
    }
