"""Streaming daily order totals that reflect corrections to earlier orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import MARKETPLACES, TableSpec
from parcelbook.functions.time import truncate_to_day
from parcelbook.operators.combine import lookup, build_range_filter, union_all
from parcelbook.storage.table import Table
from parcelbook.streaming.run import StreamRun

COUNTED_ORDERS = TableSpec(
    "counted_orders",
    {
        "marketplace": "string",
        "id": "bigint",
        "order_day": "date",
        "cancelled": "boolean",
        "total_price": "double",
        "captured_at": "timestamp_ntz",
    },
    key=("marketplace", "id"),
    version="captured_at",
)
DAILY_ORDERS = TableSpec(
    "daily_orders",
    {
        "marketplace": "string",
        "order_day": "date",
        "order_count": "bigint",
        "cancelled_count": "bigint",
        "amount": "double",
    },
    key=("marketplace", "order_day"),
    version=None,
)


def stream_daily_totals(run: StreamRun) -> Table:
    """Maintain daily totals, counting each order once using the date and values of its latest version.

    Each batch recomputes the date range covering its orders' old and new dates. Unlike applying
    deltas, recomputing is idempotent and does not accumulate rounding errors.
    """
    orders_table = run.table(COUNTED_ORDERS)
    totals_table = run.table(DAILY_ORDERS)
    key_cols = list(COUNTED_ORDERS.key)

    def process_batch(batch_df: DataFrame) -> None:
        # Commit the orders after the totals so that a retried batch still finds their previous dates.
        with orders_table.change() as txn:
            candidates_df = txn.rows().where(build_range_filter(batch_df, key_cols))
            previous_df = lookup(
                candidates_df,
                batch_df.select(key_cols).distinct(),
                key_cols,
                "left_semi",
            )
            min_day, max_day = (
                previous_df.unionByName(batch_df)
                .agg(F.min("order_day"), F.max("order_day"))
                .first()
            )
            txn.upsert(batch_df)
            if min_day:
                is_affected = F.col("order_day").between(min_day, max_day)
                totals_table.replace(
                    totals_table.read()
                    .where(~is_affected)
                    .unionByName(_aggregate_daily_orders(txn.rows().where(is_affected)))
                )

    headers_df = union_all(
        run.source(marketplace.orders).select(
            F.lit(marketplace.name).alias("marketplace"),
            "id",
            truncate_to_day("from_d").alias("order_day"),
            (F.col(marketplace.seller_status) == marketplace.cancelled).alias(
                "cancelled"
            ),
            "total_price",
            "captured_at",
        )
        for marketplace in MARKETPLACES
    )
    run.for_each_batch(headers_df, process_batch)
    return totals_table


def _aggregate_daily_orders(orders_df: DataFrame) -> DataFrame:
    return orders_df.groupBy(*DAILY_ORDERS.key).agg(
        F.count("*").alias("order_count"),
        F.count_if("cancelled").alias("cancelled_count"),
        F.zeroifnull(F.sum("total_price")).alias("amount"),
    )
