"""Match Ozon returns to their deliveries as both arrive.

A stream-stream join would pair every return of an order with each of its delivered states in a single
task, and would never emit the final unmatched returns. Instead, events that are still needed are
buffered in a state table, and each batch matches the returns that are ready using an as-of join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import OZON, TableSpec
from parcelbook.functions.time import epoch_micros, timestamp_ntz_lit
from parcelbook.operators.combine import build_range_filter, union_all
from parcelbook.operators.ordered import as_of_join
from parcelbook.storage.table import Table
from parcelbook.streaming.run import StreamRun

_RETURN_COLUMNS = {
    "id": "bigint",
    "captured_at": "timestamp_ntz",
    "order_id": "bigint",
    "good_id": "bigint",
}

# ``kind`` is ``return``, ``delivery``, or ``header`` for any other order state.
PENDING_EVENTS = TableSpec(
    "waiting",
    {"kind": "string", **_RETURN_COLUMNS, "customer_id": "bigint"},
    key=(),
    version=None,
)
MATCHED_RETURNS = TableSpec(
    "matched_returns",
    {
        **_RETURN_COLUMNS,
        "matched": "boolean",
        "delivered_at": "timestamp_ntz",
        "customer_id": "bigint",
    },
    key=("id", "captured_at"),
    version=None,
)


def match_returns(
    returns_df: DataFrame, deliveries_df: DataFrame, window: timedelta
) -> DataFrame:
    """Match each return to its order's earliest delivery in the preceding ``window``, bounds inclusive."""
    window_start = F.col("captured_at") - window

    # Negate the timestamps so the as-of join finds the first delivery at or after the window start.
    joined_df = as_of_join(
        returns_df,
        deliveries_df,
        on=["order_id"],
        row_order=[-epoch_micros(window_start), "id"],
        record_order=[-epoch_micros("captured_at"), "customer_id"],
        name="delivery",
    )
    match = F.when(
        F.col("delivery.captured_at") <= F.col("captured_at"), F.col("delivery")
    )
    return joined_df.select(
        *_RETURN_COLUMNS,
        match.isNotNull().alias("matched"),
        match["captured_at"].alias("delivered_at"),
        match["customer_id"].alias("customer_id"),
    )


def stream_return_matches(
    run: StreamRun, window: timedelta = timedelta(hours=720), *, final: bool = False
) -> Table:
    """Write exactly one match result per return version. Each source must arrive in its own capture order.

    A return is ready only once the header stream has passed its capture time, since a header with the same
    timestamp may still arrive. ``final`` signals the end of input and flushes the remaining returns.
    """
    pending_table = run.table(PENDING_EVENTS)
    matches_table = run.table(MATCHED_RETURNS)
    kind = F.col("kind")
    captured_at = F.col("captured_at")
    is_return = kind == "return"

    def write_matches(events_df: DataFrame) -> None:
        deliveries_df = (
            events_df.where(kind == "delivery")
            .select("order_id", "captured_at", "customer_id")
            .distinct()
        )
        returns_df = events_df.where(is_return).select(*_RETURN_COLUMNS).distinct()
        matches_table.insert_missing(
            match_returns(returns_df, deliveries_df, window),
            among=build_range_filter(returns_df, ["captured_at"]),
        )

    def process_batch(batch_df: DataFrame) -> None:
        with pending_table.change() as txn:
            txn.append(batch_df)
            events_df = txn.rows()
            watermark_exprs = [
                F.max(F.when(source_filter, captured_at))
                for source_filter in (~is_return, is_return)
            ]
            header_watermark, return_watermark = events_df.agg(*watermark_exprs).first()
            if not (header_watermark and return_watermark):
                return
            write_matches(
                events_df.where(captured_at < timestamp_ntz_lit(header_watermark))
            )

            # Retain the latest row of each source so the next batch can derive that source's watermark.
            min_watermark = min(header_watermark, return_watermark)
            retention_cutoff = F.when(is_return, timestamp_ntz_lit(min_watermark)).when(
                kind == "delivery", timestamp_ntz_lit(min_watermark - window)
            )
            txn.replace(
                events_df.where(
                    captured_at
                    >= retention_cutoff.otherwise(timestamp_ntz_lit(header_watermark))
                )
            )

    headers_df = run.landing.stream(OZON.orders).selectExpr(
        "if(ozon_status = 'delivered', 'delivery', 'header') AS kind",
        "id AS order_id",
        "captured_at",
        "customer_id",
    )
    returns_df = run.landing.stream(OZON.returns).select(
        F.lit("return").alias("kind"), *_RETURN_COLUMNS
    )
    run.for_each_batch(union_all([headers_df, returns_df]), process_batch)
    if final:
        write_matches(pending_table.read())
    return matches_table
