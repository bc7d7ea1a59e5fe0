"""Alerts for open orders that have had no updates for a week.

A shared watermark would let the faster marketplace cause the other's rows to be treated as late.
Each marketplace therefore uses its latest capture time as its own watermark. Open order states are
buffered in a state table until the watermark passes their due time or a later state arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import TableSpec
from parcelbook.functions.time import timestamp_ntz_lit
from parcelbook.operators.ordered import OrderedGroups
from parcelbook.plans.derived import union_order_headers
from parcelbook.storage.scratch import materialize
from parcelbook.storage.table import Table
from parcelbook.streaming.run import StreamRun

_STATE_KEY_COLUMNS = {
    "marketplace": "string",
    "order_id": "bigint",
    "captured_at": "timestamp_ntz",
}
_COLUMNS = {**_STATE_KEY_COLUMNS, "due_at": "timestamp_ntz", "status": "string"}

# ``due_at`` is null for closed order states.
PENDING_STATES = TableSpec("waiting_states", _COLUMNS, key=(), version=None)
STUCK_ORDERS = TableSpec(
    "stuck_orders", _COLUMNS, key=(*_STATE_KEY_COLUMNS,), version=None
)


def stream_stuck_alerts(
    run: StreamRun, hours: int = 168, *, final: bool = False
) -> Table:
    """Write one alert for each open order state that has no update within ``hours``.

    Each marketplace's data must arrive in its own capture order. ``final`` signals the end of input,
    so the latest capture time across both marketplaces becomes the watermark for both.
    """
    pending_table = run.table(PENDING_STATES)
    alerts_table = run.table(STUCK_ORDERS)

    def process_batch(batch_df: DataFrame) -> None:
        with pending_table.change() as txn:
            txn.append(batch_df)
            txn.replace(_emit_due_alerts(txn.rows(), alerts_table, final=False))

    due_at = F.when(F.isnull("to_d"), F.col("captured_at") + timedelta(hours=hours))
    states_df = union_order_headers(run.landing.stream).withColumns(
        {"due_at": due_at, "status": F.col("buyer_status")}
    )
    run.for_each_batch(states_df.select(*_COLUMNS), process_batch)
    if final:
        _emit_due_alerts(pending_table.read(), alerts_table, final=True)
    return alerts_table


def _emit_due_alerts(
    states_df: DataFrame, alerts_table: Table, final: bool
) -> DataFrame:
    """Insert the alerts that are due and return the states to retain for the next batch."""
    time_ranges = (
        states_df.groupBy("marketplace")
        .agg(F.min("captured_at"), F.max("captured_at"))
        .collect()
    )
    if not time_ranges:
        return states_df
    marketplaces, min_times, max_times = zip(*time_ranges)
    watermark_exprs = [
        F.when(F.col("marketplace") == name, timestamp_ntz_lit(max_time))
        for name, max_time in zip(marketplaces, max_times)
    ]
    watermark = (
        timestamp_ntz_lit(max(max_times)) if final else F.coalesce(*watermark_exprs)
    )

    captured_at = F.col("captured_at")
    due_at = F.col("due_at")
    order_histories = OrderedGroups.of(
        states_df,
        ["marketplace", "order_id"],
        ["captured_at"],
        lambda df: df.distinct(),
    )
    no_update_by_deadline = F.expr(
        "due_at IS NOT NULL AND (next_at IS NULL OR next_at > due_at)"
    )

    # Always retain each marketplace's latest states so the next batch can derive its watermark.
    retained = (
        order_histories.with_next("next_at", captured_at)
        .where(no_update_by_deadline | (captured_at == watermark))
        .drop("next_at")
    )
    retained = materialize(retained.rows())
    is_due = (due_at < watermark).eqNullSafe(True)
    alerts_table.insert_missing(
        retained.where(is_due), among=captured_at >= timestamp_ntz_lit(min(min_times))
    )
    return retained.where(~is_due)
