"""Streaming upserts into staging tables from files that may arrive in any order.

Versions come from the source rows rather than processing time, so a late-arriving row never overwrites
a newer one and replaying a batch is idempotent. Late data is never dropped.
A stream that writes to a warehouse marks its source as staged after each batch, so that downstream
fact and dimension loads can run.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import WB, Marketplace
from parcelbook.operators.combine import build_range_filter
from parcelbook.periods import HISTORY_START
from parcelbook.plans.staging import (
    build_header_batch,
    get_latest_feed_elements,
    to_staging,
)
from parcelbook.sources.feeds import MARKINGS, Feed
from parcelbook.storage.scratch import materialize
from parcelbook.storage.table import Table, upsert_tables
from parcelbook.storage.warehouse import Warehouse
from parcelbook.streaming.run import Records, StreamRun


def stream_headers(
    run: StreamRun, marketplace: Marketplace = WB, cursor: datetime = HISTORY_START
) -> Table:
    """Upsert each order's latest valid header. Rejected headers are quarantined and overwrite nothing."""
    table = run.table(marketplace.orders)
    headers_df = build_header_batch(
        run.source(marketplace.orders), marketplace.orders, cursor, F.col("captured_at")
    )
    run.for_each_batch(headers_df, table.upsert)
    return table


def stream_marketplace(
    run: StreamRun,
    marketplace: Marketplace,
    warehouse: Warehouse,
    cursor: datetime = HISTORY_START,
) -> None:
    """Upsert a marketplace's headers, lines and returns into the warehouse's staging tables.

    Lines and returns may arrive before their header, so all are staged; the fact load applies the cursor.
    """

    def stage_batch(arrived: Records) -> None:
        orders_spec = marketplace.orders
        captured_at = F.col("captured_at")
        batches = {
            spec: to_staging(arrived[spec], spec, captured_at)
            for spec in marketplace.children
        }
        batches[orders_spec] = build_header_batch(
            arrived[orders_spec], orders_spec, cursor, captured_at
        )
        with warehouse.staging(marketplace.name):
            upsert_tables({warehouse.table(spec): df for spec, df in batches.items()})

    run.for_each_delivery(marketplace.tables, stage_batch)


def stream_feed(
    run: StreamRun, feed: Feed = MARKINGS, warehouse: Warehouse | None = None
) -> Table:
    """Upsert the most recently fetched element for each id. Invalid responses are quarantined.

    The stream's own table also stores the ``response_id`` tie-breaker and the quarantined records. If
    ``warehouse`` is given, the latest row for each id in the batch is copied to the feed's staging table.
    """
    columns = {**feed.table.columns, "response_id": "bigint"}
    table = run.table(
        replace(feed.table, columns=columns, tie_breakers=("response_id",))
    )

    def stage_batch(responses_df: DataFrame) -> None:
        elements_df = (
            get_latest_feed_elements(responses_df, feed)
            .drop("place")
            .withColumnRenamed("fetched_at", "update_date")
        )
        elements_df = materialize(elements_df) if warehouse else elements_df
        table.upsert(elements_df, unique=True)
        if warehouse:
            ids_df = elements_df.select("id").distinct()
            latest_df = (
                table.read()
                .where(build_range_filter(ids_df, ["id"]))
                .join(ids_df, "id", "left_semi")
            )
            with warehouse.staging(feed.name):
                warehouse.table(feed.table).upsert(
                    latest_df.drop("response_id"), unique=True
                )

    run.for_each_batch(run.source(feed), stage_batch)
    return table
