"""Incrementally maintain the order fact as headers, lines and returns arrive separately and out of order.

A record can be corrected at any time, so no watermark could safely evict the state of a
stream-stream join. Instead, state tables hold the latest version of each record, retaining lines
indefinitely while their header is missing, and each batch rebuilds only the affected postings. Every
state table scan is filtered by key range, and fact reads are pruned to the month partitions that the
affected postings have ever belonged to.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import (
    FACT,
    FACT_VALUE_COLUMNS,
    MARKETPLACE_BY_TABLE,
    MARKETPLACES,
    Marketplace,
    TableSpec,
)
from parcelbook.functions.time import truncate_to_month
from parcelbook.operators.combine import lookup, build_range_filter, union_all
from parcelbook.periods import HISTORY_START, Load
from parcelbook.plans.derived import DerivedWarehouse, union_order_headers
from parcelbook.plans.facts import build_fact_candidates, build_fact_scope
from parcelbook.session import run_concurrently
from parcelbook.sources.landing import build_capture_spec
from parcelbook.storage.scratch import materialize
from parcelbook.storage.table import Table
from parcelbook.streaming.run import Records, StreamRun

LIVE_FACT = replace(FACT, columns={"id": "string", **FACT_VALUE_COLUMNS}, version=None)

# All candidates for a fact id have the same values in these columns, regardless of marketplace.
_POSTING_KEY = ["order_number", "posting_number"]

# Every order header and order month ever associated with each posting.
_POSTING_HEADER_COLUMNS = {
    **dict.fromkeys(_POSTING_KEY, "string"),
    "marketplace": "string",
    "order_id": "bigint",
    "order_month": "date",
}
POSTING_HEADERS = TableSpec(
    "posting_headers",
    _POSTING_HEADER_COLUMNS,
    key=(*_POSTING_HEADER_COLUMNS,),
    version=None,
)


def stream_fact(run: StreamRun, cursor: datetime = HISTORY_START) -> Table:
    """Keep the fact table equal to a full rebuild. Unlike the monthly load, this deletes stale rows."""
    run.for_each_delivery([*MARKETPLACE_BY_TABLE], partial(_merge_batch, run, cursor))
    return run.table(LIVE_FACT)


def _merge_batch(run: StreamRun, cursor: datetime, arrived: Records) -> None:
    """Merge a batch into the state tables and the fact table.

    The state tables commit after the fact table. Until they do, a retried batch still sees the
    previous record versions and can find the postings they belonged to.
    """
    spark = run.landing.spark
    with ExitStack() as stack:
        state_txns = {
            spec: stack.enter_context(run.table(build_capture_spec(spec)).change())
            for spec in arrived
        }
        postings_txn = stack.enter_context(run.table(POSTING_HEADERS).change())
        fact_txn = stack.enter_context(run.table(LIVE_FACT).change())

        affected_postings_df = months = None
        if fact_txn.pieces:
            before = {spec: txn.rows() for spec, txn in state_txns.items()}
            posting_dfs = run_concurrently(
                spark,
                [
                    partial(_get_affected_postings, marketplace, arrived, before)
                    for marketplace in MARKETPLACES
                ],
            )
            affected_postings_df = materialize(union_all(posting_dfs).distinct())

        incoming_headers_df = (
            union_order_headers(arrived.get)
            .withColumn("order_month", truncate_to_month("from_d"))
            .select(*_POSTING_HEADER_COLUMNS)
            .dropna()
        )
        upserts = [
            partial(txn.upsert, arrived[spec]) for spec, txn in state_txns.items()
        ]
        run_concurrently(
            spark,
            [
                *upserts,
                partial(
                    postings_txn.upsert, incoming_headers_df.distinct(), unique=True
                ),
            ],
        )

        records = {spec: txn.rows() for spec, txn in state_txns.items()}
        if affected_postings_df is not None:
            posting_headers_df = materialize(
                _filter_by_keys(postings_txn.rows(), affected_postings_df)
            )
            months = [
                month
                for (month,) in posting_headers_df.select("order_month")
                .distinct()
                .collect()
            ]
            for marketplace in MARKETPLACES:
                records |= _get_marketplace_records(
                    marketplace, posting_headers_df, records
                )
                records[marketplace.orders] = records[marketplace.orders].join(
                    affected_postings_df, _POSTING_KEY, "left_semi"
                )

        warehouse = DerivedWarehouse(
            run.landing, Load(cursor, load_time=cursor), records
        )
        candidates_df = build_fact_candidates(
            warehouse.fact_input, warehouse.load
        ).drop("update_date")
        fact_txn.upsert(
            candidates_df,
            withdraw=affected_postings_df,
            months=months,
            outline=build_fact_scope(records.get),
        )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup(
        df.where(build_range_filter(keys_df, keys_df.columns)),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )


def _get_affected_postings(
    marketplace: Marketplace, arrived: Records, before: Records
) -> DataFrame:
    """Return the current and previous posting keys of the incoming records."""
    order_id_dfs = [arrived[marketplace.orders].select("id")]
    for spec in marketplace.children:
        previous_df = _filter_by_keys(before[spec], arrived[spec].select("id"))
        order_id_dfs += [
            df.select(F.col("order_id").alias("id"))
            for df in (arrived[spec], previous_df)
        ]
    existing_orders_df = _filter_by_keys(
        before[marketplace.orders], materialize(union_all(order_id_dfs).distinct())
    )
    return existing_orders_df.select(_POSTING_KEY).union(
        arrived[marketplace.orders].select(_POSTING_KEY)
    )


def _get_marketplace_records(
    marketplace: Marketplace, posting_headers_df: DataFrame, records: Records
) -> Records:
    """Filter a marketplace's records to its order id range in ``posting_headers_df``."""
    marketplace_headers_df = posting_headers_df.where(
        F.col("marketplace") == marketplace.name
    )
    min_id, max_id = marketplace_headers_df.agg(
        F.min("order_id"), F.max("order_id")
    ).first()
    order_id_cols = {marketplace.orders: "id"} | dict.fromkeys(
        marketplace.children, "order_id"
    )
    return {
        spec: records[spec].where(F.col(id_col).between(F.lit(min_id), F.lit(max_id)))
        for spec, id_col in order_id_cols.items()
    }
