"""Build batches for the seven staging tables from landing zone records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import MARKETPLACE_BY_TABLE, UNKNOWN_ID, Marketplace, TableSpec
from parcelbook.functions.time import timestamp_ntz_lit, truncate_to_second
from parcelbook.operators.combine import lookup, build_range_filter, union_all
from parcelbook.operators.conform import REJECTION_COLUMN, cast_columns
from parcelbook.operators.latest import get_current_records, deduplicate_by_key
from parcelbook.operators.ordered import GroupSizes
from parcelbook.periods import Load
from parcelbook.sources.feeds import ARRIVAL_ORDER, Feed, explode_responses
from parcelbook.sources.landing import Landing
from parcelbook.storage.scratch import materialize_keys


def to_staging(
    states: DataFrame, spec: TableSpec, update_date: Column, *extra_columns: str
) -> DataFrame:
    """Conform source states to the staging table schema, followed by ``extra_columns``.

    Header timestamps are truncated to seconds and null customers default to ``UNKNOWN_ID``. A line's null
    sale price defaults to its total price. Amounts are cast to 32-bit floats; other values are copied.
    """
    marketplace = MARKETPLACE_BY_TABLE[spec]
    overrides = {"update_date": update_date}
    if spec is marketplace.orders:
        overrides["from_d"] = truncate_to_second("from_d")
        overrides["to_d"] = truncate_to_second("to_d")
        overrides["customer_id"] = F.coalesce("customer_id", F.lit(UNKNOWN_ID))
    elif spec is marketplace.lines:
        overrides["sale_price"] = F.coalesce("sale_price", "total_price")
    return cast_columns(states.withColumns(overrides), spec.columns, *extra_columns)


def placed_since(cursor: datetime) -> Column:
    """Return the load window predicate: orders placed (not updated) at or after the cursor, with no upper bound."""
    return F.col("from_d") >= timestamp_ntz_lit(cursor)


def build_header_batch(
    headers: DataFrame, spec: TableSpec, cursor: datetime, update_date: Column
) -> DataFrame:
    """Build the batch of headers dated at or after the cursor. Undated headers are kept for rejection downstream."""
    in_window = F.col("from_d").isNull() | placed_since(cursor)
    return to_staging(headers.where(in_window), spec, update_date)


def filter_children_in_window(
    children: DataFrame, headers: DataFrame, cursor: datetime
) -> DataFrame:
    """Keep the lines or returns of orders placed at or after the cursor, even if the header is otherwise invalid."""
    order_ids = headers.where(placed_since(cursor)).select(
        F.col("id").alias("order_id")
    )
    return lookup(children, order_ids, ["order_id"], "left_semi")


def get_current_states(
    landing: Landing, marketplace: Marketplace
) -> dict[TableSpec, DataFrame]:
    """Return each record's latest state. The cursor is applied afterwards, so it never selects an older state."""
    return {
        spec: get_current_records(landing.captures(spec)) for spec in marketplace.tables
    }


def get_recent_states(
    landing: Landing, marketplace: Marketplace, cursor: datetime
) -> dict[TableSpec, DataFrame]:
    """Return the current states that a load from ``cursor`` stages or rejects, without shuffling all history.

    A state of an order in the load window can only be superseded by a later capture, so the scan skips
    everything captured before the earliest such state. Undated headers are rejected regardless of age,
    so the full history is read for any header that was ever undated.
    """
    captures = {spec: landing.captures(spec) for spec in marketplace.tables}
    headers = captures[marketplace.orders]
    order_id_filter = build_order_id_filter(captures[marketplace.orders], cursor)
    eligible_dfs = [
        headers.where(placed_since(cursor)),
        *[captures[spec].where(order_id_filter) for spec in marketplace.children],
    ]
    min_captured_at = (
        union_all(df.select("captured_at") for df in eligible_dfs)
        .agg(F.min("captured_at"))
        .first()[0]
    )
    is_recent = F.col("captured_at") >= timestamp_ntz_lit(
        min_captured_at or datetime.max
    )

    captures = {spec: df.where(is_recent) for spec, df in captures.items()}
    undated_ids = materialize_keys(
        headers.where(~is_recent & F.isnull("from_d")).select("id").distinct()
    )
    undated_history = headers.where(~is_recent).join(undated_ids, "id", "left_semi")
    captures[marketplace.orders] = captures[marketplace.orders].unionByName(
        undated_history
    )
    return {spec: get_current_records(df) for spec, df in captures.items()}


def build_order_id_filter(headers: DataFrame, cursor: datetime) -> Column:
    """Build a range predicate on ``order_id`` that covers all child rows of orders in the load window."""
    return build_range_filter(
        headers.where(placed_since(cursor)).select(F.col("id").alias("order_id")),
        ["order_id"],
    )


def build_marketplace_batches(
    states: Mapping[TableSpec, DataFrame], marketplace: Marketplace, load: Load
) -> dict[TableSpec, DataFrame]:
    """Build a load's batches for the headers and each child table in ``states``, with one row per id."""
    headers = states[marketplace.orders]
    update_date = timestamp_ntz_lit(load.load_time)
    batches = {
        marketplace.orders: build_header_batch(
            headers, marketplace.orders, load.cursor, update_date
        )
    }
    for spec in marketplace.children:
        if spec in states:
            batches[spec] = to_staging(
                filter_children_in_window(states[spec], headers, load.cursor),
                spec,
                update_date,
            )
    return batches


def build_range_partitioned_batches(
    landing: Landing, marketplace: Marketplace, load: Load
) -> dict[TableSpec, DataFrame]:
    """Like ``build_marketplace_batches`` over all current states, but range-partitioned by id.

    Full line and return rows are shuffled only once: deduplication reuses the range-partitioning shuffle.
    Only their keys are joined to the headers. That join yields a tombstone for each state whose order is
    not in the load window; the tombstone supersedes the state and is then dropped.
    """
    states = get_current_states(landing, marketplace)
    update_date = timestamp_ntz_lit(load.load_time)
    headers = states[marketplace.orders]
    order_ids = headers.where(placed_since(load.cursor)).select(
        F.col("id").alias("order_id")
    )
    staged_headers = build_header_batch(
        headers, marketplace.orders, load.cursor, update_date
    )
    batches = {marketplace.orders: staged_headers.repartitionByRange("id")}
    for spec in marketplace.children:
        captures = landing.captures(spec)
        if GroupSizes.of(captures, ["id"]).crowded is not None:
            # All states of an id go to one partition, and a skewed id has too many for one task.
            captures = states[spec]
        out_of_window = lookup(
            captures.select("id", "order_id", "captured_at"),
            order_ids,
            ["order_id"],
            "left_anti",
        )
        tombstones = out_of_window.select(
            "id", "captured_at", F.lit(True).alias("outside")
        )
        partitioned = union_all(
            [to_staging(captures, spec, update_date, "captured_at"), tombstones]
        ).repartitionByRange("id")
        latest_states = deduplicate_by_key(
            partitioned, ["id"], ["captured_at", "outside"]
        )
        batches[spec] = latest_states.where(F.isnull("outside")).select(*spec.columns)
    return batches


def build_table_batch(landing: Landing, spec: TableSpec, load: Load) -> DataFrame:
    """Build a load's batch for one marketplace staging table, reading only the required sources."""
    marketplace = MARKETPLACE_BY_TABLE[spec]
    states = {
        table: get_current_records(landing.captures(table))
        for table in {marketplace.orders, spec}
    }
    return build_marketplace_batches(states, marketplace, load)[spec]


def get_latest_feed_elements(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest element per id by arrival order, even if its own date is older, plus rejected elements."""
    return deduplicate_by_key(
        explode_responses(responses, feed), ["id", REJECTION_COLUMN], ARRIVAL_ORDER
    )


def build_feed_batch(
    responses: DataFrame, feed: Feed, load_time: datetime
) -> DataFrame:
    """Build a load's batch for a feed's staging table. The cursor is applied by the feed, not here."""
    return (
        get_latest_feed_elements(responses, feed)
        .drop(*ARRIVAL_ORDER)
        .withColumn("update_date", timestamp_ntz_lit(load_time))
    )
