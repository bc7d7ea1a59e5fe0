"""Warehouse initialisation and the six recurring loads.

Every load is idempotent and can be rerun or restarted with the same cursor and load time: writes
are upserts, and a table changes only after its new files are fully written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from parcelbook.catalog import (
    DIMENSION_SOURCES,
    FACT,
    MARKETPLACES,
    ORDER_TYPE,
    Marketplace,
    TableSpec,
)
from parcelbook.operators.combine import lookup, union_all
from parcelbook.operators.conform import filter_valid_rows
from parcelbook.periods import Load
from parcelbook.plans.dimensions import (
    built_in_types,
    build_dimension_batch,
    get_latest_edits,
)
from parcelbook.plans.facts import build_fact_candidates, build_fact_scope
from parcelbook.plans.staging import (
    build_range_partitioned_batches,
    build_feed_batch,
    build_marketplace_batches,
    build_order_id_filter,
    get_recent_states,
)
from parcelbook.session import run_concurrently
from parcelbook.sources.feeds import FEED_BY_TABLE, FEEDS, Feed
from parcelbook.sources.landing import Landing
from parcelbook.storage.scratch import materialize
from parcelbook.storage.table import upsert_tables
from parcelbook.storage.warehouse import Warehouse


def initialise(warehouse: Warehouse, landing: Landing | None = None) -> None:
    """Create any missing tables and populate the status dictionary, preserving existing data."""
    warehouse.create_tables()
    update_dictionary(warehouse, landing)


def update_dictionary(warehouse: Warehouse, landing: Landing | None = None) -> None:
    """Upsert new manual status edits, then insert any built-in statuses whose ids are missing."""
    status_table = warehouse.table(ORDER_TYPE)
    if landing:
        status_table.upsert(
            get_latest_edits(landing.status_edits()).subtract(status_table.read()),
            unique=True,
        )
    status_table.insert_missing(built_in_types(warehouse.spark).coalesce(1))


def stage_marketplace(
    landing: Landing, warehouse: Warehouse, marketplace: Marketplace, load: Load
) -> None:
    """Stage the orders placed since the cursor, with their lines and returns.

    Order headers missing a required value are quarantined. If the load window contains no headers,
    all batches are empty and no table is written.
    """
    with warehouse.staging(marketplace.name, load.load_time):
        is_initial_load = not warehouse.table(marketplace.orders).has_files()
        if is_initial_load:
            batches = build_range_partitioned_batches(landing, marketplace, load)
        else:
            batches = build_marketplace_batches(
                get_recent_states(landing, marketplace, load.cursor), marketplace, load
            )
        batches_by_table = {
            warehouse.table(spec): batch for spec, batch in batches.items()
        }
        upsert_tables(
            batches_by_table, strict=load.strict, unique=True, in_ranges=is_initial_load
        )


def stage_feeds(
    landing: Landing,
    warehouse: Warehouse,
    load: Load,
    fetched_since: datetime | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Validate the ERP responses fetched since the last run and stage their records.

    Invalid responses are quarantined in full. A failure in one feed does not block the other.
    """

    def stage_feed(feed: Feed) -> None:
        with warehouse.staging(feed.name, load.load_time):
            batch = build_feed_batch(
                landing.responses(feed, fetched_since=fetched_since),
                feed,
                load.load_time,
            )
            warehouse.table(feed.table).upsert(batch, strict=load.strict, unique=True)

    run_concurrently(warehouse.spark, [partial(stage_feed, feed) for feed in feeds])


def load_dimensions(
    warehouse: Warehouse,
    load: Load,
    dimensions: Sequence[TableSpec] = (*DIMENSION_SOURCES,),
) -> None:
    """Upsert staged rows changed since the cursor into the dimensions: markings first, then positions."""
    warehouse.require_staged(
        FEED_BY_TABLE[DIMENSION_SOURCES[spec]].name for spec in dimensions
    )
    for spec in dimensions:
        batch = build_dimension_batch(warehouse.read(DIMENSION_SOURCES[spec]), load)
        warehouse.table(spec).upsert(batch, strict=load.strict, unique=True)


def load_fact(
    warehouse: Warehouse, load: Load, marketplaces: Sequence[Marketplace] = MARKETPLACES
) -> None:
    """Upsert the sales and returns of the staged orders placed since the cursor.

    Incoming rows overwrite existing rows with the same load time, so a rerun applies corrections. If an
    id collides with a candidate from another staged marketplace, the row that compares greater is kept,
    so the result does not depend on marketplace load order. Incomplete candidates are quarantined. Rows
    are never deleted, so an Ozon order cancelled after it was loaded remains in the fact table.
    """
    warehouse.require_staged(marketplace.name for marketplace in marketplaces)
    other_markets = [
        mp
        for mp in MARKETPLACES
        if mp not in marketplaces and warehouse.table(mp.orders).has_files()
    ]
    fact_table, inputs = warehouse.table(FACT), {ORDER_TYPE: warehouse.read(ORDER_TYPE)}
    for marketplace in (*marketplaces, *other_markets):
        inputs |= {spec: warehouse.read(spec) for spec in marketplace.tables}
        if fact_table.has_files():
            order_id_filter = build_order_id_filter(
                inputs[marketplace.orders], load.cursor
            )
            inputs |= {
                spec: inputs[spec].where(order_id_filter)
                for spec in marketplace.children
            }
    candidates = build_fact_candidates(
        inputs.get, load, marketplaces, keyed_sales=bool(other_markets)
    )
    if other_markets:
        candidates = materialize(candidates)
        other_candidates = filter_valid_rows(
            build_fact_candidates(inputs.get, load, other_markets), FACT
        )
        candidate_ids = filter_valid_rows(candidates, FACT).select("id").distinct()
        candidates = union_all(
            [candidates, lookup(other_candidates, candidate_ids, ["id"], "left_semi")]
        )
    with fact_table.change(load.strict) as change:
        change.upsert(
            candidates,
            outline=build_fact_scope(inputs.get, [*marketplaces, *other_markets]),
        )


def run_loads(
    landing: Landing,
    warehouse: Warehouse,
    load: Load,
    *,
    marketplaces: Sequence[Marketplace] = MARKETPLACES,
    feeds: Sequence[Feed] = FEEDS,
    fetched_since: datetime | None = None,
) -> None:
    """Load the given sources from landing to the core layer: all staging first, then fact and dimension tables."""
    staging_tasks = [
        partial(stage_marketplace, landing, warehouse, marketplace, load)
        for marketplace in marketplaces
    ]
    staging_tasks.append(
        partial(stage_feeds, landing, warehouse, load, fetched_since, feeds)
    )
    dimensions = [
        spec
        for spec, staging_spec in DIMENSION_SOURCES.items()
        if FEED_BY_TABLE[staging_spec] in feeds
    ]
    core_tasks = [partial(load_dimensions, warehouse, load, dimensions)]
    if marketplaces:
        staging_tasks.append(partial(update_dictionary, warehouse, landing))
        core_tasks.append(partial(load_fact, warehouse, load, marketplaces))

    warehouse.create_tables()
    run_concurrently(warehouse.spark, staging_tasks)
    run_concurrently(warehouse.spark, core_tasks)
