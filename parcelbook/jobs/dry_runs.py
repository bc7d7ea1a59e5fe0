"""Dry runs that execute a job from a landing directory into a temporary warehouse and return the result.

Use them to preview a load without modifying the real warehouse. Dry runs of the recurring loads
replay two runs, the first against the landing data as of six months before the end of the history,
to exercise the incremental cursor and the upsert behaviour.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import (
    DIMENSION_SOURCES,
    FACT,
    MARKETPLACES,
    MARKING,
    ORDER_TYPE,
    OZON,
    POSITION,
    WB,
    Marketplace,
    TableSpec,
)
from parcelbook.jobs.catch_up import catch_up_erp, catch_up_staging, catch_up_warehouse
from parcelbook.jobs.loads import (
    initialise,
    load_dimensions,
    load_fact,
    run_loads,
    stage_feeds,
    stage_marketplace,
    update_dictionary,
)
from parcelbook.jobs.maintenance import apply_status_edits, repair_fact, stored_layout
from parcelbook.jobs.monthly import backfill, run_month
from parcelbook.operators.combine import union_all
from parcelbook.periods import (
    FULL_LOAD,
    HISTORY_END,
    HISTORY_START,
    LAST_HALF_YEAR,
    Load,
    next_cursor,
    first_of_month,
)
from parcelbook.plans.derived import DerivedWarehouse
from parcelbook.plans.facts import build_fact_candidates
from parcelbook.plans.staging import build_table_batch
from parcelbook.session import run_concurrently
from parcelbook.sources.feeds import FEED_BY_TABLE, FEEDS, MARKINGS, POSITIONS, Feed
from parcelbook.sources.landing import Landing, build_capture_spec
from parcelbook.storage.warehouse import Warehouse

FIRST_RUN = Load(HISTORY_START, LAST_HALF_YEAR)
SECOND_RUN = Load(next_cursor(LAST_HALF_YEAR), HISTORY_END)
HOUR_AFTER_STAGING = Load(HISTORY_START, HISTORY_END + timedelta(hours=1))

_SHARED_ERP_COLUMNS = POSITION.columns.keys() & MARKING.columns.keys()


def build_warehouse_single_run(spark: SparkSession, landing_dir: str) -> Warehouse:
    """Build a temporary warehouse by running all loads once over the full history."""
    warehouse = Warehouse.temporary(spark)
    run_loads(Landing(spark, landing_dir), warehouse, FULL_LOAD)
    return warehouse


def build_warehouse_two_runs(spark: SparkSession, landing_dir: str) -> Warehouse:
    """Build a temporary warehouse from two runs of the marketplace staging and fact loads."""
    warehouse = Warehouse.temporary(spark)
    for landing, load, _ in _iter_two_runs(spark, landing_dir):
        run_loads(landing, warehouse, load, feeds=())
    return warehouse


def build_staging_two_runs(
    spark: SparkSession,
    landing_dir: str,
    marketplaces: Sequence[Marketplace] = MARKETPLACES,
) -> Warehouse:
    """Build a temporary warehouse from two runs of the marketplace staging loads."""
    warehouse = Warehouse.temporary(spark)
    for landing, load, _ in _iter_two_runs(spark, landing_dir):
        run_concurrently(
            spark,
            [
                partial(stage_marketplace, landing, warehouse, mp, load)
                for mp in marketplaces
            ],
        )
    return warehouse


def init_warehouse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Initialise a new warehouse twice to demonstrate idempotency, and list every table's columns."""
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        initialise(warehouse, Landing(spark, landing_dir))
    return warehouse.describe()


def dim_order_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the status dictionary: the latest edit per id, plus the unedited built-in statuses."""
    warehouse = Warehouse.temporary(spark)
    update_dictionary(warehouse, Landing(spark, landing_dir))
    return warehouse.read(ORDER_TYPE)


def stage_wb_order(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Stage and return the WB order headers in the load window."""
    return _stage_table(spark, landing_dir, WB.orders, load)


def stage_wb_order_position(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Stage and return the lines of the WB orders in the load window."""
    return _stage_table(spark, landing_dir, WB.lines, load)


def stage_ozon_order(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Stage and return the Ozon order headers in the load window."""
    return _stage_table(spark, landing_dir, OZON.orders, load)


def stage_ozon_order_position(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Stage and return the lines of the Ozon orders in the load window."""
    return _stage_table(spark, landing_dir, OZON.lines, load)


def stage_ozon_order_return(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Stage and return the product returns of the Ozon orders in the load window."""
    return _stage_table(spark, landing_dir, OZON.returns, load)


def stage_erp_position(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Stage and return the stock positions from all ERP responses."""
    return _stage_feed(spark, landing_dir, POSITIONS, load).read(POSITIONS.table)


def stage_erp_marking(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Stage and return the product markings from all ERP responses."""
    return _stage_feed(spark, landing_dir, MARKINGS, load).read(MARKINGS.table)


def dim_marking(
    spark: SparkSession, landing_dir: str, load: Load = HOUR_AFTER_STAGING
) -> DataFrame:
    """Return the product dimension after its initial load."""
    return _load_initial_dimension(spark, landing_dir, MARKING, load)


def dim_position(
    spark: SparkSession, landing_dir: str, load: Load = HOUR_AFTER_STAGING
) -> DataFrame:
    """Return the stock dimension after its initial load."""
    return _load_initial_dimension(spark, landing_dir, POSITION, load)


def fact_orders(
    spark: SparkSession,
    landing_dir: str,
    load: Load = FULL_LOAD,
    marketplaces: Sequence[Marketplace] = MARKETPLACES,
) -> DataFrame:
    """Return the sales and returns fact table after an end-to-end initial load from raw records."""
    warehouse = Warehouse.temporary(spark)
    run_loads(
        Landing(spark, landing_dir),
        warehouse,
        load,
        marketplaces=marketplaces,
        feeds=(),
    )
    return warehouse.read(FACT)


def fact_wb_orders(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Return the fact table for WB only: lines with a known status pair, including cancelled orders."""
    return fact_orders(spark, landing_dir, load, [WB])


def fact_ozon_orders(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Return the fact table for Ozon only: sales from non-cancelled orders, plus returns."""
    return fact_orders(spark, landing_dir, load, [OZON])


def fact_ozon_sales(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Return the fact rows that the Ozon load writes for sales."""
    staged = DerivedWarehouse(Landing(spark, landing_dir), load)
    return _write_and_read_back(
        build_fact_candidates(staged.fact_input, load, [OZON], returns=False),
        FACT,
        load,
    )


def fact_ozon_returns(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Return the fact rows that the Ozon load writes for product returns."""
    staged = DerivedWarehouse(Landing(spark, landing_dir), load)
    return _write_and_read_back(
        build_fact_candidates(staged.fact_input, load, [OZON], sales=False), FACT, load
    )


def load_wb_staging(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each staged WB order header and line after two runs, including which run wrote it."""
    return _summarize_staging(build_staging_two_runs(spark, landing_dir, [WB]), WB)


def load_ozon_staging(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each staged Ozon order header, line and return after two runs."""
    return _summarize_staging(build_staging_two_runs(spark, landing_dir, [OZON]), OZON)


def load_erp_staging(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each staged position and marking after two runs."""
    warehouse = Warehouse.temporary(spark)
    for landing, load, fetched_since in _iter_two_runs(spark, landing_dir):
        stage_feeds(landing, warehouse, load, fetched_since)
    return _summarize_erp(warehouse, [feed.table for feed in FEEDS])


def load_erp_dimensions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each row of the stock and product dimensions after two runs."""
    warehouse = Warehouse.temporary(spark)
    for landing, load, fetched_since in _iter_two_runs(spark, landing_dir):
        stage_feeds(landing, warehouse, load, fetched_since)
        load_dimensions(warehouse, load)
    return _summarize_erp(warehouse, [POSITION, MARKING])


def monthly_warehouse_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the fact table after two complete monthly runs, the second resuming from the saved cursor."""
    warehouse = Warehouse.temporary(spark)
    for landing, load, _ in _iter_two_runs(spark, landing_dir):
        run_month(landing, warehouse, load.load_time)
    return warehouse.read(FACT)


def monthly_catch_up(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize Ozon staging after catching up on all historical monthly runs."""
    warehouse = Warehouse.temporary(spark)
    catch_up_staging(
        Landing(spark, landing_dir),
        warehouse,
        OZON,
        first_of_month(HISTORY_START, 1),
        HISTORY_END,
    )
    return _summarize_staging(warehouse, OZON)


def erp_catch_up(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the union of the ERP staging and dimension tables after catching up on all historical monthly runs."""
    warehouse = Warehouse.temporary(spark)
    catch_up_erp(
        Landing(spark, landing_dir),
        warehouse,
        first_of_month(HISTORY_START, 1),
        HISTORY_END,
    )
    value_columns = [
        name
        for spec in (POSITION, MARKING)
        for name in spec.columns
        if name not in _SHARED_ERP_COLUMNS
    ]
    combined_df = _union_with_table_name(
        warehouse, [*DIMENSION_SOURCES.values(), *DIMENSION_SOURCES]
    )
    return combined_df.select(
        "table_name", "id", *value_columns, "last_date", "update_date"
    )


def warehouse_catch_up(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the fact table after catching up on every monthly run of all six loads."""
    warehouse = Warehouse.temporary(spark)
    catch_up_warehouse(
        Landing(spark, landing_dir),
        warehouse,
        first_of_month(HISTORY_START, 1),
        HISTORY_END,
    )
    return warehouse.read(FACT)


def fact_after_status_edits(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the fact table after loading with built-in statuses only and applying status edits a day later."""
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse.temporary(spark)
    staging_tasks = [
        partial(stage_marketplace, landing, warehouse, mp, FULL_LOAD)
        for mp in MARKETPLACES
    ]
    run_concurrently(spark, [*staging_tasks, partial(update_dictionary, warehouse)])
    load_fact(warehouse, FULL_LOAD)
    apply_status_edits(
        warehouse, landing.status_edits(), FULL_LOAD.load_time + timedelta(days=1)
    )
    return warehouse.read(FACT)


def backfill_months(
    spark: SparkSession,
    landing_dir: str,
    first_month: date = date(2021, 2, 1),
    last_month: date = date(2021, 5, 1),
) -> DataFrame:
    """Return the staged WB order headers after two runs and a backfill of past months a day later."""
    warehouse = Warehouse.temporary(spark)
    for landing, load, _ in _iter_two_runs(spark, landing_dir):
        warehouse.table(WB.orders).upsert(
            build_table_batch(landing, WB.orders, load), unique=True
        )
    next_day = SECOND_RUN.load_time + timedelta(days=1)
    backfill(
        Landing(spark, landing_dir),
        warehouse,
        WB,
        next_day,
        first_month,
        last_month,
        children=(),
    )
    return warehouse.read(WB.orders)


def fact_month_folder_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repair the first run's fact table from a full rebuild and return each row with its month partition."""
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse.temporary(spark)
    run_loads(landing.before(FIRST_RUN.load_time), warehouse, FIRST_RUN, feeds=())
    repair_fact(landing, warehouse, FULL_LOAD)
    return warehouse.table(FACT).read(with_month=True)


def compact_sorted(
    spark: SparkSession, landing_dir: str, spec: TableSpec = WB.lines
) -> DataFrame:
    """Append a source's captured records to a table, compact it, and return each row's storage location."""
    table = Warehouse.temporary(spark).table(build_capture_spec(spec))
    table.append(Landing(spark, landing_dir).captures(spec))
    table.compact()
    return stored_layout(table)


def _iter_two_runs(
    spark: SparkSession, landing_dir: str
) -> Iterator[tuple[Landing, Load, datetime | None]]:
    """Yield each run's landing zone view, load window and ``fetched_since`` cutoff for ERP responses."""
    landing = Landing(spark, landing_dir)
    yield landing.before(FIRST_RUN.load_time), FIRST_RUN, None
    yield landing, SECOND_RUN, FIRST_RUN.load_time


def _write_and_read_back(
    batch: DataFrame, spec: TableSpec, load: Load, unique: bool = False
) -> DataFrame:
    table = Warehouse.temporary(batch.sparkSession).table(spec)
    table.upsert(batch, strict=load.strict, unique=unique)
    return table.read()


def _stage_table(
    spark: SparkSession, landing_dir: str, spec: TableSpec, load: Load
) -> DataFrame:
    return _write_and_read_back(
        build_table_batch(Landing(spark, landing_dir), spec, load),
        spec,
        load,
        unique=True,
    )


def _stage_feed(
    spark: SparkSession, landing_dir: str, feed: Feed, load: Load
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    stage_feeds(Landing(spark, landing_dir), warehouse, load, feeds=[feed])
    return warehouse


def _load_initial_dimension(
    spark: SparkSession, landing_dir: str, spec: TableSpec, load: Load
) -> DataFrame:
    warehouse = _stage_feed(
        spark, landing_dir, FEED_BY_TABLE[DIMENSION_SOURCES[spec]], load
    )
    load_dimensions(warehouse, load, [spec])
    return warehouse.read(spec)


def _summarize_staging(warehouse: Warehouse, marketplace: Marketplace) -> DataFrame:
    def summarize_table(
        spec: TableSpec, order_id_column: str, status: Column, price_column: str
    ) -> DataFrame:
        return warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"),
            "id",
            F.col(order_id_column).alias("order_id"),
            status.alias("status"),
            F.col(price_column).alias("price"),
            "update_date",
        )

    summaries = [
        summarize_table(
            marketplace.orders, "id", F.col(marketplace.buyer_status), "total_price"
        )
    ]
    for spec, price_column in zip(marketplace.children, ("sale_price", "market_price")):
        summaries.append(summarize_table(spec, "order_id", F.lit(None), price_column))
    return union_all(summaries)


def _union_with_table_name(
    warehouse: Warehouse, specs: Sequence[TableSpec]
) -> DataFrame:
    return union_all(
        warehouse.read(spec).withColumn("table_name", F.lit(spec.name))
        for spec in specs
    )


def _summarize_erp(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    return _union_with_table_name(warehouse, specs).select(
        "table_name", "id", "last_date", "total_price", "weight", "update_date"
    )
