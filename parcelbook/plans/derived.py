"""Warehouse tables computed on demand from a landing directory, for use without a stored warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import (
    DIMENSION_SOURCES,
    FACT,
    MARKETPLACE_BY_TABLE,
    MARKETPLACES,
    ORDER_TYPE,
    TableSpec,
)
from parcelbook.functions.time import timestamp_ntz_lit
from parcelbook.operators.combine import union_all
from parcelbook.operators.conform import filter_valid_rows
from parcelbook.operators.latest import get_current_records
from parcelbook.periods import FULL_LOAD, Load
from parcelbook.plans.dimensions import (
    SOLD_TYPES,
    build_dimension_batch,
    build_order_types,
)
from parcelbook.plans.facts import (
    build_fact_candidates,
    deduplicate_facts,
    deduplicate_sales,
)
from parcelbook.plans.staging import (
    build_feed_batch,
    build_marketplace_batches,
    to_staging,
)
from parcelbook.sources.feeds import FEED_BY_TABLE
from parcelbook.sources.landing import Landing
from parcelbook.storage.warehouse import Warehouse

# A report's input: a stored warehouse, or the path of a landing directory to derive one from.
Source = str | Warehouse


class DerivedWarehouse:
    """A non-persisted, read-only equivalent of a ``Warehouse`` after its initial load.

    ``states`` optionally supplies the current records of marketplace sources, overriding the landing data.
    """

    def __init__(
        self,
        landing: Landing,
        load: Load = FULL_LOAD,
        states: Mapping[TableSpec, DataFrame] | None = None,
    ):
        self.landing, self.load = landing, load
        self._states = dict(states or {})

    def read(self, spec: TableSpec) -> DataFrame:
        if spec is FACT:
            return deduplicate_facts(build_fact_candidates(self.fact_input, self.load))
        if spec is ORDER_TYPE:
            return build_order_types(self.landing.status_edits())
        if spec in DIMENSION_SOURCES:
            return build_dimension_batch(self.read(DIMENSION_SOURCES[spec]), self.load)
        if feed := FEED_BY_TABLE.get(spec):
            return filter_valid_rows(
                build_feed_batch(
                    self.landing.responses(feed), feed, self.load.load_time
                ),
                spec,
            )
        marketplace = MARKETPLACE_BY_TABLE[spec]
        states = {table: self.current(table) for table in (marketplace.orders, spec)}
        return filter_valid_rows(
            build_marketplace_batches(states, marketplace, self.load)[spec], spec
        )

    def fact_input(self, spec: TableSpec) -> DataFrame:
        """Like ``read``, but skip the load window filter on lines and returns; the fact's header join applies it."""
        if spec in MARKETPLACE_BY_TABLE and spec in MARKETPLACE_BY_TABLE[spec].children:
            return to_staging(
                self.current(spec), spec, timestamp_ntz_lit(self.load.load_time)
            )
        return self.read(spec)

    def current(self, spec: TableSpec) -> DataFrame:
        """Return the latest state of each source record for a marketplace staging table."""
        if spec not in self._states:
            self._states[spec] = get_current_records(self.landing.captures(spec))
        return self._states[spec]


def open_tables(spark: SparkSession, source: Source) -> Warehouse | DerivedWarehouse:
    return (
        source
        if isinstance(source, Warehouse)
        else DerivedWarehouse(Landing(spark, source))
    )


def get_fact_input_reader(
    spark: SparkSession, source: Source
) -> Callable[[TableSpec], DataFrame]:
    """Return the table reader used to build fact candidates."""
    warehouse = open_tables(spark, source)
    return (
        warehouse.fact_input
        if isinstance(warehouse, DerivedWarehouse)
        else warehouse.read
    )


def get_completed_sales(warehouse: Warehouse | DerivedWarehouse) -> DataFrame:
    """Return the fact rows for completed sales. Returns have separate keys, so they need not be derived."""
    if isinstance(warehouse, DerivedWarehouse):
        fact = deduplicate_sales(
            build_fact_candidates(warehouse.fact_input, warehouse.load, returns=False)
        )
    else:
        fact = warehouse.read(FACT)
    return fact.where(F.col("type_id").isin(*SOLD_TYPES))


def union_order_headers(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Union the staged or raw order headers of both marketplaces under common column names.

    Statuses are renamed to ``status_name`` and ``customer_status`` (null for Ozon) to match the
    status lookup table. ``buyer_status`` holds the customer-facing status.
    """
    return union_all(
        read_table(marketplace.orders)
        .withColumns(
            {
                "marketplace": F.lit(marketplace.name),
                "buyer_status": F.col(marketplace.buyer_status),
            }
        )
        .withColumnsRenamed(
            {"id": "order_id"}
            | {
                header_col: lookup_col
                for lookup_col, header_col in marketplace.statuses.items()
            }
        )
        for marketplace in MARKETPLACES
    )
