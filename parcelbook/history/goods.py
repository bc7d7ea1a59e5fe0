"""Product attribute, stock and cost history, built from all record versions in the ERP feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.catalog import MARKING
from parcelbook.functions.time import (
    timestamp_ntz_lit,
    truncate_to_month,
    calendar_months_between,
)
from parcelbook.operators.latest import deduplicate_by_key
from parcelbook.operators.ordered import as_of_join, build_validity_periods
from parcelbook.periods import HISTORY_END, HISTORY_START
from parcelbook.plans.derived import open_tables, get_completed_sales
from parcelbook.reports.star import with_labels
from parcelbook.sources.feeds import (
    ARRIVAL_ORDER,
    MARKINGS,
    POSITIONS,
    get_accepted_elements,
)
from parcelbook.sources.landing import Landing
from parcelbook.storage.scratch import materialize
from parcelbook.storage.warehouse import Warehouse

_PRODUCT_ATTRIBUTES = ("weight", "type_name", "type_code", "country", "season", "color")


def position_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all stock position versions from the accepted responses, with source metadata."""
    return get_accepted_elements(
        Landing(spark, landing_dir).responses(POSITIONS), POSITIONS
    )


def marking_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all product marking versions from the accepted responses, with source metadata."""
    return get_accepted_elements(
        Landing(spark, landing_dir).responses(MARKINGS), MARKINGS
    )


def marking_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build an SCD Type 2 product dimension, using the feed's change timestamps rather than arrival time."""
    versions = deduplicate_by_key(
        marking_changes(spark, landing_dir), ["id", "last_date"], ARRIVAL_ORDER
    )
    versions = materialize(versions.select("id", "last_date", *_PRODUCT_ATTRIBUTES))
    return build_validity_periods(
        versions, ["id"], "last_date", _PRODUCT_ATTRIBUTES
    ).rows()


def month_end_stock(
    spark: SparkSession,
    landing_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Return month-end stock quantity and value per product, from ``start`` (inclusive) to ``end`` (exclusive).

    Changes are deduplicated to the latest per position and month, then forward-filled until the next
    change, so no window partition has more rows than there are months.
    """
    start_ts = timestamp_ntz_lit(start)
    month_count = calendar_months_between(
        timestamp_ntz_lit(start), timestamp_ntz_lit(end)
    )
    changes = position_changes(spark, landing_dir).withColumn(
        "month_no", F.greatest(calendar_months_between(start_ts, "last_date"), F.lit(0))
    )
    snapshots = deduplicate_by_key(
        changes.where(F.col("month_no") < month_count),
        ["id", "month_no"],
        ["last_date", *ARRIVAL_ORDER],
    )
    next_change_month = F.coalesce(
        F.lead("month_no").over(Window.partitionBy("id").orderBy("month_no")),
        month_count,
    )
    return (
        snapshots.withColumn("months", F.sequence("month_no", next_change_month - 1))
        .where(F.col("good_id").isNotNull())
        .withColumn("month_no", F.explode("months"))
        .groupBy(
            F.add_months(truncate_to_month(start_ts), "month_no").alias("stock_month"),
            "good_id",
        )
        .agg(
            F.count("*").alias("position_count"),
            F.sum("quantity").alias("stock_units"),
            F.zeroifnull(F.sum("total_price")).alias("stock_value"),
        )
    )


def sales_cost_as_of(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join each sale to its product's unit cost as of the order date. The cost is null if unknown.

    Sales are read from ``warehouse`` if provided. Costs always come from the feed in the landing zone.
    """
    sales = get_completed_sales(open_tables(spark, warehouse or landing_dir))
    costs = (
        position_changes(spark, landing_dir)
        .where("quantity > 0 AND total_price IS NOT NULL")
        .selectExpr(
            "good_id AS position_id",
            "last_date",
            "total_price / quantity AS unit_cost",
            *ARRIVAL_ORDER,
        )
    )
    columns = ["id", "position_id", "order_date", "sale_price"]
    sales_with_cost = as_of_join(
        sales.select(*columns, "quantity"),
        costs,
        on=["position_id"],
        row_order=["order_date", "id"],
        record_order=["last_date", *ARRIVAL_ORDER],
        name="cost",
    )
    return sales_with_cost.selectExpr(
        *columns,
        "cost.last_date AS cost_date",
        "cost.unit_cost",
        "cost.unit_cost * quantity AS line_cost",
    )


def gross_margin(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate revenue and margin by month and product type. The margin includes only sales with a known cost."""
    markings = open_tables(spark, warehouse or landing_dir).read(MARKING)
    costed_revenue = F.when(F.col("line_cost").isNotNull(), F.col("sale_price"))
    return (
        with_labels(
            sales_cost_as_of(spark, landing_dir, warehouse), markings, "type_code"
        )
        .groupBy(truncate_to_month("order_date").alias("order_month"), "type_code")
        .agg(
            F.sum("sale_price").alias("revenue"),
            F.sum(costed_revenue).alias("costed_revenue"),
            F.sum("line_cost").alias("cost"),
        )
        .withColumn("margin", F.col("costed_revenue") - F.col("cost"))
    )
