"""Wide reporting table that joins the order fact table to its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import (
    FACT,
    MARKING,
    ORDER_TYPE,
    POSITION,
    UNKNOWN_LABEL,
    TableSpec,
)
from parcelbook.operators.combine import lookup
from parcelbook.plans.derived import Source, open_tables
from parcelbook.storage.scratch import scratch_path
from parcelbook.storage.table import Table

_FACT_COLUMNS = (
    "id",
    "order_date",
    "type_id",
    "customer_id",
    "position_id",
    "sale_price",
    "quantity",
)
_ORDER_TYPE_COLUMNS = ("status_name", "customer_status", "src")
_MARKING_COLUMNS = ("type_name", "type_code", "country", "season", "color", "weight")

ORDER_STAR = TableSpec(
    "order_star",
    {
        **{name: FACT.columns[name] for name in _FACT_COLUMNS},
        **{name: ORDER_TYPE.columns[name] for name in _ORDER_TYPE_COLUMNS},
        **{name: MARKING.columns[name] for name in _MARKING_COLUMNS},
        "stock_units": "bigint",
    },
    version=None,
    month_folders=FACT.month_folders,
)


def with_labels(df: DataFrame, markings: DataFrame, *label_columns: str) -> DataFrame:
    """Left join product labels on ``position_id``. Products without a marking get ``UNKNOWN_LABEL``."""
    product_labels = markings.select(F.col("id").alias("position_id"), *label_columns)
    return lookup(df, product_labels, ["position_id"], "left").fillna(
        UNKNOWN_LABEL, list(label_columns)
    )


def with_status(df: DataFrame, order_types: DataFrame) -> DataFrame:
    """Left join the order type dimension on ``type_id``. Unmatched rows get nulls."""
    return lookup(
        df, order_types.withColumnRenamed("id", "type_id"), ["type_id"], "left"
    )


def sum_stock_by_good(positions: DataFrame) -> DataFrame:
    """Sum the units in stock across all lots of each product."""
    lots = positions.where(F.col("good_id").isNotNull())
    return lots.groupBy(F.col("good_id").alias("position_id")).agg(
        F.sum("quantity").alias("stock_units")
    )


def order_star_table(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write the wide reporting table to ``location`` and return it, with exactly one row per fact row.

    Markings and aggregated stock are first combined into one row per product, so the fact table needs
    only one join for both and products with multiple lots cannot cause join fan-out.
    """
    tables = open_tables(spark, source)
    markings = tables.read(MARKING).select(
        F.col("id").alias("position_id"), *_MARKING_COLUMNS
    )
    products = markings.join(
        sum_stock_by_good(tables.read(POSITION)), "position_id", "full"
    )
    wide_df = lookup(
        with_status(tables.read(FACT), tables.read(ORDER_TYPE)),
        products,
        ["position_id"],
        "left",
    )
    table = Table(spark, location or scratch_path(spark, ORDER_STAR.name), ORDER_STAR)
    table.replace(wide_df.select(*ORDER_STAR.columns))
    return table.read()
