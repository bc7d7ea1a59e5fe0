"""Product-level reports: rankings, returns, stock cover and pricing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.catalog import OZON, POSITION
from parcelbook.functions.time import timestamp_ntz_lit, truncate_to_month
from parcelbook.operators.combine import lookup
from parcelbook.operators.ordered import OrderedGroups
from parcelbook.periods import FULL_LOAD, HISTORY_END, Load
from parcelbook.plans.derived import (
    Source,
    get_fact_input_reader,
    open_tables,
    get_completed_sales,
)
from parcelbook.plans.dimensions import OZON_SOLD_TYPE, RETURN_TYPE
from parcelbook.plans.facts import build_fact_candidates, deduplicate_facts
from parcelbook.reports.star import sum_stock_by_good
from parcelbook.storage.scratch import materialize


def top_goods_per_month(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return each month's top products by units sold, with their rank in the previous month.

    This avoids ranking all of a month's products. The top-k limit is first applied before the shuffle, and a
    top product's previous rank is the count of products that ranked at or above it in that month.
    """
    monthly_df = materialize(
        get_completed_sales(open_tables(spark, source))
        .groupBy(truncate_to_month("order_date").alias("order_month"), "position_id")
        .agg(F.sum("quantity").alias("units"), F.sum("sale_price").alias("amount"))
    )
    join_keys = ["order_month", "position_id"]
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("units"), "position_id"
    )
    top_products_df = monthly_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= places)

    sort_key = F.struct((-F.col("units")).alias("behind"), "position_id")
    previous_month_df = monthly_df.withColumn(
        "order_month", F.add_months("order_month", 1)
    )
    previous_sort_keys_df = previous_month_df.join(
        top_products_df, join_keys, "left_semi"
    ).select(*join_keys, sort_key.alias("standing"))
    previous_ranks_df = (
        lookup(
            previous_month_df.select("order_month", sort_key.alias("rival")),
            previous_sort_keys_df,
            ["order_month"],
        )
        .where(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    output_columns = [
        "order_month",
        "place",
        "position_id",
        "units",
        "amount",
        "previous_place",
    ]
    return top_products_df.join(previous_ranks_df, join_keys, "left").select(
        *output_columns
    )


def good_return_rates(
    spark: SparkSession, source: Source, load: Load = FULL_LOAD
) -> DataFrame:
    """Compute each product's return rate on Ozon deliveries. Multiple returns of one delivery count once.

    Rows are built from the Ozon staging tables, because in the shared fact table a WB row with the same key can replace them.
    """
    is_delivered = F.col("type_id") == OZON_SOLD_TYPE
    is_returned = F.col("type_id") == RETURN_TYPE
    deliveries_df = (
        deduplicate_facts(
            build_fact_candidates(get_fact_input_reader(spark, source), load, [OZON])
        )
        .where(is_delivered | is_returned)
        .groupBy("order_number", "posting_number", "position_id")
        .agg(
            F.sum(F.when(is_delivered, F.col("sale_price"))).alias("amount"),
            F.bool_or(is_returned).alias("came_back"),
        )
        .where(F.col("amount").isNotNull())
    )
    return deliveries_df.groupBy("position_id").agg(
        F.count("*").alias("delivered_rows"),
        F.count_if("came_back").alias("returned_rows"),
        (F.count_if("came_back") / F.count("*")).alias("return_rate"),
        F.sum(F.when(F.col("came_back"), F.col("amount")).otherwise(0.0)).alias(
            "returned_amount"
        ),
    )


def abc_goods(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue, in whole currency units, and assign ABC classes by cumulative revenue share."""
    products_df = materialize(
        get_completed_sales(open_tables(spark, source))
        .groupBy("position_id")
        .agg(F.sum(F.floor("sale_price")).alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    revenue = F.col("revenue").cast("decimal(24,0)")
    total_revenue = F.lit(products_df.agg(F.sum(revenue)).first()[0] or 1)
    ranked_df = (
        OrderedGroups.of(
            products_df.withColumn("behind", -F.col("revenue")),
            [],
            ["behind", "position_id"],
        )
        .with_row_number("place")
        .with_sum_before("earlier", revenue)
        .rows()
    )

    def is_preceding_share_below(percent: int) -> Column:
        return F.col("earlier") * 100 < total_revenue * percent

    abc_class = (
        F.when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
    )
    cumulative_share = (F.col("earlier") + revenue).cast("double") / total_revenue.cast(
        "double"
    )
    return ranked_df.withColumns(
        {"cumulative_share": cumulative_share, "abc_class": abc_class}
    ).drop("behind", "earlier")


def stock_cover(
    spark: SparkSession, source: Source, as_of: datetime = HISTORY_END, days: int = 90
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate over the ``days`` before ``as_of``."""
    tables = open_tables(spark, source)
    is_recent = (
        F.col("order_date") >= timestamp_ntz_lit(as_of - timedelta(days=days))
    ) & (F.col("order_date") < timestamp_ntz_lit(as_of))
    sales_df = (
        get_completed_sales(tables)
        .where(is_recent)
        .groupBy("position_id")
        .agg(F.sum("quantity").alias("sold_units"))
    )
    days_of_cover = F.greatest(
        days * F.col("stock_units") / F.col("sold_units"), F.lit(0.0)
    )
    return (
        sum_stock_by_good(tables.read(POSITION))
        .join(sales_df, "position_id", "full")
        .fillna(0, ["stock_units", "sold_units"])
        .withColumn("days_of_cover", F.when(F.col("sold_units") > 0, days_of_cover))
        .withColumnRenamed("position_id", "good_id")
    )


def get_paid_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed sales with a positive quantity and amount, adding ``order_month``, for price analysis."""
    sales_df = get_completed_sales(open_tables(spark, source)).where(
        "quantity > 0 AND sale_price > 0"
    )
    return sales_df.withColumn("order_month", truncate_to_month("order_date"))


def marketplace_price_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare unit price and share of list price paid across marketplaces, per product and month with sales on both."""
    is_ozon = F.col("type_id") == OZON_SOLD_TYPE

    def compute_revenue_ratio(denominator_column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sale_price"))) / F.sum(
            F.when(condition, F.col(denominator_column))
        )

    return (
        get_paid_sales(spark, source)
        .groupBy("position_id", "order_month")
        .agg(
            compute_revenue_ratio("quantity", ~is_ozon).alias("wb_unit_price"),
            compute_revenue_ratio("quantity", is_ozon).alias("ozon_unit_price"),
            compute_revenue_ratio("price", ~is_ozon).alias("wb_paid_share"),
            compute_revenue_ratio("price", is_ozon).alias("ozon_paid_share"),
        )
        .where("wb_unit_price IS NOT NULL AND ozon_unit_price IS NOT NULL")
        .withColumn("price_ratio", F.col("ozon_unit_price") / F.col("wb_unit_price"))
    )
