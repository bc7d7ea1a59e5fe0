"""Reports on sales over time. ``sale_price`` is always the line total, not a unit price."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.catalog import FACT, MARKING, ORDER_TYPE, OZON, UNKNOWN_ID, WB
from parcelbook.functions.time import (
    date_range,
    truncate_to_day,
    timestamp_diff,
    timestamp_ntz_lit,
    truncate_to_month,
)
from parcelbook.operators.ordered import exact_percentiles
from parcelbook.periods import HISTORY_END, HISTORY_START
from parcelbook.plans.derived import (
    Source,
    union_order_headers,
    open_tables,
    get_completed_sales,
)
from parcelbook.plans.dimensions import RETURN_TYPE, SOLD_TYPES, WB_SOLD_TYPES
from parcelbook.reports.star import with_labels, with_status


def monthly_net_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, returns and net revenue by month and marketplace.

    Return rows have positive amounts, so a plain sum over the fact table would add them to revenue.
    """
    is_sale = F.col("type_id") != RETURN_TYPE
    marketplace = F.when(F.col("type_id").isin(*WB_SOLD_TYPES), WB.name).otherwise(
        OZON.name
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    return (
        open_tables(spark, source)
        .read(FACT)
        .where(F.col("type_id").isin(*SOLD_TYPES, RETURN_TYPE))
        .groupBy(
            truncate_to_month("order_date").alias("order_month"),
            marketplace.alias("marketplace"),
        )
        .agg(
            F.count_distinct(
                F.when(is_sale, F.struct("order_number", "posting_number"))
            ).alias("postings"),
            sum_if("quantity", is_sale).alias("sold_units"),
            sum_if("sale_price", is_sale).alias("sold_amount"),
            sum_if("quantity", ~is_sale).alias("returned_units"),
            sum_if("sale_price", ~is_sale).alias("returned_amount"),
        )
        .withColumn("net_amount", F.col("sold_amount") - F.col("returned_amount"))
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a sales cube over product type, season and country. A null dimension marks a subtotal over all its values.

    To count distinct customers, each customer's first row in a cube cell is flagged in advance for every
    grouping set, so the cube only sums one pre-aggregated row per combination of dimension values.
    """
    tables = open_tables(spark, source)
    dimensions = ["type_name", "season", "country"]
    measures = ["sold_rows", "units", "amount"]
    customer_sales_df = (
        with_labels(get_completed_sales(tables), tables.read(MARKING), *dimensions)
        .groupBy(
            *dimensions, F.nullif("customer_id", F.lit(UNKNOWN_ID)).alias("customer")
        )
        .agg(
            F.count("*").alias("sold_rows"),
            F.sum("quantity").alias("units"),
            F.sum("sale_price").alias("amount"),
        )
    )

    def get_flag_name(grouping_set: Sequence[str]) -> str:
        grouping_id = sum(
            2**bit
            for bit, dimension in enumerate(reversed(dimensions))
            if dimension not in grouping_set
        )
        return f"firsts_{grouping_id}"

    # Every grouping set of three dimensions is a prefix of one of their three rotations. Dimension values are never null.
    for rotation in range(len(dimensions)):
        sort_columns = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy("customer").orderBy(*sort_columns)
        is_first = F.lag(sort_columns[0]).over(window).isNull()
        first_row_flags = {} if rotation else {get_flag_name([]): is_first}
        for prefix_length, dimension in enumerate(sort_columns, start=1):
            is_first = first_row_flags[get_flag_name(sort_columns[:prefix_length])] = (
                is_first | (F.lag(dimension).over(window) != F.col(dimension))
            )
        customer_sales_df = customer_sales_df.withColumns(first_row_flags)

    flag_names = [
        f"firsts_{grouping_id}" for grouping_id in range(2 ** len(dimensions))
    ]
    measure_sums = [F.sum(name).alias(name) for name in measures]
    return (
        customer_sales_df.groupBy(*dimensions)
        .agg(
            *measure_sums,
            *[
                F.count_if(F.col(name) & F.isnotnull("customer")).alias(name)
                for name in flag_names
            ],
        )
        .cube(*dimensions)
        .agg(
            *measure_sums,
            F.array(*map(F.sum, flag_names))[F.grouping_id().cast("int")].alias(
                "customers"
            ),
        )
    )


def order_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each status's share of monthly postings. A posting with a return counts under two statuses."""
    tables = open_tables(spark, source)
    counts_df = (
        tables.read(FACT)
        .withColumn("order_month", truncate_to_month("order_date"))
        .groupingSets(
            [["order_month", "type_id"], ["order_month"]], "order_month", "type_id"
        )
        .agg(
            F.count_distinct("order_number", "posting_number").alias("postings"),
            F.grouping("type_id").alias("total"),
        )
    )
    is_total = F.col("total") == 1
    month_postings = F.max(F.when(is_total, F.col("postings"))).over(
        Window.partitionBy("order_month")
    )
    shares_df = counts_df.withColumn(
        "posting_share", F.col("postings") / month_postings
    ).where(~is_total)
    return with_status(shares_df, tables.read(ORDER_TYPE)).select(
        "order_month",
        "type_id",
        "status_name",
        "customer_status",
        "src",
        "postings",
        "posting_share",
    )


def delivery_time_percentiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of order-to-delivery time in seconds, per marketplace and month."""
    status = F.col("buyer_status")
    deliveries_df = (
        union_order_headers(open_tables(spark, source).read)
        .where(
            (status == "delivered")
            | ((status == "sold") & (F.col("marketplace") == WB.name))
        )
        .where(F.col("to_d") >= F.col("from_d"))
        .withColumns(
            {
                "order_month": truncate_to_month("from_d"),
                "seconds": timestamp_diff("SECOND", "from_d", "to_d"),
            }
        )
    )
    percentiles_by_name = {f"p{percent}_seconds": percent for percent in percents}
    summary_df = exact_percentiles(
        deliveries_df,
        ["marketplace", "order_month"],
        "seconds",
        percentiles_by_name,
        with_mean="mean_seconds",
    )
    return summary_df.withColumnRenamed("rows", "order_count")


def daily_sales_trend(
    spark: SparkSession,
    source: Source,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Compute daily units sold per product type, with rolling 7-day, rolling 28-day and year-to-date totals."""
    tables = open_tables(spark, source)
    lookback_start = min(start - timedelta(days=27), datetime(start.year, 1, 1))

    # Sales outside the date range are grouped under a null day: they add no units, but their type stays in the output.
    # Each type's map therefore has at most one entry per day in the range.
    in_date_range = (F.col("order_date") >= timestamp_ntz_lit(lookback_start)) & (
        F.col("order_date") < timestamp_ntz_lit(end)
    )
    map_entry = F.when(F.col("day").isNotNull(), F.struct("day", "units"))
    daily_df = (
        with_labels(get_completed_sales(tables), tables.read(MARKING), "type_code")
        .groupBy(
            "type_code",
            F.when(in_date_range, truncate_to_day("order_date")).alias("day"),
        )
        .agg(F.sum("quantity").alias("units"))
        .groupBy("type_code")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("units_by_day"))
        .withColumn("order_day", F.explode(date_range(lookback_start, end)))
        .selectExpr(
            "type_code", "order_day", "zeroifnull(units_by_day[order_day]) AS units"
        )
    )
    daily_window = Window.partitionBy("type_code").orderBy("order_day")
    ytd_window = Window.partitionBy("type_code", F.year("order_day")).orderBy(
        "order_day"
    )
    return daily_df.select(
        "*",
        F.sum("units").over(daily_window.rowsBetween(-6, 0)).alias("units_7d"),
        F.sum("units").over(daily_window.rowsBetween(-27, 0)).alias("units_28d"),
        F.sum("units").over(ytd_window).alias("units_ytd"),
    ).where(F.col("order_day") >= truncate_to_day(timestamp_ntz_lit(start)))
