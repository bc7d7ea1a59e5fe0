"""Per-product demand forecasting and price elasticity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import MARKING, UNKNOWN_LABEL
from parcelbook.functions.time import (
    timestamp_ntz_lit,
    truncate_to_month,
    calendar_months_between,
)
from parcelbook.learning.seasons import season_label
from parcelbook.operators.combine import lookup
from parcelbook.periods import HISTORY_END, first_of_month
from parcelbook.plans.derived import Source, open_tables, get_completed_sales
from parcelbook.reports.goods import get_paid_sales
from parcelbook.reports.star import with_labels
from parcelbook.storage.scratch import materialize

LAST_QUARTER = first_of_month(HISTORY_END, -3)

# Exponential decay factor: the weight of a month's sales relative to the following month.
_DECAY = 0.85

# Year-over-year growth is measured over this many months and requires a minimum prior-year volume.
_GROWTH_MONTHS = 6
_MIN_UNITS_YEAR_AGO = 50


def forecast_units(history: DataFrame, first_month: datetime, months: int) -> DataFrame:
    """Build a top-down forecast from ``units`` per ``position_id``, ``season`` and ``order_month``.

    Per-product sales are too sparse to estimate seasonality, so it is estimated per season label with
    a seasonal naive forecast scaled by year-over-year growth. That forecast is allocated to products
    by their share of recent units. Seasons with insufficient history are forecast at their recent level.
    """
    if not 1 <= months <= 12:
        raise ValueError("a forecast covers one to twelve months")
    months_ago = calendar_months_between("order_month", timestamp_ntz_lit(first_month))

    # Exponentially weighted mean of monthly units since the first sale; missing months count as zero.
    level = (
        F.sum(F.col("units") * _DECAY ** (months_ago - 1))
        * (1 - _DECAY)
        / (1 - _DECAY ** F.max(months_ago))
    )

    def sum_units(min_months_ago: int, max_months_ago: int) -> Column:
        return F.sum(
            F.when(
                months_ago.between(min_months_ago, max_months_ago), F.col("units")
            ).otherwise(0)
        )

    prior_year_units = sum_units(13, 12 + _GROWTH_MONTHS)
    has_history = (prior_year_units >= _MIN_UNITS_YEAR_AGO) & (
        F.max(months_ago) >= 12 + _GROWTH_MONTHS
    )
    growth = sum_units(1, _GROWTH_MONTHS) / prior_year_units
    factors = [
        F.when(has_history, sum_units(12 - n, 12 - n) * growth / level).otherwise(1.0)
        for n in range(months)
    ]
    season_factors = history.groupBy("season").agg(F.array(*factors).alias("outlook"))
    product_levels = history.groupBy("position_id", "season").agg(level.alias("level"))

    # The median minimizes absolute error, and for skewed counts it lies slightly below the mean.
    approx_median = F.floor(F.round(F.col("level") * F.col("factor"), 6)).cast("double")
    return (
        lookup(product_levels, season_factors, ["season"])
        .select(
            "position_id", "level", F.posexplode("outlook").alias("ahead", "factor")
        )
        .select(
            "position_id",
            F.add_months(
                truncate_to_month(timestamp_ntz_lit(first_month)), "ahead"
            ).alias("forecast_month"),
            approx_median.alias("forecast_units"),
        )
    )


def demand_forecast(
    spark: SparkSession,
    source: Source,
    first_month: datetime = LAST_QUARTER,
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual units per product and month, starting at ``first_month``."""
    tables = open_tables(spark, source)
    monthly = (
        get_completed_sales(tables)
        .where("quantity > 0")
        .groupBy("position_id", truncate_to_month("order_date").alias("order_month"))
        .agg(F.sum("quantity").alias("units"))
    )
    season = F.coalesce(season_label(), F.lit(UNKNOWN_LABEL))
    monthly = materialize(
        with_labels(monthly, tables.read(MARKING), "season").withColumn(
            "season", season
        )
    )

    history = monthly.where(
        F.col("order_month") < truncate_to_month(timestamp_ntz_lit(first_month))
    )
    actuals = monthly.selectExpr(
        "position_id", "order_month AS forecast_month", "units"
    )
    return (
        forecast_units(history, first_month, months)
        .join(actuals, ["position_id", "forecast_month"], "left")
        .selectExpr(
            "position_id",
            "forecast_month",
            "zeroifnull(units) AS actual_units",
            "forecast_units",
        )
    )


def price_elasticity(
    spark: SparkSession, source: Source, min_months: int = 6, min_spread: float = 1.01
) -> DataFrame:
    """Estimate each product's price elasticity by OLS regression of log monthly units on log unit price.

    A product needs at least ``min_months`` months of sales and a maximum price above ``min_spread`` times its minimum.
    """
    log_units = F.log("units")
    log_price = F.log("unit_price")

    def zero_if_negligible(coefficient: Column) -> Column:
        return F.when(F.abs(coefficient) < 1e-6, 0.0).otherwise(coefficient)

    return (
        get_paid_sales(spark, source)
        .groupBy("position_id", "order_month")
        .agg(
            F.sum("quantity").alias("units"),
            (F.sum("sale_price") / F.sum("quantity")).alias("unit_price"),
        )
        .groupBy("position_id")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            zero_if_negligible(F.regr_slope(log_units, log_price)).alias("elasticity"),
            zero_if_negligible(F.regr_intercept(log_units, log_price)).alias(
                "intercept"
            ),
            (F.max("unit_price") > F.min("unit_price") * min_spread).alias(
                "price_moved"
            ),
        )
        .where(F.col("price_moved") & (F.col("month_count") >= min_months))
        .drop("price_moved")
    )
