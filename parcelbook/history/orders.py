"""Order status history, status transitions and the daily backlog of open orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.catalog import MARKETPLACES
from parcelbook.functions.time import (
    date_range,
    truncate_to_day,
    timestamp_diff,
    timestamp_ntz_lit,
)
from parcelbook.operators.combine import inline_rows, union_all
from parcelbook.operators.ordered import OrderedGroups, build_validity_periods
from parcelbook.periods import HISTORY_END, HISTORY_START
from parcelbook.plans.derived import Source, union_order_headers, open_tables
from parcelbook.sources.landing import Landing

_ORDER_KEY = ("marketplace", "order_id")
_STATUS_COLUMNS = ("status_name", "customer_status")


def _build_status_periods(spark: SparkSession, landing_dir: str) -> OrderedGroups:
    return build_validity_periods(
        union_order_headers(Landing(spark, landing_dir).captures),
        _ORDER_KEY,
        "captured_at",
        _STATUS_COLUMNS,
    )


def order_status_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each order's status history as numbered validity periods with no gaps or overlaps."""
    periods = (
        _build_status_periods(spark, landing_dir).with_row_number("period_no").rows()
    )
    return periods.select(
        *_ORDER_KEY,
        F.col("period_no").cast("int"),
        *_STATUS_COLUMNS,
        "valid_from",
        "valid_to",
    )


def status_transitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the count and mean time in the prior status for each transition, to identify fulfilment bottlenecks."""
    return (
        _build_status_periods(spark, landing_dir)
        .with_next("next", F.struct(*_STATUS_COLUMNS))
        .rows()
        .where(F.col("valid_to").isNotNull())
        .groupBy(
            "marketplace",
            *_STATUS_COLUMNS,
            *[F.col("next")[name].alias(f"next_{name}") for name in _STATUS_COLUMNS],
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(timestamp_diff("SECOND", "valid_from", "valid_to")).alias(
                "mean_seconds"
            ),
        )
    )


def open_order_backlog(
    spark: SparkSession,
    source: Source,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Return daily counts of opened, closed and still-open orders per marketplace.

    Each order contributes +1 on its open date and -1 on its close date. The backlog is the running
    sum of the daily totals, which avoids exploding each order into one row per open day.
    """
    orders = union_order_headers(open_tables(spark, source).read).where(
        "to_d IS NULL OR to_d >= from_d"
    )
    events = orders.selectExpr(
        "marketplace", "stack(2, from_d, true, to_d, false) AS (time, opens)"
    )
    marketplaces = inline_rows(
        spark,
        {"marketplace": "string"},
        [[marketplace.name] for marketplace in MARKETPLACES],
    )
    date_spine = marketplaces.withColumn(
        "backlog_day", F.explode(date_range(start, end))
    )
    daily_counts = (
        union_all(
            [
                events.where(F.col("time") < timestamp_ntz_lit(end)).withColumn(
                    "backlog_day", truncate_to_day("time")
                ),
                date_spine,
            ]
        )
        .groupBy("marketplace", "backlog_day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    cumulative_window = Window.partitionBy("marketplace").orderBy("backlog_day")
    backlog = daily_counts.withColumn(
        "still_open", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    )
    return backlog.where(
        F.col("backlog_day") >= truncate_to_day(timestamp_ntz_lit(start))
    )
