"""Reports on known customers. A customer id identifies the same person on both marketplaces."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.catalog import UNKNOWN_ID
from parcelbook.functions.time import (
    truncate_to_day,
    timestamp_ntz_lit,
    truncate_to_month,
    calendar_months_between,
)
from parcelbook.operators.ordered import OrderedGroups
from parcelbook.periods import HISTORY_END
from parcelbook.plans.derived import Source, open_tables, get_completed_sales
from parcelbook.storage.scratch import materialize

MAX_SCORE = 5


def get_customer_sales(spark: SparkSession, source: Source) -> DataFrame:
    return get_completed_sales(open_tables(spark, source)).where(
        F.col("customer_id") != UNKNOWN_ID
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month.

    Sales are aggregated by customer and month first, so both windows have one row per month in each partition.
    """
    cohorts_df = (
        get_customer_sales(spark, source)
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("sale_price").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("customers"), F.sum("amount").alias("amount"))
    )
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts_df.withColumn("retention", F.col("customers") / cohort_size)


def compute_rfm_metrics(
    spark: SparkSession, source: Source, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute each customer's days since last purchase, order count, and spend in whole currency units."""
    return (
        get_customer_sales(spark, source)
        .groupBy("customer_id")
        .agg(
            F.datediff(
                truncate_to_day(timestamp_ntz_lit(as_of)),
                truncate_to_day(F.max("order_date")),
            ).alias("recency_days"),
            F.count_distinct("order_number").alias("order_count"),
            F.sum(F.floor("sale_price")).alias("spend"),
        )
    )


def customer_value_scores(
    spark: SparkSession, source: Source, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute exact quintile scores for recency, frequency and spend (RFM). Ties always get the same score.

    A cumulative count over each metric's distinct values finds the lower bound of each score.
    These thresholds, at most fifteen, are then used to score customers without a sort or a join.
    """
    rfm_df = materialize(compute_rfm_metrics(spark, source, as_of))
    metric_exprs = {
        "recency_score": -F.col("recency_days").cast("bigint"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    histogram_df = (
        rfm_df.withColumns(metric_exprs)
        .unpivot([], list(metric_exprs), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("customers"))
    )
    thresholds = (
        OrderedGroups.of(histogram_df, ["measure"], ["merit"])
        .with_sum_before("worse", F.col("customers"))
        .rows()
        .groupBy(
            "measure",
            F.expr(f"1 + {MAX_SCORE} * worse DIV {rfm_df.count() or 1}").alias("score"),
        )
        .agg(F.min("merit").alias("starts_at"))
        .collect()
    )
    score_exprs = dict.fromkeys(metric_exprs, F.lit(1))
    for metric, score, lower_bound in sorted(thresholds):
        score_exprs[metric] = F.when(
            metric_exprs[metric] >= lower_bound, score
        ).otherwise(score_exprs[metric])
    return rfm_df.withColumns(score_exprs)
