"""Approximate aggregations using mergeable, bounded-size sketches, and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.catalog import (
    FACT,
    MARKETPLACE_BY_TABLE,
    MARKING,
    UNKNOWN_ID,
    TableSpec,
)
from parcelbook.functions.time import truncate_to_month
from parcelbook.operators.combine import union_all
from parcelbook.plans.derived import Source, open_tables, get_completed_sales
from parcelbook.reports.star import with_labels
from parcelbook.sources.landing import Landing
from parcelbook.storage.scratch import scratch_path
from parcelbook.storage.table import Table

# 2^16 HyperLogLog registers: at most 64 KiB per month, for a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16

CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches",
    {"order_month": "date", "fact_rows": "bigint", "customers": "binary"},
    key=("order_month",),
    version=None,
)


def build_monthly_customer_sketches(fact_df: DataFrame) -> DataFrame:
    """Build one HLL sketch of known customers per month. Pass only changed months for an incremental refresh."""
    return (
        fact_df.where(F.col("customer_id") != UNKNOWN_ID)
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_customers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, quarter, year and overall by merging the monthly sketches."""
    year = F.year("order_month")
    period_labels = F.array(
        F.format_string("%04d-%02d", year, F.month("order_month")),
        F.format_string("%04d-Q%d", year, F.quarter("order_month")),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        sketches_df.withColumn("period_label", F.explode(period_labels))
        .groupBy("period_label")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
    )


def approx_distinct_customers(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write the monthly sketches to ``location``, then read them back to estimate distinct customers per period."""
    table = Table(
        spark,
        location or scratch_path(spark, CUSTOMER_SKETCHES.name),
        CUSTOMER_SKETCHES,
    )
    table.replace(
        build_monthly_customer_sketches(open_tables(spark, source).read(FACT))
    )
    return estimate_customers_per_period(table.read())


def approx_price_quantiles(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate line amount quantiles per product type, with a rank error of at most 0.01%."""
    tables = open_tables(spark, source)
    quantiles = F.percentile_approx(
        F.col("sale_price").cast("double"), [percent / 100 for percent in percents]
    )
    return (
        with_labels(get_completed_sales(tables), tables.read(MARKING), "type_code")
        .groupBy("type_code")
        .agg(
            F.count("*").alias("sold_rows"),
            quantiles.alias("sale_price"),
            F.lit(list(percents)).alias("pct"),
        )
        .select("type_code", "sold_rows", F.inline(F.arrays_zip("pct", "sale_price")))
        .select("type_code", "pct", "sold_rows", "sale_price")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return every value, including null, found in at least ``min_share`` of the rows, and none below half that share.

    A single pass builds a frequent-items sketch whose error is less than 5% of ``min_share``,
    so a threshold of 75% of ``min_share`` satisfies both bounds.
    """
    sketch = F.expr(
        f"approx_top_k(`{column}`, {round(2 / min_share)}, {round(100 / min_share)})"
    )
    return (
        df.agg(F.count("*").alias("table_rows"), sketch.alias("frequent"))
        .select("table_rows", F.inline("frequent"))
        .where(F.col("count") >= 0.75 * min_share * F.col("table_rows"))
        .selectExpr("item AS key_value", "table_rows", "count AS estimated_rows")
    )


def approx_hot_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find hot keys in each source table: customer ids in headers, and product ids in lines and returns."""
    landing = Landing(spark, landing_dir)

    def find_hot_keys(spec: TableSpec) -> DataFrame:
        key_column = "customer_id" if "customer_id" in spec.columns else "good_id"
        labels = [
            F.lit(spec.name).alias("table_name"),
            F.lit(key_column).alias("column_name"),
        ]
        return find_heavy_hitters(landing.captures(spec), key_column).select(
            *labels, "*"
        )

    return union_all(map(find_hot_keys, MARKETPLACE_BY_TABLE))


def audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 20
) -> DataFrame:
    """Return a weighted sample of fact rows, stratified by month and type, to check against marketplace statements.

    Ids are hashes, so taking the smallest ids in each stratum gives an unbiased, deterministic sample.
    """
    strata_columns = ["order_month", "type_id"]
    fact_df = (
        open_tables(spark, source)
        .read(FACT)
        .withColumn("order_month", truncate_to_month("order_date"))
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(*strata_columns).orderBy(F.length("id"), "id")
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(per_stratum))
    return (
        fact_df.withColumn("draw", sample_rank)
        .where(F.col("draw") <= per_stratum)
        .join(
            fact_df.groupBy(*strata_columns).agg(weight.alias("sample_weight")),
            strata_columns,
        )
        .select(
            "id",
            *strata_columns,
            "order_number",
            "posting_number",
            "position_id",
            "sale_price",
            "sample_weight",
        )
    )
