"""Audits of the records that the fact load rules drop, deduplicate or miscount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import (
    FACT,
    FACT_VALUE_COLUMNS,
    MARKETPLACES,
    MARKING,
    ORDER_TYPE,
    OZON,
    POSITION,
    Marketplace,
)
from parcelbook.functions.keys import return_key, sale_key
from parcelbook.functions.time import timestamp_ntz_lit
from parcelbook.operators.combine import lookup, union_all
from parcelbook.operators.conform import null_column_names
from parcelbook.operators.ordered import exact_percentiles
from parcelbook.periods import FULL_LOAD, Load
from parcelbook.plans.derived import (
    DerivedWarehouse,
    Source,
    get_fact_input_reader,
    open_tables,
)
from parcelbook.plans.facts import build_sale_candidates, sale_type, with_listed_type
from parcelbook.sources.landing import Landing
from parcelbook.storage.scratch import materialize


def line_fate_reconciliation(
    spark: SparkSession, landing_dir: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Reconcile order line counts and amounts by load outcome. Each line counts once, under the first matching rule."""
    tables = DerivedWarehouse(Landing(spark, landing_dir), load)
    order_types_df = tables.read(ORDER_TYPE)

    def classify_lines(marketplace: Marketplace) -> DataFrame:
        headers_df = with_listed_type(
            tables.current(marketplace.orders), order_types_df, marketplace
        ).select(
            F.col("id").alias("order_id"),
            (F.col("from_d") < timestamp_ntz_lit(load.cursor)).alias("is_early"),
            null_column_names(marketplace.orders.required)
            .isNotNull()
            .alias("is_rejected"),
            sale_type(marketplace).alias("type_id"),
        )
        outcome = (
            F.when(F.isnull("is_rejected"), "orphan")
            .when(F.col("is_early"), "before_cursor")
            .when(F.col("is_rejected"), "bad_header")
            .when(F.zeroifnull("total_price").cast("float") <= 0, "no_price")
            .when(F.isnull("type_id"), "status")
            .when(
                null_column_names(["good_id", "market_price", "quantity"]).isNotNull(),
                "bad_line",
            )
            .otherwise("accepted")
        )
        lines_df = lookup(
            tables.current(marketplace.lines), headers_df, ["order_id"], "left"
        )
        return lines_df.select(
            F.lit(marketplace.name).alias("marketplace"),
            outcome.alias("fate"),
            "total_price",
        )

    return (
        union_all(map(classify_lines, MARKETPLACES))
        .groupBy("marketplace", "fate")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.zeroifnull("total_price")).alias("amount"),
        )
    )


def unknown_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Find statuses missing from the order type table. The fact load drops such WB orders and gives Ozon orders type 0."""
    tables = open_tables(spark, source)
    order_types_df = tables.read(ORDER_TYPE)
    unmatched_df = union_all(
        with_listed_type(tables.read(marketplace.orders), order_types_df, marketplace)
        .where(F.isnull("listed_type"))
        .withColumnsRenamed(
            {
                order_col: lookup_col
                for lookup_col, order_col in marketplace.statuses.items()
            }
        )
        .withColumn("marketplace", F.lit(marketplace.name))
        for marketplace in MARKETPLACES
    )
    return unmatched_df.groupBy("marketplace", "status_name", "customer_status").agg(
        F.count("*").alias("order_count"),
        F.sum("total_price").alias("amount"),
        F.min("from_d").alias("first_order"),
        F.max("from_d").alias("last_order"),
    )


def sale_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Map each source order number, posting number and product to its fact key, for tracing an id."""
    tables = DerivedWarehouse(Landing(spark, landing_dir))
    key_columns = ["order_number", "posting_number", "good_id"]
    lines_df = union_all(
        lookup(
            tables.current(marketplace.lines),
            _get_order_numbers(tables, marketplace),
            ["order_id"],
        ).select(*key_columns)
        for marketplace in MARKETPLACES
    )
    return lines_df.distinct().withColumn("id", sale_key(*key_columns))


def return_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the fact key each return would have if its ``return_id`` were the highest in its group.

    A later, higher ``return_id`` changes the key and leaves a stale fact row. Use this to trace such rows.
    """
    tables = DerivedWarehouse(Landing(spark, landing_dir))
    key_columns = ["order_number", "posting_number", "good_id", "return_id"]
    returns_df = lookup(
        tables.current(OZON.returns), _get_order_numbers(tables, OZON), ["order_id"]
    )
    return (
        returns_df.select(*key_columns)
        .distinct()
        .withColumn("id", return_key(*key_columns))
    )


def _get_order_numbers(tables: DerivedWarehouse, marketplace: Marketplace) -> DataFrame:
    return tables.current(marketplace.orders).selectExpr(
        "id AS order_id", "order_number", "posting_number"
    )


def fact_key_collisions(
    spark: SparkSession, source: Source, load: Load = FULL_LOAD
) -> DataFrame:
    """Find fact keys shared by multiple order lines, and count the units lost to deduplication."""
    read_table = get_fact_input_reader(spark, source)
    order_types_df = read_table(ORDER_TYPE)

    def get_accepted_lines(marketplace: Marketplace) -> DataFrame:
        headers_df = read_table(marketplace.orders)
        lines_df = read_table(marketplace.lines)
        candidates_df = build_sale_candidates(
            headers_df, lines_df, order_types_df, marketplace, load
        )
        return candidates_df.dropna(subset=FACT.never_null).select("*", "origin.*")

    header_totals_df = (
        union_all(map(get_accepted_lines, MARKETPLACES))
        .groupBy("id", "marketplace", "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.max(F.struct(*FACT_VALUE_COLUMNS)).alias("row"),
        )
    )
    return (
        header_totals_df.groupBy("id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("header_count"),
            F.when(F.min("marketplace") == F.max("marketplace"), 1)
            .otherwise(2)
            .alias("marketplace_count"),
            F.sum("units").alias("line_units"),
            F.max("row")["quantity"].cast("bigint").alias("kept_units"),
        )
        .where(F.col("line_count") > 1)
        .withColumn("lost_units", F.col("line_units") - F.col("kept_units"))
    )


def return_quantity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare returned units with ordered units, and with the joined row count that the fact table reports instead."""
    tables = open_tables(spark, source)
    join_keys = ["order_id", "good_id"]
    grouped_returns = (
        tables.read(OZON.returns)
        .where(F.col("good_id").isNotNull())
        .groupBy(*join_keys)
    )
    grouped_lines = (
        tables.read(OZON.lines).where(F.col("total_price") > 0).groupBy(*join_keys)
    )
    return (
        grouped_returns.agg(
            F.count("*").alias("return_records"),
            F.sum("quantity").alias("returned_units"),
        )
        .join(
            grouped_lines.agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("ordered_units"),
            ),
            join_keys,
            "left",
        )
        .fillna(0, ["returned_units", "line_count", "ordered_units"])
        .withColumn("joined_rows", F.col("return_records") * F.col("line_count"))
        .withColumn("miscounted", F.col("joined_rows") != F.col("returned_units"))
        .withColumn("over_returned", F.col("returned_units") > F.col("ordered_units"))
    )


def goods_missing_from_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Find products in the fact table that are missing from the product or stock dimension."""
    tables = open_tables(spark, source)
    grouped_facts = tables.read(FACT).groupBy("position_id")
    products_df = grouped_facts.agg(
        F.count("*").alias("fact_rows"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    marking_keys_df = tables.read(MARKING).selectExpr(
        "id AS position_id", "true AS has_marking"
    )
    position_keys_df = (
        tables.read(POSITION)
        .selectExpr("good_id AS position_id", "true AS has_position")
        .distinct()
    )
    return (
        products_df.join(marking_keys_df, "position_id", "left")
        .join(position_keys_df, "position_id", "left")
        .fillna(False)
        .where(~(F.col("has_marking") & F.col("has_position")))
        .select(
            "position_id",
            "has_marking",
            "has_position",
            "fact_rows",
            "first_order",
            "last_order",
        )
    )


def price_outliers(
    spark: SparkSession, source: Source, factor: float = 20.0, min_lines: int = 5
) -> DataFrame:
    """Find staged lines whose unit price is at least ``factor`` times the product's median.

    No load rule rejects an amount entered in kopecks, and one such line can distort a month's totals.
    """
    tables = open_tables(spark, source)
    lines_df = materialize(
        union_all(
            tables.read(marketplace.lines).withColumn(
                "marketplace", F.lit(marketplace.name)
            )
            for marketplace in MARKETPLACES
        )
        .where("good_id IS NOT NULL AND total_price > 0 AND quantity > 0")
        .selectExpr(
            "marketplace",
            "id AS line_id",
            "good_id",
            "total_price / quantity AS unit_price",
        )
    )
    medians_df = exact_percentiles(
        lines_df, ["good_id"], "unit_price", {"median_price": 50}
    )
    joined_df = lookup(
        lines_df, medians_df.where(F.col("rows") >= min_lines), ["good_id"]
    )
    return joined_df.where(
        F.col("unit_price") >= F.col("median_price") * factor
    ).select(*lines_df.columns, "median_price")
