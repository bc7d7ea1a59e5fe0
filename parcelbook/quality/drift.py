"""Audit a stored warehouse for rejected records and changes missed by incremental loads.

If no warehouse is given, each audit uses a temporary one populated by replaying the loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import (
    FACT,
    FACT_VALUE_COLUMNS,
    MARKETPLACE_BY_TABLE,
    STAGING_TABLES,
    TableSpec,
)
from parcelbook.functions.time import truncate_to_month
from parcelbook.jobs.dry_runs import (
    build_warehouse_single_run,
    build_warehouse_two_runs,
    build_staging_two_runs,
)
from parcelbook.operators.combine import union_all
from parcelbook.operators.conform import filter_valid_rows, matching_condition_names
from parcelbook.plans.derived import DerivedWarehouse
from parcelbook.plans.staging import placed_since
from parcelbook.sources.landing import Landing, source_columns
from parcelbook.storage.warehouse import Warehouse


def quarantine_summary(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count rejected records by table and reason."""
    warehouse = warehouse or build_warehouse_single_run(spark, landing_dir)
    rejected_df = union_all(
        warehouse.table(spec).quarantined().withColumn("table_name", F.lit(spec.name))
        for spec in (*STAGING_TABLES, FACT)
    )
    return rejected_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("records")
    )


def staging_gaps(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find months that need a backfill by counting expected, missing and outdated records against a full reload."""
    warehouse = warehouse or build_staging_two_runs(spark, landing_dir)
    reloaded = DerivedWarehouse(Landing(spark, landing_dir))
    is_match = F.col("agrees")
    counts = {
        "records": F.count("*"),
        "missing": F.count_if(is_match.isNull()),
        "outdated": F.count_if(~is_match),
    }
    order_month = truncate_to_month("from_d").alias("order_month")

    def count_gaps(
        spec: TableSpec, expected_df: DataFrame, group_key: Column
    ) -> DataFrame:
        state = F.struct(*source_columns(spec))
        joined = expected_df.join(
            warehouse.read(spec).select("id", state.alias("stored")), "id", "left"
        )
        grouped = joined.withColumn("agrees", state == F.col("stored")).groupBy(
            group_key
        )
        return grouped.agg(*[count.alias(name) for name, count in counts.items()])

    def count_gaps_with_month(spec: TableSpec) -> DataFrame:
        """Compare child rows while they are partitioned by id, then join only per-order counts to the headers."""
        orders_spec = MARKETPLACE_BY_TABLE[spec].orders
        if spec is orders_spec:
            return count_gaps(spec, reloaded.read(spec), order_month)
        counts_by_order = count_gaps(
            spec, filter_valid_rows(reloaded.fact_input(spec), spec), F.col("order_id")
        )
        headers_in_window = reloaded.current(orders_spec).where(
            placed_since(reloaded.load.cursor)
        )
        return counts_by_order.join(
            headers_in_window.select(F.col("id").alias("order_id"), order_month),
            "order_id",
        )

    return (
        union_all(
            count_gaps_with_month(spec).withColumn("table_name", F.lit(spec.name))
            for spec in MARKETPLACE_BY_TABLE
        )
        .groupBy("table_name", "order_month")
        .agg(*[F.sum(name).alias(name) for name in counts])
    )


def compare_facts(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the ids that are ``missing``, ``stale`` or ``changed`` in the stored fact table, with any changed columns."""
    old, new = F.col("stored"), F.col("rebuilt")
    joined = stored_df.select("id", F.struct(*FACT_VALUE_COLUMNS).alias("stored")).join(
        rebuilt_df.select("id", F.struct(*FACT_VALUE_COLUMNS).alias("rebuilt")),
        "id",
        "full",
    )
    changed_columns = matching_condition_names(
        {
            name: f"stored.{name} IS DISTINCT FROM rebuilt.{name}"
            for name in FACT_VALUE_COLUMNS
        }
    )
    return joined.where(~old.eqNullSafe(new)).select(
        "id",
        F.when(old.isNull(), "missing")
        .when(new.isNull(), "stale")
        .otherwise("changed")
        .alias("difference"),
        F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old["type_id"].alias("stored_type_id"),
        new["type_id"].alias("rebuilt_type_id"),
    )


def fact_rebuild_diff(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the incrementally loaded fact table with a full rebuild to detect drift."""
    warehouse = warehouse or build_warehouse_two_runs(spark, landing_dir)
    return compare_facts(
        warehouse.read(FACT), DerivedWarehouse(Landing(spark, landing_dir)).read(FACT)
    )
