"""The status lookup table and the product and stock dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import ORDER_TYPE
from parcelbook.functions.time import timestamp_ntz_lit
from parcelbook.operators.combine import inline_rows, union_all
from parcelbook.operators.latest import get_latest_by_key
from parcelbook.periods import Load

# Seed statuses for every warehouse: id, seller status, customer status and source.
# The spellings match those used by the marketplaces and existing dashboards.
BUILT_IN_TYPES = (
    (-1, "Неопределено", "Неопределено", "DEFAULD"),
    (1, "complete", "delivered", "WB"),
    (2, "complete", "sold", "WB"),
    (3, "complete", "cancelled", "WB"),
    (4, "cancel", "canceled", "WB"),
    (5, "complete", "returning", "WB"),
    (6, "in_process", "cancelled", "WB"),
    (7, "complete", "canceled_by_client", "WB"),
    (8, "complete", "sorted", "WB"),
    (9, "new", "canceled_by_client", "WB"),
    (10, "complete", "canceled", "WB"),
    (11, "complete", "defect", "WB"),
    (12, "complete", "ready_for_pickup", "WB"),
    (13, "new", "declined_by_client", "WB"),
    (14, "complete", "waiting", "WB"),
    (15, "delivered", "delivered", "OZON"),
    (16, "cancelled", "cancelled", "OZON"),
    (17, "delivering", "delivering", "OZON"),
    (18, "awaiting_packaging", "awaiting_packaging", "OZON"),
)

WB_SOLD_TYPES = (1, 2)
OZON_SOLD_TYPE = 15
SOLD_TYPES = (*WB_SOLD_TYPES, OZON_SOLD_TYPE)
RETURN_TYPE = 16
UNLISTED_OZON_TYPE = 0


def built_in_types(spark: SparkSession) -> DataFrame:
    return inline_rows(spark, ORDER_TYPE.columns, BUILT_IN_TYPES)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per id by write order, since the lookup table has no version column."""
    return get_latest_by_key(edits, ["id"], ["write_seq"]).select(*ORDER_TYPE.columns)


def build_order_types(edits: DataFrame) -> DataFrame:
    """Build the full status lookup table. Built-in rows have no write sequence, so edits override them by id."""
    return get_latest_edits(union_all([edits, built_in_types(edits.sparkSession)]))


def build_dimension_batch(staged_df: DataFrame, load: Load) -> DataFrame:
    """Return the staged markings or positions changed at or after the cursor, with a new ``update_date``."""
    return staged_df.where(
        F.col("last_date") >= timestamp_ntz_lit(load.cursor)
    ).withColumn("update_date", timestamp_ntz_lit(load.load_time))
