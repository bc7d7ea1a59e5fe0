"""Deduplication and upsert logic that keeps one row per key in every keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import TableSpec

INCOMING_COLUMN = "_incoming"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the top row per key, ordered by ``order_cols`` descending. Nulls rank lowest and NaN highest.

    Spark also applies the rank filter before the shuffle (a partial ``WindowGroupLimit``), so even a
    heavily skewed key shuffles only one row per input partition.
    """
    partition_by = ", ".join(f"`{name}`" for name in keys)
    order_by = ", ".join(f"`{name}` DESC" for name in order_cols)
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, such as a load time or a write log sequence number.

    Ties go to the row with the highest values in the remaining columns, compared left to right, so the
    result does not depend on input order or partitioning.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *version_cols)]
    return deduplicate_by_key(df, keys, [*version_cols, *tiebreakers] or keys)


def get_current_records(captures: DataFrame) -> DataFrame:
    """Return the latest captured state of each source record. Rows with the same id and time are duplicates."""
    return deduplicate_by_key(captures, ["id"], ["captured_at"])


def build_merge_candidates(
    existing: DataFrame, incoming: DataFrame, deletes: DataFrame | None = None
) -> DataFrame:
    """Union existing and incoming rows, flagged by ``INCOMING_COLUMN``, dropping existing rows matching ``deletes``."""
    if deletes is not None:
        existing = existing.join(deletes, deletes.columns, "left_anti")
    existing = existing.withColumn(INCOMING_COLUMN, F.lit(False))
    return incoming.withColumn(INCOMING_COLUMN, F.lit(True)).unionByName(
        existing, allowMissingColumns=True
    )


def merge_latest(
    existing: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, keeping the latest version per key. Incoming rows win ties.

    Existing rows that match a row of ``deletes`` on its columns are dropped. The only shuffle is a range
    partitioning by key, so the result is already sorted for writing.
    """
    candidates = build_merge_candidates(existing, incoming, deletes).repartitionByRange(
        *spec.key
    )
    return get_latest_by_key(
        candidates, spec.key, [*spec.precedence, INCOMING_COLUMN]
    ).drop(INCOMING_COLUMN)
