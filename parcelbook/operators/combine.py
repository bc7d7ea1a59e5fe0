"""Helpers for joins, unions and literal DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import columns_to_ddl
from parcelbook.functions.time import timestamp_ntz_lit

_MAX_PARTITIONS = 2**31 - 1


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits the skewed
    partitions, but even when forced it cannot split a join that reuses the partitioning of an
    aggregate or window on the key. The ``coalesce`` only makes Spark discard that output partitioning;
    it neither merges partitions nor blocks predicate pushdown.
    """
    return rows.join(table.coalesce(_MAX_PARTITIONS), list(on), how)


def build_range_filter(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that checks each of ``columns`` is between its minimum and maximum in ``rows``.

    Unlike a join with ``rows``, the predicate is pushed down to the scan, where it skips out-of-range files.
    """
    ranges = rows.agg(*[F.struct(F.min(name), F.max(name)) for name in columns]).first()
    literals = [
        [
            timestamp_ntz_lit(bound) if isinstance(bound, datetime) else F.lit(bound)
            for bound in bounds
        ]
        for bounds in ranges
    ]
    return reduce(
        and_, [F.col(name).between(*bounds) for name, bounds in zip(columns, literals)]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def inline_rows(
    spark: SparkSession,
    columns: Mapping[str, str],
    rows: Sequence[Sequence[object]] = (),
) -> DataFrame:
    """Create a small, possibly empty DataFrame of literal rows whose size is known to the optimizer."""
    if not rows:
        nulls = [
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        ]
        return spark.range(0).selectExpr(*nulls).limit(0)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=list(columns)), columns_to_ddl(columns)
    )
