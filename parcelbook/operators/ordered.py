"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sends a whole group to one task. Here, group sizes are estimated first. Non-skewed
groups use a standard window. Skewed groups are range-partitioned by their sort order and windowed
per range, with one summary row per range carrying the result across boundaries. Results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelbook.operators.combine import lookup, union_all
from parcelbook.storage.scratch import materialize

# Session config key and default for the maximum group size processed by a single task.
GROUP_LIMIT_SETTING = "spark.parcelbook.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 100_000

# Expected number of rows sampled from a group at the size limit. The size estimate only
# selects the execution strategy for a group and never affects the result.
_SAMPLE_SIZE_AT_LIMIT = 200

# Spark sizes tasks by compressed bytes, which can put many millions of narrow rows in one task.
ROWS_PER_TASK = 500_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class GroupSizes:
    """The estimated row count (``rows``) and the ``_group`` keys of skewed groups (``crowded``), if any."""

    rows: float
    crowded: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizes:
        limit = int(
            df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
        )
        fraction = min(1.0, _SAMPLE_SIZE_AT_LIMIT / limit)

        # Wrap the keys in a struct to make joins on them null-safe.
        sizes = (
            df.select(F.struct(*keys).alias("_group"))
            .sample(fraction, seed=0)
            .groupBy("_group")
            .count()
        )
        is_skewed = F.col("count") > limit * fraction
        sample_count, skewed_count = sizes.agg(
            F.sum("count"), F.count_if(is_skewed)
        ).first()
        return cls(
            (sample_count or 0) / fraction,
            sizes.where(is_skewed).drop("count") if skewed_count else None,
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order`` within each group."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    crowded: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        merge_ties: Transform = lambda df: df,
    ) -> OrderedGroups:
        """Estimate group sizes and range-partition the skewed groups. ``df`` is read more than once.

        ``order`` must be unique within a group, or be made unique by ``merge_ties``. For non-skewed
        groups that step reuses the window's shuffle. Without keys, all rows form one skewed group.
        """

        def partition_by_range(skewed_df: DataFrame) -> DataFrame:
            partitioned = merge_ties(skewed_df).repartitionByRange(*keys, *order)
            return materialize(partitioned.withColumn("_range", F.spark_partition_id()))

        if not keys:
            return cls(
                keys, order, None, partition_by_range(df.withColumn("_group", F.lit(0)))
            )

        sizes = GroupSizes.of(df, keys)
        num_partitions = math.ceil(sizes.rows / ROWS_PER_TASK)

        def partition_by_key(regular_df: DataFrame) -> DataFrame:
            is_large = num_partitions > df.sparkSession.sparkContext.defaultParallelism
            return merge_ties(
                regular_df.repartition(num_partitions, *keys)
                if is_large
                else regular_df.repartition(*keys)
            )

        if sizes.crowded is None:
            return cls(keys, order, partition_by_key(df), None)
        keyed_df = df.withColumn("_group", F.struct(*keys))
        skewed_keys = materialize(sizes.crowded)
        regular_df, skewed_df = (
            lookup(keyed_df, skewed_keys, ["_group"], how)
            for how in ("left_anti", "left_semi")
        )
        return cls(
            keys,
            order,
            partition_by_key(regular_df.drop("_group")),
            partition_by_range(skewed_df),
        )

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` among the preceding rows of the group."""
        return self._with(
            name,
            value,
            scan=lambda column, window: F.last(column, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            summary=F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))),
            combine=F.coalesce,
        )

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the ``value`` of the group's next row. ``value`` must not be null."""
        return self._with(
            name,
            value,
            scan=lambda column, window: F.lead(column).over(window),
            summary=F.min_by(value, F.struct(*self.order)),
            combine=F.coalesce,
        )

    def with_sum_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the preceding rows of the group, or 0 for the first row."""
        return self._with(
            name,
            value,
            scan=lambda column, window: F.zeroifnull(
                F.sum(column).over(_preceding_rows_frame(window))
            ),
            summary=F.sum(value),
            combine=lambda local_sum, offset: local_sum + F.zeroifnull(offset),
        )

    def with_row_number(self, name: str) -> OrderedGroups:
        return self.with_sum_before(name, F.lit(1))._map(
            lambda df: df.withColumn(name, F.col(name) + 1)
        )

    def where(self, condition: Column) -> OrderedGroups:
        return self._map(lambda df: df.where(condition))

    def drop(self, name: str) -> OrderedGroups:
        return self._map(lambda df: df.drop(name))

    def rows(self) -> DataFrame:
        return union_all(
            df.drop("_group", "_range")
            for df in (self.ordinary, self.crowded)
            if df is not None
        )

    def _map(
        self, transform: Transform, skewed_transform: Transform | None = None
    ) -> OrderedGroups:
        regular_df = None if self.ordinary is None else transform(self.ordinary)
        skewed_df = (
            None
            if self.crowded is None
            else (skewed_transform or transform)(self.crowded)
        )
        return replace(self, ordinary=regular_df, crowded=skewed_df)

    def _with(
        self,
        name: str,
        value: Column,
        scan: Callable[[Column, WindowSpec], Column],
        summary: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply ``scan`` within each range and across the per-range summaries, then combine the results."""

        def scan_by_group(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name, scan(value, Window.partitionBy(*self.keys).orderBy(*self.order))
            )

        def scan_by_range(df: DataFrame) -> DataFrame:
            range_keys = ["_group", "_range"]
            within_range = scan(
                value, Window.partitionBy(*range_keys).orderBy(*self.order)
            )
            across_ranges = scan(
                F.col("_summary"), Window.partitionBy("_group").orderBy("_range")
            )
            summaries = df.groupBy(*range_keys).agg(summary.alias("_summary"))
            joined = df.join(
                materialize(
                    summaries.select(*range_keys, across_ranges.alias("_carried"))
                ),
                range_keys,
                "left",
            )
            return joined.withColumn(
                name, combine(within_range, F.col("_carried"))
            ).drop("_carried")

        return self._map(scan_by_group, scan_by_range)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def build_validity_periods(
    states: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
) -> OrderedGroups:
    """Collapse consecutive states with equal ``value_columns`` into one row with ``valid_from`` and ``valid_to``.

    States with the same key and time must be identical. Comparison is null-safe; the last period is open-ended.
    """
    state = F.struct(*value_columns)
    timeline = states.select(
        *keys, *value_columns, F.col(time_column).alias("valid_from")
    )
    return (
        OrderedGroups.of(
            timeline, keys, ["valid_from"], merge_ties=lambda df: df.distinct()
        )
        .with_previous("_before", state)
        .where(~state.eqNullSafe(F.col("_before")))
        .drop("_before")
        .with_next("valid_to", F.col("valid_from"))
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    with_mean: str | None = None,
) -> DataFrame:
    """Return each group's row count (``rows``) and a nearest-rank percentile column per entry in ``percentiles``.

    Uses a cumulative count over the distinct values, so no task has to hold all of a group's values.
    ``with_mean`` names an optional column for the mean. Keys and values must not be null.
    """
    histogram = materialize(
        df.groupBy(*keys, value_column).agg(F.count("*").alias("_equal"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("_equal").alias("rows"))
    cumulative = (
        OrderedGroups.of(histogram, keys, [value_column])
        .with_sum_before("_smaller", F.col("_equal"))
        .rows()
    )
    aggregates = [
        F.min(
            F.when(
                F.expr(f"(_smaller + _equal) * 100 >= rows * {percent}"),
                F.col(value_column),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    if with_mean:
        aggregates.insert(
            0,
            (
                F.sum(F.col(value_column).cast("double") * F.col("_equal"))
                / F.sum("_equal")
            ).alias(with_mean),
        )
    return lookup(cumulative, totals, keys).groupBy(*keys, "rows").agg(*aggregates)


def as_of_join(
    df: DataFrame,
    records: DataFrame,
    on: Sequence[str],
    row_order: Sequence[Column | str],
    record_order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Join each row to the latest record with the same key at or before its time, as the struct ``name``.

    Each ordering is a time column followed by tie-breakers; the record that sorts last is used. Both
    sides are unioned into one timeline, so no row is ever paired with more than one record.
    Null join keys never match.
    """

    def to_timeline(
        side: DataFrame,
        order: Sequence[Column | str],
        tie_alias: str,
        payload_alias: str,
    ) -> DataFrame:
        time, *tie_breakers = [
            F.col(column) if isinstance(column, str) else column for column in order
        ]
        return side.select(
            *on,
            time.alias("_time"),
            F.struct(*tie_breakers).alias(tie_alias),
            F.struct("*").alias(payload_alias),
        )

    # Records have a null ``_row_tie``, so they sort before rows with the same timestamp.
    keyed_records = records.dropna(subset=list(on))
    timelines = [
        to_timeline(df, row_order, "_row_tie", "_row"),
        to_timeline(keyed_records, record_order, "_tie", "_record"),
    ]
    ordered = OrderedGroups.of(
        materialize(union_all(timelines)), on, ["_time", "_row_tie", "_tie"]
    )
    return (
        ordered.with_previous(name, F.col("_record"))
        .rows()
        .where("_row IS NOT NULL")
        .select("_row.*", name)
    )
