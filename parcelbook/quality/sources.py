"""Audits of raw landing zone records, before any load rule applies. Each audit takes a landing directory."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.catalog import (
    MARKETPLACE_BY_TABLE,
    MARKETPLACES,
    OZON,
    Marketplace,
    TableSpec,
)
from parcelbook.functions.time import truncate_to_month, calendar_months_between
from parcelbook.operators.combine import inline_rows, lookup, union_all
from parcelbook.operators.conform import null_column_names, row_to_json
from parcelbook.operators.latest import get_current_records
from parcelbook.operators.ordered import OrderedGroups
from parcelbook.plans.derived import union_order_headers
from parcelbook.plans.staging import get_current_states
from parcelbook.sources.feeds import (
    ARRIVAL_ORDER,
    FEEDS,
    get_accepted_elements,
    validate_responses,
)
from parcelbook.sources.landing import Landing, source_columns
from parcelbook.storage.scratch import scratch_path
from parcelbook.storage.table import Table

# Staging accepts lines and returns with nulls in these columns, but the fact load cannot use them.
_LINE_REQUIRED_COLUMNS = (
    "good_id",
    "total_price",
    "market_price",
    "order_id",
    "quantity",
)
_RETURN_REQUIRED_COLUMNS = ("good_id", "market_price", "order_id", "return_id")

_RECORD_KEY = ("table_name", "id")

VIOLATIONS = TableSpec(
    "required_column_violations",
    {
        "table_name": "string",
        "id": "bigint",
        "captured_at": "timestamp_ntz",
        "missing": "string",
        "record": "string",
    },
    key=("table_name", "id"),
    version="captured_at",
)


def _table_name_column(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")


def required_column_violations(
    spark: SparkSession, landing_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Find records whose current version has a null in a column required by staging or the fact table.

    Overwrites the table at ``quarantine`` with the full records, so they can be fixed at the source.
    """
    landing = Landing(spark, landing_dir)
    violations_df = union_all(
        get_current_records(landing.captures(spec))
        .withColumn("missing", null_column_names(required_columns))
        .where(F.col("missing").isNotNull())
        .select(
            _table_name_column(spec),
            "id",
            "captured_at",
            "missing",
            row_to_json(source_columns(spec)).alias("record"),
        )
        for marketplace in MARKETPLACES
        for spec, required_columns in zip(
            marketplace.tables,
            (
                marketplace.orders.required,
                _LINE_REQUIRED_COLUMNS,
                _RETURN_REQUIRED_COLUMNS,
            ),
        )
    )
    table = Table(spark, quarantine or scratch_path(spark, VIOLATIONS.name), VIOLATIONS)
    table.replace(violations_df)
    return table.read().drop("record")


def erp_feed_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report each feed response's validation outcome, element counts and first invalid element position."""
    landing = Landing(spark, landing_dir)
    invalid_flags = F.transform("elements", lambda element: element.isNull())
    return union_all(
        validate_responses(landing.responses(feed), feed).select(
            F.lit(feed.name).alias("feed"),
            "response_id",
            "outcome",
            F.array_size("elements").alias("element_count"),
            F.array_size(F.filter(invalid_flags, lambda is_invalid: is_invalid)).alias(
                "bad_count"
            ),
            F.nullifzero(F.array_position(invalid_flags, True))
            .cast("int")
            .alias("first_bad"),
        )
        for feed in FEEDS
    )


def stale_erp_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find positions and markings that are stale in staging because an older version was resent last."""
    landing = Landing(spark, landing_dir)
    elements_df = union_all(
        get_accepted_elements(landing.responses(feed), feed).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in FEEDS
    )
    return (
        elements_df.groupBy("feed", "id")
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, "last_date")).alias("staged"),
            F.max("last_date").alias("newest_date"),
        )
        .selectExpr(
            "feed",
            "id",
            "staged.response_id",
            "staged.last_date AS staged_date",
            "newest_date",
        )
        .where("staged_date < newest_date")
    )


def orphan_children(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find lines and returns that the load joins silently drop because their parent header or line is missing."""
    landing = Landing(spark, landing_dir)
    checked_dfs = []
    for marketplace in MARKETPLACES:
        current_states = get_current_states(landing, marketplace)
        header_keys_df = (
            landing.captures(marketplace.orders)
            .selectExpr("id AS order_id", "true AS has_header")
            .distinct()
        )
        for spec in marketplace.children:
            child_df = lookup(
                current_states[spec], header_keys_df, ["order_id"], "left"
            )
            orphan_reason = F.when(F.isnull("order_id"), "no_order_id").when(
                F.isnull("has_header"), "no_header"
            )
            if spec is OZON.returns:
                line_keys_df = (
                    current_states[OZON.lines]
                    .selectExpr("order_id", "good_id", "true AS has_line")
                    .distinct()
                )
                child_df = lookup(
                    child_df, line_keys_df, ["order_id", "good_id"], "left"
                )
                orphan_reason = orphan_reason.when(F.isnull("has_line"), "no_line")
            checked_dfs.append(
                child_df.select(
                    _table_name_column(spec),
                    "id",
                    "order_id",
                    "good_id",
                    orphan_reason.alias("problem"),
                )
            )
    return union_all(checked_dfs).where(F.col("problem").isNotNull())


def order_total_mismatches(
    spark: SparkSession, landing_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Find orders whose header amount differs from the sum of their lines by more than ``tolerance``."""

    def get_order_totals(marketplace: Marketplace) -> DataFrame:
        current_states = get_current_states(Landing(spark, landing_dir), marketplace)
        headers_df = current_states[marketplace.orders].selectExpr(
            "id AS order_id", "total_price AS header_total"
        )
        grouped_lines = current_states[marketplace.lines].groupBy("order_id")
        line_totals_df = grouped_lines.agg(
            F.count("*").alias("line_count"), F.sum("total_price").alias("line_total")
        )
        return headers_df.join(line_totals_df, "order_id", "left").select(
            F.lit(marketplace.name).alias("marketplace"), "*"
        )

    orders_df = union_all(map(get_order_totals, MARKETPLACES)).fillna(
        0, ["line_count", "line_total"]
    )
    return orders_df.where(
        F.abs(F.col("header_total") - F.col("line_total")) > tolerance
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts of rows, nulls, empty strings and distinct values for every column of the tables.

    Each column is read once, together with the other columns of its data type. Grouping by value
    aggregates duplicates before the shuffle and distributes even unique values across all tasks.
    """
    columns = [
        (table_name, name) for table_name, df in tables.items() for name in df.columns
    ]
    unpivoted_by_type = defaultdict(list)
    for table_name, df in tables.items():
        for sql_type in dict.fromkeys(dict(df.dtypes).values()):
            column_names = [name for name, dtype in df.dtypes if dtype == sql_type]
            indexed_columns = [
                df[name].alias(str(columns.index((table_name, name))))
                for name in column_names
            ]
            unpivoted_by_type[sql_type].append(
                df.unpivot([], indexed_columns, "column_no", "value")
            )

    def profile_columns_of_type(sql_type: str) -> DataFrame:
        is_empty = F.col("value") == "" if sql_type == "string" else F.lit(False)
        column_no = F.col("column_no").cast("int").alias("column_no")
        value_counts_df = (
            union_all(unpivoted_by_type[sql_type]).groupBy(column_no, "value").count()
        )
        return value_counts_df.groupBy("column_no").agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.sum(F.when(is_empty, F.col("count"))).alias("empty_count"),
            F.count("value").alias("distinct_count"),
        )

    counts_df = union_all(map(profile_columns_of_type, unpivoted_by_type))
    column_names = inline_rows(
        counts_df.sparkSession,
        {"column_no": "int", "table_name": "string", "column_name": "string"},
        [(index, *column) for index, column in enumerate(columns)],
    )
    return column_names.join(counts_df, "column_no", "left").drop("column_no").fillna(0)


def source_column_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile every column of the marketplace sources, including historical versions and duplicates."""
    landing = Landing(spark, landing_dir)
    return profile_columns(
        {spec.name: landing.captures(spec) for spec in MARKETPLACE_BY_TABLE}
    )


def late_change_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report how many months after an order its records still arrive or change, to size the load lookback window."""
    landing = Landing(spark, landing_dir)
    order_keys = ["marketplace", "order_id"]
    captures_df = union_all(
        landing.captures(spec).select(
            _table_name_column(spec),
            "id",
            "captured_at",
            F.lit(marketplace.name).alias("marketplace"),
            F.col("id" if spec is marketplace.orders else "order_id").alias("order_id"),
        )
        for spec, marketplace in MARKETPLACE_BY_TABLE.items()
    )
    capture_counts_df = (
        OrderedGroups.of(
            captures_df,
            _RECORD_KEY,
            ["captured_at"],
            merge_ties=lambda df: df.distinct(),
        )
        .with_previous("previous", F.col("captured_at"))
        .rows()
        .groupBy(
            "table_name", *order_keys, truncate_to_month("captured_at").alias("month")
        )
        .agg(
            F.count("*").alias("states"),
            F.count_if(F.isnull("previous")).alias("firsts"),
        )
    )
    headers_df = union_order_headers(
        lambda spec: get_current_records(landing.captures(spec))
    ).where("from_d IS NOT NULL")
    lags_df = (
        capture_counts_df.join(headers_df, order_keys)
        .groupBy(
            "table_name", calendar_months_between("from_d", "month").alias("lag_months")
        )
        .agg(F.sum("states").alias("state_count"), F.sum("firsts").alias("first_count"))
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("state_count").over(
        table_window.orderBy("lag_months")
    ) / F.sum("state_count").over(table_window)
    return lags_df.withColumn("covered_share", cumulative_share)


def load_change_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count inserts, updates, unchanged records and duplicates per source table and capture month."""
    landing = Landing(spark, landing_dir)
    captures_df = union_all(
        landing.captures(spec).select(_table_name_column(spec), "*")
        for spec in MARKETPLACE_BY_TABLE
    )
    state = F.struct(*captures_df.drop(*_RECORD_KEY, "captured_at").columns)
    states_df = captures_df.select(*_RECORD_KEY, "captured_at", state.alias("state"))

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    return (
        OrderedGroups.of(
            states_df, _RECORD_KEY, ["captured_at"], merge_ties=deduplicate_with_counts
        )
        .with_previous("previous", F.col("state"))
        .rows()
        .groupBy("table_name", truncate_to_month("captured_at").alias("capture_month"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_if(F.isnull("previous")).alias("inserts"),
            F.count_if(F.col("previous") != F.col("state")).alias("updates"),
            F.count_if(F.col("previous") == F.col("state")).alias("unchanged"),
            F.sum(F.col("copies") - 1).alias("repeats"),
        )
    )
