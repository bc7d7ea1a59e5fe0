"""Test how many rows jobs shuffle or hold in memory, using small synthetic datasets."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from parcelbook.catalog import FACT, OZON, WB, TableSpec
from parcelbook.jobs.loads import initialise, run_loads, stage_marketplace
from parcelbook.operators.combine import inline_rows
from parcelbook.operators.itemsets import frequent_sets
from parcelbook.operators.ordered import GROUP_LIMIT_SETTING, OrderedGroups
from parcelbook.periods import FULL_LOAD, HISTORY_START, Load
from parcelbook.plans.facts import build_return_candidates
from parcelbook.quality.drift import quarantine_summary, staging_gaps
from parcelbook.reports.sales import sales_cube
from parcelbook.sources.http import fetch_responses
from parcelbook.storage.table import Table
from parcelbook.streaming.fact import stream_fact
from parcelbook.streaming.run import StreamRun
from tests.records import (
    ts,
    claim,
    edit,
    compute_fact_id,
    header,
    line,
    marking,
    make_response,
    values,
)

NUM_ORDERS = 60
FACT_COLUMNS = ("id", "order_date", "price")
JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))


class ShuffleMetrics:
    """Collect the schema, row count and size in bytes of every shuffle in the recorded query plans."""

    def __init__(self):
        self.found, self.sizes = [], []

    def record(self, df) -> None:
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
        stack = [plan]
        while stack:
            node = stack.pop()
            name, children = node.nodeName(), node.children()
            stack += [children.apply(i) for i in range(children.size())]
            if name == "AdaptiveSparkPlan":
                stack.append(node.executedPlan())
            elif name.endswith("QueryStage"):
                stack.append(node.plan())
            elif name == "Exchange":
                schema = node.schema().catalogString().replace("<", ",")
                metrics = node.metrics()
                self.found.append(
                    (schema, metrics.apply("shuffleRecordsWritten").value())
                )
                self.sizes.append((schema, metrics.apply("dataSize").value()))

    def rows_with(self, *columns: str) -> int:
        return sum(
            row_count
            for schema, row_count in self.found
            if all(f",{name}:" in schema for name in columns)
        )

    def bytes_with(self, *columns: str) -> int:
        return sum(
            size
            for schema, size in self.sizes
            if all(f",{name}:" in schema for name in columns)
        )


@pytest.fixture
def shuffles(monkeypatch, settings):
    """Return a helper that runs a job and collects shuffle metrics for the DataFrames it writes or returns.

    Automatic broadcast joins are disabled by default to simulate large tables.
    """

    def measure_shuffles(job, *args, broadcast_threshold="-1") -> ShuffleMetrics:
        metrics = ShuffleMetrics()
        original_write = DataFrameWriter.parquet

        def record_and_write(writer, *write_args, **options):
            metrics.record(writer._df)
            original_write(writer, *write_args, **options)

        with monkeypatch.context() as patch, settings(
            {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            if hasattr(result := job(*args), "schema"):
                metrics.record(result)
        return metrics

    return measure_shuffles


@pytest.fixture
def orders(land):
    """Write WB orders to the landing zone, each with one line and a distinct product and customer."""
    ids = range(NUM_ORDERS)
    land(
        wb_order=[header(id, customer_id=id) for id in ids],
        wb_order_position=[line(id, id, id) for id in ids],
    )


def make_notes_table(spark, path, **spec_options) -> Table:
    columns = {"id": "bigint", "text": "string", "topic": "string", "day": "date"}
    return Table(
        spark,
        path,
        TableSpec(
            "notes",
            columns,
            version=None,
            month_folders=("month", "day"),
            **spec_options,
        ),
    )


def test_upsert_shuffles_rows_in_affected_partitions_once(spark, tmp_path, shuffles):
    table = make_notes_table(spark, tmp_path)
    existing_rows = [
        (id, "old", "a", JANUARY if id < 20 else FEBRUARY) for id in range(40)
    ]
    table.upsert(inline_rows(spark, table.spec.columns, existing_rows))
    batch_df = inline_rows(
        spark, table.spec.columns, [(id, "new", "a", FEBRUARY) for id in range(30, 60)]
    )
    assert shuffles(table.upsert, batch_df).rows_with("text") == 20 + 30
    assert values(table.read().groupBy("text").count()) == [("new", 30), ("old", 30)]


@pytest.mark.parametrize("outlined", [False, True])
def test_upsert_deduplicates_keys_across_partitions_and_groups(
    spark, tmp_path, outlined
):
    table = make_notes_table(spark, tmp_path, together=("topic",))
    superseded_rows = [
        (1, "a", "x", MARCH),
        (2, "a", "y", JANUARY),
        (3, "a", "u", None),
    ]
    retained_rows = [
        (1, "b", "x", JANUARY),
        (2, "b", "z", JANUARY),
        (3, "b", "v", MARCH),
        (4, "b", "w", None),
    ]
    batch_df = inline_rows(spark, table.spec.columns, superseded_rows + retained_rows)
    with table.change() as transaction:
        transaction.upsert(batch_df, outline=batch_df if outlined else None)
    assert values(table.read()) == retained_rows
    table.upsert(inline_rows(spark, table.spec.columns, superseded_rows))
    assert values(table.read()) == [*superseded_rows, retained_rows[-1]]


def test_fact_stream_shuffles_each_row_once(orders, landing, tmp_path, shuffles):
    assert (
        shuffles(stream_fact, StreamRun(landing, str(tmp_path / "job"))).rows_with(
            *FACT_COLUMNS
        )
        == NUM_ORDERS
    )


def test_ordered_groups_partition_size_is_bounded(spark):
    total_rows = 750_000 * spark.sparkContext.defaultParallelism
    states_df = spark.range(total_rows).selectExpr("id DIV 3 AS key", "id % 3 AS time")
    ordered_df = OrderedGroups.of(states_df, ["key"], ["time"]).rows()
    partition_sizes = [
        size
        for (size,) in values(
            ordered_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == total_rows and max(partition_sizes) < 600_000


def test_incremental_load_finds_null_dates_without_shuffling_old_headers(
    orders, land, landing, warehouse, shuffles
):
    stage_marketplace(landing, warehouse, WB, Load(HISTORY_START, ts("2021-07-01")))
    land(
        wb_order=[
            header(100, from_d=None),
            header(101, from_d="2021-08-02", captured_at="2021-08-03"),
        ]
    )
    incremental_load = Load(ts("2021-08-01"), ts("2021-09-01"))
    assert (
        shuffles(stage_marketplace, landing, warehouse, WB, incremental_load).rows_with(
            "order_number"
        )
        <= 3
    )
    assert (
        warehouse.read(WB.orders).count(),
        warehouse.table(WB.orders).quarantined().count(),
    ) == (NUM_ORDERS + 1, 1)


def test_staging_gaps_shuffles_landed_and_staged_lines_once(
    spark, orders, landing, warehouse, shuffles
):
    stage_marketplace(landing, warehouse, WB, FULL_LOAD)
    assert (
        shuffles(staging_gaps, spark, landing.location, warehouse).rows_with(
            "currency_code"
        )
        == 2 * NUM_ORDERS
    )


def test_fetch_responses_yields_large_bodies_incrementally(spark):
    live_body_ids = set()

    class TrackedBody(str):
        def __del__(self):
            live_body_ids.discard(id(self))

    def fake_download(url):
        live_body_ids.add(id(body := TrackedBody("x" * 400_000)))
        return body, str(len(live_body_ids))

    num_requests = 12 * spark.sparkContext.defaultParallelism
    columns = (
        "string(id) AS name",
        "'https://erp.invalid' AS base_url",
        "TIMESTAMP_NTZ '2021-01-01' AS requested_since",
    )
    responses_df = fetch_responses(
        spark.range(num_requests).selectExpr(*columns),
        "positions",
        ts("2021-02-01"),
        fake_download,
    )
    aggregations = (
        F.count_distinct("name"),
        F.min(F.length("body")),
        F.max(F.col("failure").cast("int")),
    )
    assert values(responses_df.agg(*aggregations)) == [(num_requests, 400_000, 3)]


def test_initial_load_shuffles_full_lines_and_fact_rows_once(
    orders, landing, warehouse, shuffles
):
    metrics = shuffles(
        lambda: run_loads(landing, warehouse, FULL_LOAD, marketplaces=[WB], feeds=())
    )
    assert (
        metrics.rows_with("currency_code")
        == metrics.rows_with(*FACT_COLUMNS)
        == warehouse.read(FACT).count()
        == NUM_ORDERS
    )


@pytest.mark.parametrize("limit", ["2", "100000"], ids=["crowded", "ordinary"])
def test_staging_filters_lines_by_parent_order_of_latest_version(
    land, landing, warehouse, settings, limit
):
    reassigned_lines = [
        line(id, order_id, captured_at="2021-04-01")
        for id, order_id in ((1, 2), (2, 1), (3, None), (4, 9))
    ]
    lines = [
        line(1, 1),
        line(2, 2),
        line(3, 1),
        line(4, 1),
        line(5, 1),
        *reassigned_lines,
        *reassigned_lines,
    ]
    land(wb_order=[header(1), header(2, from_d="2019-11-01")], wb_order_position=lines)
    with settings({GROUP_LIMIT_SETTING: limit}):
        stage_marketplace(landing, warehouse, WB, FULL_LOAD)
    assert values(warehouse.read(WB.lines), "id", "order_id") == [(2, 1), (5, 1)]


def test_valid_and_rejected_sales_share_one_shuffle(
    spark, orders, land, landing, warehouse, shuffles
):
    land(
        wb_order_position=[
            line(100, 1, None),
            line(101, 1, None),
            line(102, 2, 2, quantity=None),
        ]
    )
    metrics = shuffles(
        lambda: run_loads(landing, warehouse, FULL_LOAD, marketplaces=[WB], feeds=())
    )
    assert metrics.rows_with(*FACT_COLUMNS) == NUM_ORDERS + 3
    summary_df = quarantine_summary(spark, land.location, warehouse)
    assert values(summary_df) == [
        ("order", "null: id", 2),
        ("order", "null: quantity", 1),
    ]


def test_initial_load_computes_sale_ids_after_shuffle(
    orders, landing, warehouse, shuffles
):
    """A shuffled row has an 8-byte null bitmap, 15 8-byte fields and two short strings. An id would add 24 bytes."""
    metrics = shuffles(
        lambda: run_loads(landing, warehouse, FULL_LOAD, marketplaces=[WB], feeds=())
    )
    assert 0 < metrics.bytes_with(*FACT_COLUMNS) <= 144 * NUM_ORDERS
    assert values(warehouse.read(FACT), "id") == sorted(
        (compute_fact_id(f"N{id}", f"P{id}", id),) for id in range(NUM_ORDERS)
    )


@pytest.mark.parametrize("outlined", [False, True])
def test_upsert_derives_empty_key_from_key_parts(spark, tmp_path, outlined):
    columns = {"id": "string", "text": "string", "topic": "string", "day": "date"}
    spec = TableSpec(
        "notes",
        columns,
        version=None,
        required=("text",),
        month_folders=("month", "day"),
    )
    table = Table(
        spark, tmp_path, replace(spec, together=("topic",), key_parts=("topic",))
    )
    rows = [
        ("", "a", "x"),
        ("", "c", "x"),
        (compute_fact_id("x"), "b", "x"),
        ("7", "a", "x"),
        ("", None, "y"),
        ("", "a", None),
    ]
    batch_df = inline_rows(spark, columns, [(*row, JANUARY) for row in rows])
    with table.change() as transaction:
        transaction.upsert(batch_df, outline=batch_df if outlined else None)
    assert values(table.read(), "text", "id") == [
        ("a", "7"),
        ("c", compute_fact_id("x")),
    ]
    rejected = [
        (reason, json.loads(record)["id"])
        for reason, record in values(table.quarantined())
    ]
    assert rejected == [("null: id", None), ("null: text", compute_fact_id("y"))]


def test_return_claims_shuffle_without_posting_columns_and_join_prices_once(
    land, landing, warehouse, shuffles
):
    ids = range(NUM_ORDERS)
    land(
        ozon_order=[header(id) for id in ids],
        ozon_order_position=[line(id, id) for id in ids],
    )
    land(
        ozon_order_return=[
            claim(id, id, str(id), market_price=11.0 if id else None) for id in ids
        ]
    )
    stage_marketplace(landing, warehouse, OZON, FULL_LOAD)
    candidates_df = build_return_candidates(
        *map(warehouse.read, OZON.tables), FULL_LOAD
    )
    metrics = shuffles(lambda: candidates_df)
    assert metrics.rows_with("records", "order_number") == 0
    assert 0 < metrics.rows_with("sale_price", "lines") <= 2 * NUM_ORDERS
    assert values(candidates_df, "id") == sorted(
        (compute_fact_id(f"N{id}", f"P{id}", 100, id),) for id in ids
    )


def test_sales_cube_does_not_shuffle_customers_once_per_subtotal(
    spark, orders, land, shuffles
):
    land(
        erp_marking_feed=[
            make_response(
                1, [marking(id, season=str(id % 2)) for id in range(NUM_ORDERS)]
            )
        ]
    )
    assert (
        0
        < shuffles(sales_cube, spark, land.location).rows_with("customer")
        <= 2 * NUM_ORDERS
    )
    assert set(values(sales_cube(spark, land.location), "season", "customers")) == {
        (None, 60),
        ("0", 30),
        ("1", 30),
    }


def test_basket_items_are_shuffled_only_for_pair_generation(spark, tmp_path, shuffles):
    spark.range(6_000).selectExpr("id DIV 2 AS basket", "id % 6 AS item").write.parquet(
        f"{tmp_path}/contents"
    )
    basket_items_df = spark.read.parquet(f"{tmp_path}/contents")
    assert (
        shuffles(
            frequent_sets, basket_items_df, 3, 2, broadcast_threshold="4k"
        ).rows_with("basket", "item")
        == 2 * 6_000
    )
