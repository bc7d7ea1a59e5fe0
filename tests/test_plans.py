"""Test the physical plan properties that the jobs rely on to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from parcelbook.catalog import FACT, MARKING, ORDER_TYPE, OZON, WB
from parcelbook.jobs.loads import run_loads
from parcelbook.operators.combine import lookup
from parcelbook.operators.latest import get_current_records
from parcelbook.periods import FULL_LOAD
from parcelbook.plans.derived import DerivedWarehouse
from parcelbook.plans.facts import build_fact_candidates, build_return_candidates
from parcelbook.sources.landing import Landing
from parcelbook.storage.warehouse import Warehouse
from tests.records import header, values

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def plan(df) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def loaded(spark, awkward):
    warehouse = Warehouse.temporary(spark)
    run_loads(Landing(spark, awkward), warehouse, FULL_LOAD, feeds=())
    return warehouse


def test_scans_use_predicate_pushdown_and_column_pruning(loaded, settings):
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        plan_text = plan(build_fact_candidates(loaded.read, FULL_LOAD, [WB]))
    assert (
        "GreaterThanOrEqual(from_d,2020-01-01" in plan_text
        and "GreaterThan(total_price,0.0)" in plan_text
    )
    assert "currency_code" not in plan_text


def test_month_filter_prunes_partitions(loaded):
    march_df = (
        loaded.table(FACT)
        .read(with_month=True)
        .where("order_month = DATE '2021-03-01'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*order_month", plan(march_df))


@pytest.mark.parametrize(
    "spec", [FACT, MARKING, ORDER_TYPE], ids=lambda spec: spec.name
)
def test_load_plans_avoid_python_udfs_and_forced_broadcasts(
    spark, awkward, settings, spec
):
    with settings(NO_BROADCAST_SETTINGS):
        plan_text = plan(DerivedWarehouse(Landing(spark, awkward)).read(spec))
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan_text)


def test_valid_response_body_is_parsed_once(spark, awkward, settings):
    with settings({"spark.sql.debug.maxToStringFields": "1000"}):
        plan_text = plan(DerivedWarehouse(Landing(spark, awkward)).read(MARKING))
    assert plan_text.count('[{"_seal"') == 1


def test_superseded_records_are_dropped_before_shuffle(landing):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan(get_current_records(landing.captures(WB.lines))),
    )


def test_join_key_filter_is_pushed_down_to_both_sides_of_lookup(loaded, settings):
    headers_df = loaded.read(WB.orders).selectExpr("id AS order_id", "order_number")
    with settings(
        NO_BROADCAST_SETTINGS | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan_text = plan(
            lookup(loaded.read(WB.lines), headers_df, ["order_id"]).where(
                "order_id = 5"
            )
        )
    assert (
        "EqualTo(order_id,5)" in plan_text
        and "EqualTo(id,5)" in plan_text
        and plan_text.count("Exchange") == 2
    )


@pytest.mark.parametrize(
    "join, is_split", [(lookup, True), (lambda df, *args: df.join(*args), False)]
)
def test_only_lookup_splits_skewed_partition_between_aggregations_on_join_key(
    spark, settings, join, is_split
):
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    lines_df = spark.range(300_000, numPartitions=8)
    lines_df = lines_df.selectExpr(
        "if(id % 3 = 0, 0, id % 9973) AS key", "xxhash64(id) AS noise"
    )
    orders_df = spark.range(20_000).groupBy((F.col("id") % 9973).alias("key")).count()
    with settings(NO_BROADCAST_SETTINGS | skew_join_settings):
        totals_df = (
            join(lines_df, orders_df, ["key"])
            .groupBy("key")
            .agg(F.max("noise"), F.sum("count"))
        )
        assert len(totals_df.collect()) == 9973
    assert ("skew=true" in plan(totals_df)) == is_split


def test_return_candidates_scan_order_lines_once(loaded, settings):
    with settings(NO_BROADCAST_SETTINGS):
        candidates_df = build_fact_candidates(
            loaded.read, FULL_LOAD, [OZON], sales=False
        )
        candidates_df.collect()
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*sale_price", plan(candidates_df)))
        == 1
    )


@pytest.mark.parametrize("headers", [1, 3, 10])
def test_posting_with_many_prices_and_claims_avoids_join_explosion(
    spark, land, landing, headers
):
    """A cross join of prices and claims would produce 400 million groups."""
    land(
        ozon_order=[
            header(id, order_number="N", posting_number="P") for id in range(headers)
        ]
    )
    lines_df = spark.range(20_000 * headers).selectExpr(
        "id",
        "id DIV 20000 AS order_id",
        "100L AS good_id",
        "1 AS quantity",
        "string(id) AS return_id",
        *[
            f"float(1 + id % 20000) AS {price_type}_price"
            for price_type in ("total", "sale", "market")
        ],
    )
    candidates_df = build_return_candidates(
        DerivedWarehouse(landing).read(OZON.orders), lines_df, lines_df, FULL_LOAD
    )
    assert values(candidates_df.groupBy("price", "quantity").count()) == [
        (20_000, headers, 20_000)
    ]
