"""Test approximate aggregations against exact counts."""

import numpy as np
import pytest

from parcelbook.catalog import MARKETPLACE_BY_TABLE
from parcelbook.reports import estimates
from parcelbook.storage.table import Table
from tests.compare import connect_duckdb
from tests.records import values


@pytest.fixture(params=["awkward", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sketches_stay_small_and_accurate_for_a_million_customers(spark):
    fact_df = spark.range(2_000_000).selectExpr(
        "id DIV 2 AS customer_id", "make_date(2021, 1 + id % 2, 1) AS order_date"
    )
    sketches_df = estimates.build_monthly_customer_sketches(fact_df)
    assert all(len(row.customers) < 70_000 for row in sketches_df.collect())
    assert (
        values(estimates.estimate_customers_per_period(sketches_df), "customers")
        == [(pytest.approx(1e6, rel=0.02),)] * 5
    )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, folder):
    result = estimates.approx_hot_keys(spark, folder).collect()
    connection = connect_duckdb(folder)
    for spec in MARKETPLACE_BY_TABLE:
        hot_keys = {row.key_value: row for row in result if row.table_name == spec.name}
        column = "customer_id" if spec.name.endswith("order") else "good_id"
        exact_counts = dict(
            connection.sql(
                f"SELECT {column}, count(*) FROM {spec.name} GROUP BY ALL"
            ).fetchall()
        )
        total_rows = sum(exact_counts.values())
        assert {
            key for key, count in exact_counts.items() if count >= total_rows / 100
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert (row.column_name, row.table_rows) == (column, total_rows)
            assert (
                exact_counts[key]
                >= total_rows / 200
                >= abs(row.estimated_rows - exact_counts[key])
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 THEN NULL WHEN id % 250 = 2 THEN -2 ELSE id END AS key"
    actual = values(
        estimates.find_heavy_hitters(spark.range(500_000).selectExpr(key_expr), "key"),
        "key_value",
        "estimated_rows",
    )
    assert actual == [
        (None, pytest.approx(5000, abs=250)),
        (-1, pytest.approx(5000, abs=250)),
    ]
