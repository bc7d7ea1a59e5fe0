"""Test that each model performs at least as well as a simple baseline on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from parcelbook.learning import demand, recommendations, seasons, segments
from parcelbook.operators.combine import inline_rows
from parcelbook.periods import first_of_month
from parcelbook.sql import load_sql
from tests.compare import connect_duckdb
from tests.records import ts, header, line, marking, make_response, values


def query_to_pandas(data_dir, query_name):
    return connect_duckdb(data_dir).sql(load_sql(query_name)).df()


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_forecast_captures_yearly_seasonality_and_is_flat_with_under_a_year_of_history(
    spark,
):
    months = [first_of_month(ts("2019-10-01"), offset).date() for offset in range(24)]
    rows = [(1, "winter", month, 500 if month.month == 11 else 100) for month in months]
    rows += [(2, "new", month, 100) for month in months[-3:]]
    schema = {
        "position_id": "bigint",
        "season": "string",
        "order_month": "date",
        "units": "bigint",
    }
    forecast_df = demand.forecast_units(
        inline_rows(spark, schema, rows), ts("2021-10-01"), 3
    )
    assert [row[2] for row in values(forecast_df)] == [100, 500, 100, 100, 100, 100]


def test_forecast_preserves_volume_of_product_always_sold_in_bulk(spark, land):
    orders = {
        month: header(month, from_d=f"2021-0{month}-05") for month in range(1, 10)
    }
    lines = [
        line(100 * id + good_id, id, good_id, quantity=100 if good_id == 0 else 1)
        for id in orders
        for good_id in range(40)
    ]
    land(wb_order=orders.values(), wb_order_position=lines)
    forecast_df = demand.demand_forecast(spark, land.location)
    assert values(forecast_df.groupBy("forecast_units").agg(F.min("position_id"))) == [
        (1, 1),
        (100, 0),
    ]


def test_season_imputation_outperforms_majority_class_baseline(spark, sample, tmp_path):
    markings_pdf = query_to_pandas(sample, "dim_marking").set_index("id")
    labels = markings_pdf.season.str.strip(" ").str.lower()
    train_labels = labels[~labels.isin(["", "-1"]) & (labels.index % 5 != 0)]

    result_pdf = seasons.season_imputation(
        spark, sample, location=f"{tmp_path}/model"
    ).toPandas()
    holdout_pdf = result_pdf.dropna(subset=["known_season"])
    assert sorted(result_pdf.id) == sorted(labels.index.difference(train_labels.index))
    assert (
        set(result_pdf.predicted_season) <= set(train_labels)
        and result_pdf.confidence.between(0, 1).all()
    )
    model_errors = (holdout_pdf.known_season != holdout_pdf.predicted_season).sum()
    baseline_errors = (holdout_pdf.known_season != train_labels.mode()[0]).sum()
    assert model_errors <= 0.6 * baseline_errors
    assert set(PipelineModel.load(f"{tmp_path}/model").stages[0].labels) == set(
        train_labels
    )


@pytest.mark.parametrize(
    "season, expected", [(None, (None, None)), (" Лето", ("лето", 1.0))]
)
def test_season_imputation_handles_zero_or_one_training_label(
    spark, land, season, expected
):
    markings = [
        marking(1, season=season),
        marking(5, season="зима", weight=None, typeCode="new"),
        marking(10, weight=-1),
    ]
    land(erp_marking_feed=[make_response(1, markings)])
    assert (5, "зима", *expected) in values(
        seasons.season_imputation(spark, land.location)
    )


def test_customers_with_identical_features_share_a_segment(spark, land):
    land(
        wb_order=[header(id, customer_id=id) for id in range(3)],
        wb_order_position=[line(id, id) for id in range(3)],
    )
    assert (
        values(segments.customer_segments(spark, land.location), "segment")
        == [(1,)] * 3
    )


def test_recommender_ranks_co_purchased_product_above_more_popular_product(
    spark, tmp_path
):
    pairs = [(customer, product) for customer in range(30) for product in (1, 2)]
    pairs += [(customer, 3) for customer in range(30, 70)] + [
        (70, 1),
        (71, 4),
        *[(72, product) for product in (1, 2, 3, 4)],
    ]
    purchases_df = inline_rows(
        spark, {"customer_id": "bigint", "position_id": "bigint"}, pairs
    )
    recommendations.Recommender.train(purchases_df, str(tmp_path))
    loaded_model = recommendations.Recommender.load(spark, str(tmp_path))
    result_df = loaded_model.recommend(purchases_df.where(F.col("customer_id") >= 70))
    assert values(result_df.drop("score")) == [
        (70, 1, 2),
        (70, 2, 3),
        (70, 3, 4),
        (71, 1, 3),
        (71, 2, 1),
        (71, 3, 2),
    ]


def test_recommender_ranks_low_support_co_purchase_below_popular_product(
    spark, tmp_path
):
    pairs = [(customer, 1) for customer in range(10)] + [
        (customer, 2) for customer in range(3)
    ]
    pairs += [
        (customer, 3 if customer < 50 else customer) for customer in range(10, 1000)
    ]
    purchases_df = inline_rows(
        spark, {"customer_id": "bigint", "position_id": "bigint"}, pairs
    )
    model = recommendations.Recommender.train(purchases_df, str(tmp_path))
    assert values(
        model.recommend(purchases_df.where("customer_id = 9"), 2),
        "place",
        "position_id",
    ) == [(1, 3), (2, 2)]


def test_recommender_scales_linearly_with_large_purchase_histories(spark, tmp_path):
    """Generating all product pairs from these purchase histories would produce a million rules."""
    purchases_df = spark.range(5 * 1500).selectExpr(
        "id % 5 AS customer_id", "id DIV 5 + id % 5 AS position_id"
    )
    model = recommendations.Recommender.train(purchases_df, str(tmp_path))
    linear_bound = (model.clustering.hashes + 1) * 5 * (1500 + 10)
    assert (
        model.rankings.count() <= linear_bound
        and model.candidates(purchases_df, 10).count() <= linear_bound
    )
    assert values(
        model.recommend(purchases_df).where("customer_id = 0"), "place", "position_id"
    ) == [(rank, 1499 + rank) for rank in range(1, 5)]
