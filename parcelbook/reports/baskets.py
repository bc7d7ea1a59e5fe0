"""Market basket analysis. A basket is the set of products sold under one order number and posting number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.functions.keys import digest
from parcelbook.operators.components import connected_components
from parcelbook.operators.itemsets import frequent_sets
from parcelbook.plans.derived import Source, open_tables, get_completed_sales
from parcelbook.storage.scratch import materialize

MIN_COOCCURRENCES = 3


def basket_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Materialize one row per basket and product. The fact key already guarantees uniqueness."""
    basket_id = F.unhex(digest("order_number", "posting_number"))
    sales_df = get_completed_sales(open_tables(spark, source))
    return materialize(
        sales_df.select(basket_id.alias("basket"), F.col("position_id").alias("item"))
    )


def _get_frequent_pairs(basket_items_df: DataFrame, min_together: int) -> DataFrame:
    sorted_pair = F.array_sort(
        F.transform("items", lambda item: F.struct(item["item"], item["baskets"]))
    )
    return (
        frequent_sets(basket_items_df, min_together, max_size=2)
        .withColumn("pair", sorted_pair)
        .selectExpr(
            "pair[0].item AS good_a",
            "pair[1].item AS good_b",
            "baskets AS together",
            "pair[0].baskets AS baskets_a",
            "pair[1].baskets AS baskets_b",
        )
    )


def goods_bought_together(
    spark: SparkSession, source: Source, min_together: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_together`` baskets, with their support and lift."""
    basket_items_df = basket_contents(spark, source)
    basket_count = float(basket_items_df.select("basket").distinct().count())
    lift = (
        F.col("together")
        * basket_count
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return _get_frequent_pairs(basket_items_df, min_together).withColumn("lift", lift)


def frequent_good_sets(
    spark: SparkSession, source: Source, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of products sold in the same posting, as candidates for bundles."""
    return frequent_sets(basket_contents(spark, source), min_baskets, max_size).select(
        F.array_join(F.sort_array("items.item").cast("array<string>"), ",").alias(
            "goods"
        ),
        F.size("items").alias("set_size"),
        "baskets",
    )


def good_families(spark: SparkSession, source: Source, one_in: int = 20) -> DataFrame:
    """Assign each sold product to a family: its connected component in the co-purchase graph.

    Two products share an edge if they are a frequent pair and co-occur in at least ``1 / one_in`` of each
    product's baskets. This prevents a best-seller from merging the whole catalog into one component.
    """
    basket_items_df = basket_contents(spark, source)
    pairs_df = _get_frequent_pairs(basket_items_df, MIN_COOCCURRENCES)
    edges_df = pairs_df.where(
        F.col("together") * one_in >= F.greatest("baskets_a", "baskets_b")
    ).select("good_a", "good_b")
    components_df = connected_components(
        basket_items_df.select("item").distinct(), edges_df
    )
    return components_df.toDF("position_id", "family_id", "family_size")
