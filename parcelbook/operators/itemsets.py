"""Exact frequent itemset mining with a bounded itemset size and baskets of any size.

Itemsets grow one item at a time, as in Eclat (Zaki, "Scalable algorithms for association mining",
2000): two frequent itemsets that differ in their last item are joined on the baskets containing both.
MLlib's FP-growth has no limit on itemset size, so a few similar wholesale baskets would make it
enumerate all of their subsets. No basket is ever collected into a single row or task.

Three optimizations keep the joins from enumerating every combination in a basket:

* Only frequent itemsets are extended, and items are ordered by ascending support, so a very common
  item is never a prefix with thousands of extensions.
* An item's "reserve" is its ``min_baskets - 1`` largest baskets, and an itemset's reserve is the
  intersection of its items' reserves. A frequent itemset must also occur outside its reserve, so no
  candidates are generated there and the reserve's size is simply added to the support count. This is
  the prefix filter of set similarity joins (Chaudhuri, Ganti and Kaushik, 2006). The largest baskets
  overall generate no candidates.
* The items of a large basket are hash-partitioned into blocks, which are joined in separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.operators.combine import lookup, union_all
from parcelbook.storage.scratch import materialize

# Baskets up to this size are cheap enough to leave out of the reserves.
LARGE_BASKET_THRESHOLD = 32
BLOCK_ITEMS = 256

_BASKET_COLUMNS = ("basket", "size", "number")


def frequent_sets(
    contents: DataFrame,
    min_baskets: int,
    max_size: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``contents`` has one row per ``basket`` and ``item``, and is read several times. The result has ``items``,
    an array of each ``item`` with its own ``baskets`` count, and ``baskets``, the itemset's support count.
    """
    # Every occurrence row carries its reserve, so reserves reference baskets by a compact numeric id.
    basket_sizes = contents.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets_df = materialize(
        basket_sizes.where(F.col("size") > large_basket).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    occurrences = materialize(
        _build_singleton_itemsets(contents, large_baskets_df, min_baskets)
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(occurrences)
        support = candidates.groupBy("prefix", "last", "reserve").agg(
            (F.count("*") + F.size("reserve")).alias("baskets")
        )
        frequent = support.where(F.col("baskets") >= min_baskets)
        if size < max_size:
            frequent = materialize(frequent)
            unreserved = lookup(
                candidates,
                frequent.select("prefix", "last"),
                ["prefix", "last"],
                "left_semi",
            )
            reserved = frequent.select(
                "prefix", "last", "reserve", F.explode("reserve").alias("number")
            )
            occurrences = materialize(
                unreserved.unionByName(lookup(reserved, large_baskets_df, ["number"]))
            )
        levels.append(
            frequent.select(
                F.array_append("prefix", F.col("last")).alias("items"), "baskets"
            )
        )
    return union_all(levels)


def _build_singleton_itemsets(
    contents: DataFrame, large_baskets_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the occurrences of all frequent single-item itemsets.

    An occurrence is an itemset (``prefix`` and ``last`` item), its ``reserve``, and one ``basket``
    containing it. ``size`` and ``number`` are only set for baskets in ``large_baskets_df``.
    """
    items = (
        contents.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), F.desc("number"))
    reserves = (
        lookup(contents, large_baskets_df, ["basket"])
        .withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") < min_baskets)
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("number")).alias("reserve"))
    )
    items = materialize(items.join(reserves, "item", "left"))
    return lookup(
        lookup(contents, large_baskets_df, ["basket"], "left"), items, ["item"]
    ).select(
        F.array_repeat(F.struct("baskets", "item"), 0).alias("prefix"),
        F.struct("baskets", "item").alias("last"),
        F.coalesce("reserve", F.array()).alias("reserve"),
        *_BASKET_COLUMNS,
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend itemsets by one item and return the candidates' occurrences outside their reserves."""
    num_blocks = F.ceil(F.coalesce("size", F.lit(1)) / BLOCK_ITEMS)
    is_reserved = F.isnotnull("number") & F.array_contains("reserve", F.col("number"))
    left = occurrences.where(~is_reserved).withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    right = occurrences.select(
        "prefix",
        "basket",
        F.pmod(F.xxhash64("last"), num_blocks).alias("block"),
        F.col("last").alias("other"),
        F.col("reserve").alias("other_reserve"),
        is_reserved.alias("other_reserved"),
    )
    is_canonical_pair = F.col("other_reserved") | (F.col("last") < F.col("other"))

    # The join's output is far larger than its input, so partitions must not be sized by input volume.
    num_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    # Lead the join keys with a hash: Spark sorts numeric keys in place, but array keys need full row comparisons.
    join_keys = ["hash", "prefix", "basket", "block"]
    left, right = (
        side.withColumn("hash", F.hash(*join_keys[1:])).repartition(
            num_partitions, *join_keys
        )
        for side in (left, right)
    )
    return (
        left.join(right, join_keys)
        .where(is_canonical_pair)
        .select(
            F.array_append("prefix", F.least("last", "other")).alias("prefix"),
            F.greatest("last", "other").alias("last"),
            F.array_intersect("reserve", "other_reserve").alias("reserve"),
            *_BASKET_COLUMNS,
        )
    )
