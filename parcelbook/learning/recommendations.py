"""Product recommendations using collaborative filtering on purchase history.

Customers are clustered by MinHash (Das, Datar, Garg and Rajaram, "Google News personalization", 2007):
for each hash function, a customer's cluster is their purchased product with the minimum hash. Two
customers share that cluster with probability equal to the Jaccard similarity of their purchases. Each
cluster ranks products by the fraction of members who bought them, and a product's final score is its
maximum across the customer's clusters, including the global one. No product pairs are generated, so
training and scoring are linear in the number of purchases.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.functions.time import timestamp_ntz_lit
from parcelbook.operators.combine import lookup, union_all
from parcelbook.operators.ordered import OrderedGroups
from parcelbook.periods import LAST_HALF_YEAR
from parcelbook.plans.derived import Source
from parcelbook.reports.customers import get_customer_sales
from parcelbook.storage.files import VersionedDocument
from parcelbook.storage.scratch import materialize, scratch_path

# The cluster that every customer belongs to. All other clusters are keyed by product id.
GLOBAL_CLUSTER = "all"


@dataclass(frozen=True)
class ClusteringConfig:
    """Clustering and smoothing parameters. Each customer belongs to up to ``hashes`` MinHash clusters.

    Cluster purchase rates are smoothed towards the global rate with a pseudo-count of ``prior_buyers``
    buyers, so a few chance purchases cannot inflate a rare product's score. A cluster scores only products
    bought by at least ``min_buyers`` of its members. Other products fall back to the global rate.
    """

    hashes: int = 4
    prior_buyers: int = 6
    min_buyers: int = 3

    def memberships(self, purchases: DataFrame) -> DataFrame:
        """Return one row per ``customer_id`` with an array of their ``clusters``."""
        signature = [
            F.min_by("position_id", F.xxhash64(F.lit(seed), "position_id"))
            for seed in range(self.hashes)
        ]
        clusters = F.array_distinct(
            F.array(F.lit(GLOBAL_CLUSTER), *[key.cast("string") for key in signature])
        )
        return purchases.groupBy("customer_id").agg(clusters.alias("clusters"))


@dataclass(frozen=True)
class Recommender:
    """A MinHash recommender. ``rankings`` holds each product's ``score`` and ``rank`` per ``cluster``."""

    clustering: ClusteringConfig
    rankings: DataFrame

    @classmethod
    def train(
        cls,
        purchases: DataFrame,
        location: str,
        clustering: ClusteringConfig = ClusteringConfig(),
    ) -> Recommender:
        """Train on distinct (``customer_id``, ``position_id``) pairs and save the model to a new ``location``."""
        spark = purchases.sparkSession
        cluster = F.explode("clusters").alias("cluster")
        customers = materialize(clustering.memberships(purchases))
        cluster_sizes = (
            customers.select(cluster)
            .groupBy("cluster")
            .agg(F.count("*").alias("members"))
        )
        global_rates = purchases.groupBy("position_id").agg(
            (F.count("*") / (customers.count() or 1)).alias("share")
        )
        buyers = purchases.join(customers, "customer_id").select(cluster, "position_id")
        buyers = buyers.groupBy("cluster", "position_id").agg(
            F.count("*").alias("buyers")
        )

        prior = clustering.prior_buyers
        score = F.round(
            (F.col("buyers") + prior) / (F.col("members") + prior / F.col("share")), 12
        )
        eligible = buyers.where(
            (F.col("cluster") == GLOBAL_CLUSTER)
            | (F.col("buyers") >= clustering.min_buyers)
        )
        scored = lookup(
            lookup(eligible, cluster_sizes, ["cluster"]), global_rates, ["position_id"]
        )
        scored = materialize(
            scored.select(
                "cluster", "position_id", score.alias("score"), (-score).alias("behind")
            )
        )
        ranked = OrderedGroups.of(
            scored, ["cluster"], ["behind", "position_id"]
        ).with_row_number("rank")
        ranked.rows().drop("behind").write.parquet(f"{location}/rankings")
        VersionedDocument(spark, f"{location}/clustering").write(asdict(clustering))
        return cls.load(spark, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Recommender:
        clustering = ClusteringConfig(
            **VersionedDocument(spark, f"{location}/clustering").read()
        )
        return cls(clustering, spark.read.parquet(f"{location}/rankings"))

    def recommend(self, purchases: DataFrame, top_k: int = 10) -> DataFrame:
        """Return the ``top_k`` highest-scoring products that each customer has not already bought."""
        unpurchased = (
            union_all(
                [
                    self.candidates(purchases, top_k),
                    purchases.withColumn("owned", F.lit(True)),
                ]
            )
            .groupBy("customer_id", "position_id")
            .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
            .where(F.isnull("owned"))
        )
        rank = F.row_number().over(
            Window.partitionBy("customer_id").orderBy(F.desc("score"), "position_id")
        )
        ranked = unpurchased.select(
            "customer_id", rank.alias("place"), "position_id", "score"
        )
        return ranked.where(F.col("place") <= top_k)

    def candidates(self, purchases: DataFrame, top_k: int) -> DataFrame:
        """Return the best ``top_k`` products, plus one extra per purchase, from each of a customer's clusters.

        Lower-ranked products cannot reach the final top k. Deriving the ranks from purchase row numbers
        avoids collecting a customer's full history in a single task.
        """
        numbered = (
            OrderedGroups.of(purchases, ["customer_id"], ["position_id"])
            .with_row_number("number")
            .rows()
        )
        rank = F.expr(
            f"explode(sequence(if(number = 1, 1, number + {top_k}), number + {top_k}))"
        )
        ranks_df = lookup(
            numbered.withColumn("rank", rank),
            self.clustering.memberships(purchases),
            ["customer_id"],
        )
        ranks_df = ranks_df.select(
            "customer_id", "rank", F.explode("clusters").alias("cluster")
        )
        return ranks_df.join(self.rankings, ["cluster", "rank"])


def good_recommendations(
    spark: SparkSession,
    source: Source,
    learn_before: datetime = LAST_HALF_YEAR,
    location: str | None = None,
) -> DataFrame:
    """Train on purchases before ``learn_before``, save the model, and recommend ten products to each buyer."""
    history = get_customer_sales(spark, source).where(
        F.col("order_date") < timestamp_ntz_lit(learn_before)
    )
    purchases = materialize(history.select("customer_id", "position_id").distinct())
    return Recommender.train(
        purchases, location or scratch_path(spark, "model")
    ).recommend(purchases)
