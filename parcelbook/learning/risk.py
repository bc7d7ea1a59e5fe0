"""Risk models for order cancellations and returns of delivered order lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import MARKING, OZON, UNKNOWN_ID
from parcelbook.functions.time import timestamp_ntz_lit
from parcelbook.operators.combine import inline_rows, lookup, union_all
from parcelbook.periods import LAST_HALF_YEAR
from parcelbook.plans.derived import (
    Source,
    union_order_headers,
    get_fact_input_reader,
    open_tables,
)
from parcelbook.reports.star import with_labels
from parcelbook.storage.scratch import materialize, scratch_path

# Terminal buyer statuses of an order.
COMPLETED_STATUSES = ("sold", "delivered")
CANCELLED_STATUSES = (
    "canceled",
    "cancelled",
    "canceled_by_client",
    "declined_by_client",
)

RETURN_FEATURES = ("type_code", "log_price", "discount", "several_units")
CANCELLATION_FEATURES = ("marketplace", "log_price", "part_of_day", "anonymous")

# Target encoding smoothing: the number of pseudo-examples at the global mean added to each subject.
_PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on hashed features and a target encoding of each example's ``subject``.

    The subject (a customer or product) has too high a cardinality for one coefficient per value, so
    its target statistics are stored in a separate ``records`` table and joined to the examples.
    """

    regression: PipelineModel
    records: DataFrame

    @classmethod
    def train(
        cls, examples: DataFrame, features: Sequence[str], location: str
    ) -> RiskModel:
        """Train on the boolean ``outcome`` label and save the model to ``location``, which must be new."""
        spark = examples.sparkSession
        examples = examples.withColumn("label", F.col("outcome").cast("double"))
        residual = F.col("label") - (examples.agg(F.avg("label")).first()[0] or 0.0)
        by_subject = examples.where(F.col("subject").isNotNull()).groupBy("subject")
        by_subject.agg(
            F.count("*").alias("seen"), F.sum(residual).alias("excess")
        ).write.parquet(f"{location}/records")
        target_stats = spark.read.parquet(f"{location}/records")

        # Use leave-one-out encoding to prevent target leakage.
        # One dummy row per class keeps the fit well defined when a class is missing from the data.
        encoding = (F.col("excess") - residual) / (F.col("seen") - 1 + _PRIOR_EXAMPLES)
        dummy_df = inline_rows(spark, {"label": "double"}, [[0.0], [1.0]]).coalesce(1)
        hasher = FeatureHasher(
            inputCols=[*features, "track_record"],
            outputCol="features",
            numFeatures=1 << 13,
        )
        stages = [hasher, LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5)]
        model = Pipeline(stages=stages).fit(
            union_all(
                [_with_target_encoding(examples, target_stats, encoding), dummy_df]
            )
        )
        model.save(f"{location}/regression")
        return cls(model, target_stats)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> RiskModel:
        return cls(
            PipelineModel.load(f"{location}/regression"),
            spark.read.parquet(f"{location}/records"),
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of the outcome to each example."""
        encoded = _with_target_encoding(
            examples, self.records, F.col("excess") / (F.col("seen") + _PRIOR_EXAMPLES)
        )
        scored = self.regression.transform(encoded)
        return scored.select(
            *examples.columns,
            vector_to_array(F.col("probability"))[1].alias("probability"),
        )


def _with_target_encoding(
    examples: DataFrame, target_stats: DataFrame, encoding: Column
) -> DataFrame:
    return lookup(examples, target_stats, ["subject"], "left").withColumn(
        "track_record", F.zeroifnull(encoding)
    )


@dataclass(frozen=True)
class FeatureBounds:
    """Bounds for clamping features, since amounts can be negative or extreme. No examples are dropped."""

    price: tuple[float, float] = (1.0, 1e9)
    discount: tuple[float, float] = (0.0, 1.0)


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    return F.least(F.greatest(value, F.lit(bounds[0])), F.lit(bounds[1]))


def build_return_examples(
    spark: SparkSession, source: Source, bounds: FeatureBounds = FeatureBounds()
) -> DataFrame:
    """Build examples from priced lines of delivered Ozon orders, positive if a return matches the order and product."""
    read = get_fact_input_reader(spark, source)
    delivered = (
        read(OZON.orders)
        .where("ozon_status = 'delivered'")
        .selectExpr("id AS order_id", "from_d")
    )
    returned = (
        read(OZON.returns)
        .select("order_id", "good_id")
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    lines = lookup(
        read(OZON.lines).where("good_id IS NOT NULL AND total_price > 0"),
        delivered,
        ["order_id"],
    )
    lines = lookup(lines, returned, ["order_id", "good_id"], "left").withColumnRenamed(
        "good_id", "position_id"
    )
    return with_labels(lines, read(MARKING), "type_code").select(
        F.col("id").alias("line_id"),
        "from_d",
        F.col("returned").isNotNull().alias("outcome"),
        F.col("position_id").alias("subject"),
        "type_code",
        F.log(_clamp(F.col("total_price"), bounds.price)).alias("log_price"),
        _clamp(F.expr("1 - sale_price / total_price"), bounds.discount).alias(
            "discount"
        ),
        (F.col("quantity") > 1).alias("several_units"),
    )


def build_cancellation_examples(
    spark: SparkSession, source: Source, bounds: FeatureBounds = FeatureBounds()
) -> DataFrame:
    """Build examples from orders in a terminal status, with order-time features and a cancellation label."""
    status = F.col("buyer_status")
    headers = union_order_headers(open_tables(spark, source).read)
    return headers.where(status.isin(*COMPLETED_STATUSES, *CANCELLED_STATUSES)).select(
        "marketplace",
        "order_id",
        "from_d",
        status.isin(*CANCELLED_STATUSES).alias("outcome"),
        F.nullif("customer_id", F.lit(UNKNOWN_ID)).alias("subject"),
        F.log(_clamp(F.col("total_price"), bounds.price)).alias("log_price"),
        F.expr("CAST(hour(from_d) DIV 3 AS string)").alias("part_of_day"),
        (F.col("customer_id") == UNKNOWN_ID).alias("anonymous"),
    )


def _train_and_score(
    examples: DataFrame, features: Sequence[str], split: datetime, location: str | None
) -> DataFrame:
    examples = materialize(examples)
    is_train = F.col("from_d") < timestamp_ntz_lit(split)
    model = RiskModel.train(
        examples.where(is_train),
        features,
        location or scratch_path(examples.sparkSession, "model"),
    )
    return model.score(examples.where(~is_train))


def return_risk(
    spark: SparkSession,
    source: Source,
    split: datetime = LAST_HALF_YEAR,
    location: str | None = None,
) -> DataFrame:
    """Train on lines ordered before ``split``, save the model, and score the remaining lines."""
    scored = _train_and_score(
        build_return_examples(spark, source), RETURN_FEATURES, split, location
    )
    return scored.selectExpr("line_id", "outcome AS returned", "probability")


def cancellation_risk(
    spark: SparkSession,
    source: Source,
    split: datetime = LAST_HALF_YEAR,
    location: str | None = None,
) -> DataFrame:
    """Train on orders placed before ``split``, save the model, and score the remaining orders."""
    scored = _train_and_score(
        build_cancellation_examples(spark, source),
        CANCELLATION_FEATURES,
        split,
        location,
    )
    return scored.selectExpr(
        "marketplace", "order_id", "outcome AS cancelled", "probability"
    )
