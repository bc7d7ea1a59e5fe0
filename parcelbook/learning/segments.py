"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.periods import HISTORY_END
from parcelbook.plans.derived import Source
from parcelbook.reports.customers import compute_rfm_metrics
from parcelbook.storage.scratch import materialize, scratch_path

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def _with_log_features(customers: DataFrame) -> DataFrame:
    """Add an RFM feature vector, log-transformed so outliers such as wholesale buyers do not dominate."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    return customers.withColumn("point", array_to_vector(F.array(*log_features)))


def train_segments(customers: DataFrame, segments: int) -> PipelineModel:
    """Fit a pipeline that standardizes the RFM features and clusters them with k-means."""
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=segments, seed=1, maxIter=50, tol=0.005),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(customers))


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the 1-based index of the nearest centroid."""
    predictions = model.transform(_with_log_features(customers))
    return predictions.select(
        *customers.columns, (F.col("prediction") + 1).alias("segment")
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 5,
    as_of: datetime = HISTORY_END,
    location: str | None = None,
) -> DataFrame:
    """Cluster the known customers and save the fitted scaler and k-means model to ``location``."""
    customers = materialize(compute_rfm_metrics(spark, source, as_of))
    if customers.count() < 2:
        return customers.withColumn("segment", F.lit(1))
    model = train_segments(customers, segments)
    model.save(location or scratch_path(spark, "model"))
    return assign_segments(model, customers)
