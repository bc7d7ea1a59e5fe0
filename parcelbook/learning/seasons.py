"""Season imputation for product markings with no season label."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import MARKING, UNKNOWN_LABEL
from parcelbook.plans.derived import Source, open_tables
from parcelbook.storage.scratch import materialize, scratch_path

# All features are categorical; product weight is bucketed on a log2 scale.
_FEATURES = {
    "kind": "type_code",
    "shade": "lower(trim(color))",
    "origin": "lower(trim(country))",
    "weight_class": "CAST(rint(log2(weight)) AS string)",
    "created_quarter": "CAST(quarter(create_date) AS string)",
}


def season_label() -> Column:
    """Return a marking's trimmed, lowercase season, or null if it is blank or unknown."""
    label = F.lower(F.trim("season"))
    return F.when(~label.isin("", UNKNOWN_LABEL), label)


def _with_features(markings: DataFrame) -> DataFrame:
    features = [F.expr(sql_expr).alias(name) for name, sql_expr in _FEATURES.items()]
    return markings.select("id", season_label().alias("known_season"), *features)


def train_season_model(labelled: DataFrame) -> PipelineModel:
    """Train a Naive Bayes classifier, which fits in a single aggregation and ignores missing values."""
    stages = [
        StringIndexer(inputCol="known_season", outputCol="label"),
        FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 13
        ),
        NaiveBayes(modelType="multinomial", smoothing=0.3),
    ]
    return Pipeline(stages=stages).fit(_with_features(labelled))


def predict_seasons(model: PipelineModel, markings: DataFrame) -> DataFrame:
    """Return the most likely season for each marking, with its probability."""
    indexer, hasher, classifier = model.stages
    return classifier.transform(hasher.transform(_with_features(markings))).select(
        "id",
        "known_season",
        F.lit(indexer.labels)[F.col("prediction").cast("int")].alias(
            "predicted_season"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def season_imputation(
    spark: SparkSession,
    source: Source,
    hold_out_one_in: int = 5,
    location: str | None = None,
) -> DataFrame:
    """Train and save a model, then predict seasons for unlabelled products and a holdout set."""
    markings = materialize(open_tables(spark, source).read(MARKING))
    is_train = season_label().isNotNull() & (F.col("id") % hold_out_one_in != 0)
    if markings.where(is_train).isEmpty():
        return _with_features(markings).selectExpr(
            "id",
            "known_season",
            "CAST(NULL AS string) AS predicted_season",
            "CAST(NULL AS double) AS confidence",
        )
    model = train_season_model(markings.where(is_train))
    model.save(location or scratch_path(spark, "model"))
    return predict_seasons(model, markings.where(~is_train))
