"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training texts. The weights are fitted on a bounded sample
using FTRL-Proximal with L1 and L2 regularization (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). Probabilities are calibrated by temperature scaling on a held-out split of that sample
(Guo et al., "On calibration of modern neural networks", 2017). Texts are never truncated.
"""

from __future__ import annotations

import io
import json
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.columns import (
    deterministic_uniform,
    sanitize_text,
    with_struct_fields,
)
from parcelbook.llm.workers import make_batch_udf, ship_library
from parcelbook.storage.files import Folder
from parcelbook.storage.scratch import materialize

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
# Hold out every Nth sampled text of each language for calibration.
_CALIBRATION_STEP = 5

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. N-grams of up to ``max_order`` characters hash to ``2 ** feature_bits`` features.

    The classifier uses at most ``sample_rows`` distinct texts, with an equal quota (at least one) per
    language. The remaining fields configure FTRL-Proximal.
    """

    max_order: int = 4
    feature_bits: int = 18
    sample_rows: int = 4000
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 0.02
    l1: float = 0.005
    l2: float = 0.05

    def ngram_counts(self, text: str) -> SparseVector:
        """Return feature indices and counts, ignoring case and collapsing each run of non-letters to one space."""
        codes = _build_normalization_table()[
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        ]
        codes = codes[np.append((codes[:-1] != _SPACE) | (codes[1:] != _SPACE), True)]
        hashes = [codes * _HASH_MULTIPLIER]
        for order in range(1, self.max_order):
            hashes.append((hashes[-1][:-1] + codes[order:]) * _HASH_MULTIPLIER)
        return np.unique(
            (np.concatenate(hashes) >> (32 - self.feature_bits)).view(np.int32),
            return_counts=True,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifier. ``weights`` has a row for each of the L1-selected ``features`` and a column per language."""

    training: TrainingConfig
    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to ``location``, which must not already contain one."""
        settings = {
            "training": asdict(self.training),
            "languages": self.languages,
            "temperature": self.temperature,
        }
        buffer = io.BytesIO()
        np.savez(
            buffer,
            settings=json.dumps(settings),
            idf=self.idf,
            features=self.features,
            weights=self.weights,
        )
        Folder(spark, location).publish("model.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageModel:
        arrays = dict(np.load(io.BytesIO(Folder(spark, location).read("model.npz"))))
        settings = json.loads(arrays.pop("settings").item())
        return cls(TrainingConfig(**settings.pop("training")), **settings, **arrays)

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the most probable language as ``lang_pred`` and its ``score``, breaking ties alphabetically.

        The result is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
        """
        # Broadcast a copy to omit the cached dense weights. Its size depends on features and languages, not the corpus.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(self))

        def identify_language(texts: pa.Array) -> pa.Array:
            predictions = [
                broadcast_model.value.predict(doc_text)
                for doc_text in texts.to_pylist()
            ]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        predict_udf = make_batch_udf(
            docs.sparkSession, identify_language, "lang_pred string, score double"
        )
        return with_struct_fields(docs, predict_udf(sanitize_text(text)))

    def keep_confident(
        self, docs: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score`` for a known language. Rows are not modified."""
        scored_df = self.identify(
            docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
        )
        return scored_df.where(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        ).select("document.*")

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        features, values = _tf_idf(self.training.ngram_counts(text), self.idf)
        probabilities = _softmax(
            values @ self._all_weights.take(features, axis=0) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())

    @cached_property
    def _all_weights(self) -> np.ndarray:
        weights = np.zeros((len(self.idf), len(self.languages)), np.float32)
        weights[self.features] = self.weights
        return weights


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. The result is independent of row order and partitioning."""
    labelled_df = docs.select(
        F.col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    labelled_df = labelled_df.where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(labelled_df, config)
    model = _fit_and_calibrate(_sample_per_language(labelled_df, config), idf, config)
    pa.default_memory_pool().release_unused()
    return model


def _fit_and_calibrate(
    sample: pa.Table, idf: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    """Fit and calibrate, interleaving languages by ``place``. Feature indices are zero-copy views of ``sample``."""
    order = pc.sort_indices(
        sample, [("place", "ascending"), ("label", "ascending")]
    ).to_pylist()
    languages, classes = np.unique(
        sample["label"].to_numpy()[order], return_inverse=True
    )
    counts = (
        [sample[name][row].values.to_numpy() for name in ("features", "counts")]
        for row in order
    )
    vectors = [_tf_idf(row_counts, idf) for row_counts in counts]
    is_holdout = sample["place"].to_numpy()[order] % _CALIBRATION_STEP == 0

    weights = np.zeros((len(idf), len(languages)), np.float32)
    if vectors:
        weights = _fit_ftrl(
            [(vectors[row], classes[row]) for row in np.flatnonzero(~is_holdout)],
            weights.shape,
            config,
        )
    active_features = np.flatnonzero(weights.any(axis=1))
    model = LanguageModel(
        config, languages.tolist(), idf, active_features, weights[active_features]
    )
    if not is_holdout.any():
        return model
    logits = np.array(
        [
            vectors[row][1] @ weights[vectors[row][0]]
            for row in np.flatnonzero(is_holdout)
        ]
    )
    return replace(model, temperature=fit_temperature(logits, classes[is_holdout]))


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out examples.

    Targets are Laplace-smoothed; otherwise a sample with no errors would push probabilities toward 0 and 1.
    """
    n_examples, n_languages = logits.shape
    targets = (np.eye(n_languages)[classes] * n_examples + 1) / (
        n_examples + n_languages
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return float(min(np.geomspace(0.01, 100, 401), key=loss))


def _compute_idf(labelled_df: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Compute smoothed IDF. Each task pre-aggregates into one array, whose extra last slot is the document count."""
    ship_library(labelled_df.sparkSession)
    n_features = 1 << config.feature_bits

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            counts[n_features] += len(batch)
            for text in batch["text"]:
                counts[config.ngram_counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_documents, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(n_features + 1)
    counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + counts[n_features]) / (1 + counts[:n_features]))).astype(
        np.float32
    )


def _sample_per_language(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return n-gram counts for a stratified sample: each language's lowest-``draw`` texts, with rank in ``place``."""
    hashed_df = labelled_df.withColumn("draw", deterministic_uniform("text"))
    label_counts_df = materialize(
        hashed_df.groupBy("label").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    quota = max(1, config.sample_rows // max(label_counts_df.count(), 1))
    candidates_df = hashed_df.join(label_counts_df, "label").where(
        F.col("draw") * F.col("texts") < 1.25 * quota + 16
    )
    rank = F.expr("row_number() OVER (PARTITION BY label ORDER BY draw)")

    def count_ngrams(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"features": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
        )
        vectors = (config.ngram_counts(text) for text in texts.to_pylist())
        return pa.array(
            [(features, counts.astype(np.int32)) for features, counts in vectors],
            result_type,
        )

    count_udf = make_batch_udf(
        labelled_df.sparkSession, count_ngrams, "features array<int>, counts array<int>"
    )
    sample_df = (
        candidates_df.dropDuplicates(["label", "draw"])
        .withColumn("place", rank)
        .where(F.col("place") <= quota)
    )
    return (
        with_struct_fields(sample_df, count_udf("text"))
        .select("label", "place", "features", "counts")
        .toArrow()
    )


def _fit_ftrl(
    examples: list[tuple[SparseVector, int]],
    shape: tuple[int, int],
    config: TrainingConfig,
) -> np.ndarray:
    """Fit weights with FTRL-Proximal. As in the paper, ``z`` sums adjusted gradients and ``n`` squared gradients."""
    z = np.zeros(shape, np.float32)
    n = np.zeros(shape, np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-config.l1, config.l1)
        return -soft_thresholded / (
            (config.beta + np.sqrt(n)) / config.alpha + config.l2
        )

    for (features, values), language in examples * config.epochs:
        active_z = z.take(features, axis=0)
        active_n = n.take(features, axis=0)
        weights = compute_weights(active_z, active_n)
        errors = _softmax(values @ weights).astype(np.float32)
        errors[language] -= 1
        gradient = np.outer(values, errors)
        updated_n = active_n + gradient**2
        z[features] = (
            active_z
            + gradient
            - (np.sqrt(updated_n) - np.sqrt(active_n)) / config.alpha * weights
        )
        n[features] = updated_n
    return compute_weights(z, n)


def _tf_idf(counts: SparseVector, idf: np.ndarray) -> SparseVector:
    values = (1 + np.log(counts[1], dtype=np.float32)) * idf.take(counts[0])
    return counts[0], values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(), dtype=np.float64)
    return exp_logits / exp_logits.sum()


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and combining marks and maps all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
