"""Five-stage pipeline that filters, deduplicates and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but
the last preserve the input columns. Each result is checkpointed as Parquet in the shared checkpoint
directory, so losing an executor recomputes at most part of one stage.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.decontamination import decontaminate
from parcelbook.llm.line_dedup import drop_frequent_lines
from parcelbook.llm.queries import (
    train_language_model_on_split,
    read_documents,
    read_table,
    with_round_trip,
)
from parcelbook.llm.simhash import drop_near_duplicates
from parcelbook.session import build_session
from parcelbook.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.5 for every known language.

    The model is trained on the documents' own labels; if there are no labels, all documents are dropped.
    """
    return train_language_model_on_split(docs).keep_confident(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least 10 documents and update ``n_chars``. Emptied documents are kept."""
    metadata = F.struct("*").withField("text", F.lit(""))
    cleaned = drop_frequent_lines(docs.select("doc_id", "text", metadata.alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("bigint"))
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with its token ``ids``, the token count, and hashes of the ids and the decoded text.

    Null text is treated as empty.
    """
    return with_round_trip(docs, keep_ids=True).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
