"""Queries that run each corpus operator with its production settings and return one auditable row per record.

The input folder holds ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``. Large
outputs are returned as digests, so that two runs or two implementations can be compared cheaply.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.byte_bpe import ByteBpe, Codec
from parcelbook.llm.columns import sanitize_text, with_struct_fields
from parcelbook.llm.decontamination import find_contamination
from parcelbook.llm.language_id import LanguageModel, train_language_model
from parcelbook.llm.line_dedup import drop_frequent_lines
from parcelbook.llm.neighbours import PartitionIndex
from parcelbook.llm.secret_scan import NOVEL_KIND, SECRET_PATTERNS, find_secrets
from parcelbook.llm.sharding import Sharder, text_size, with_shard_positions
from parcelbook.llm.simhash import find_near_duplicate_groups
from parcelbook.llm.token_files import read_token_files, write_token_files
from parcelbook.llm.url_filter import filter_urls
from parcelbook.operators.combine import inline_rows
from parcelbook.storage.scratch import materialize, scratch_path

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

_TYPICAL_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning if the file layout would leave at least half the cores idle.

    One task reads a whole Parquet row group, and processing a text costs far more than shuffling it.
    A corpus with enough row groups is not shuffled.
    """
    docs = read_table(spark, folder, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = (
        spark.read.format("binaryFile")
        .load(f"{folder}/documents.parquet")
        .select("length")
        .take(num_cores)
    )
    num_row_groups = sum(
        math.ceil(size / _TYPICAL_ROW_GROUP_BYTES) for (size,) in file_sizes
    )
    return docs.repartition(num_cores) if 2 * num_row_groups <= num_cores else docs


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Pages that match no rule are allowed."""
    rules = inline_rows(spark, {"rule": "string", "verdict": "string"}, URL_RULES)
    return filter_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's ``shard``, its position in it (``slot``) and the balancing strategy (``law``, by bytes).

    ``grown_shard`` is null, because the assignment after adding a shard depends on the next slot map.
    """
    text = F.coalesce("text", F.lit(""))
    digests = {
        "size": text_size(text),
        "text_crc32": F.crc32(text),
        "text_hash": F.xxhash64(text),
    }
    records = materialize(
        read_table(spark, folder, "documents")
        .withColumns(digests)
        .select("doc_id", *digests)
    )
    sharder = Sharder(
        spark, scratch_path(spark, "slot-maps"), group="text_hash", size=F.col("size")
    )
    sharder.rebalance(records, shards)
    sharded_df = with_shard_positions(
        sharder.assign(records), ["virtual_slot", "doc_id", "text_hash"], "slot"
    )
    sharded_df = sharded_df.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "virtual_slot",
    )


def token_file_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, and read back each one's ``start``, ``n_tokens`` and checksum."""
    location = scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"),
        location,
        tokenizer_path,
        END_OF_DOCUMENT,
        by_word=True,
    )
    tokens_df = read_token_files(spark, location, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def kept_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a digest of the remaining text."""
    cleaned = drop_frequent_lines(read_documents(spark, folder))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def train_language_model_on_split(docs: DataFrame) -> LanguageModel:
    """Train on a 75% split of the documents, selected by a checksum of the id. Null ids are excluded."""
    return train_language_model(docs.where(~_is_held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and score. Use the ``held_out`` rows to evaluate accuracy."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(_is_held_out(), F.lit(False)).alias("held_out")
    return (
        train_language_model_on_split(docs)
        .identify(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per known secret pattern, a digest of those matches, and all ``spans``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(filter_by_kind(*SECRET_PATTERNS, NOVEL_KIND)).alias("spans"),
    )


def with_round_trip(
    docs: DataFrame, keep_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add the byte-level BPE ``n_tokens``, digests of the token ids and decoded text, and optionally the ``ids``.

    Everything runs in a single UDF, so that the ids leave the Python worker at most once.
    """

    def round_trip(codec: Codec, texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256_digests(
                token_ids.values.to_numpy().astype("<u4") for token_ids in ids
            ),
            "decoded_sha256": _sha256_digests(
                decoded.as_buffer() for decoded in codec.decode(ids)
            ),
        }
        fields |= {"ids": ids} if keep_ids else {}
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    bpe = ByteBpe(docs.sparkSession, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return_type = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + (
        ", ids array<int>" if keep_ids else ""
    )
    return with_struct_fields(
        docs, bpe.function(round_trip, return_type)(sanitize_text("text"))
    )


def bpe_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document. ``decoded_sha256`` equals the digest of the text."""
    encoded = with_round_trip(
        read_documents(spark, folder), keep_ids=False, tokenizer_dir=tokenizer_dir
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, words covered by benchmark 13-grams, matched items and contamination flag."""
    overlaps = find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_columns = {
        "n_items": F.size("item_ids").cast("bigint"),
        "items_sha256": F.sha2(F.array_join("item_ids", ","), 256),
    }
    return overlaps.withColumns(item_columns).select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its near-duplicate group at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_step``, at 0.95 recall."""
    embeddings = read_table(spark, folder, "embeddings")
    index = PartitionIndex.build(embeddings)
    queries = embeddings.where(F.col("vec_id") % query_step == 0)
    return index.search(queries, k, index.probes_for(queries, k)).drop("probe")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _sha256_digests(buffers: Iterable[np.ndarray | pa.Buffer]) -> pa.StringArray:
    return pa.array([sha256(buffer).hexdigest() for buffer in buffers], pa.string())
