"""Near-duplicate detection with SimHash, using an inverted index on the fingerprints' positional bytes.

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. The
first k matches lie within the first d + k positions, so both fingerprints share the posting list of
some k of these positions. Within each list, candidate pairs with too few matching bytes are filtered
out and the rest are verified by exact Hamming distance. There are no false negatives for any k,
which grows with the corpus to keep the posting lists short.

Candidate pairs are never materialized as rows: a task emits one edge per fingerprint, to the smallest
fingerprint it is connected to. Fingerprints are deduplicated before indexing, and long posting lists
are split into blocks that are compared in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.columns import hash128, with_struct_fields
from parcelbook.llm.workers import make_batch_udf, ship_library
from parcelbook.operators.components import connected_components
from parcelbook.operators.latest import deduplicate_by_key
from parcelbook.storage.scratch import materialize

SHINGLE_SEED = 42

# Mean posting list length above which another byte is added to the index key.
_SHORT_LIST_THRESHOLD = 256


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bitwise strict majority of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are space-joined and weighted by
    frequency. A text shorter than ``shingle_words`` is a single shingle; null or blank text yields 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(value or b"", shingle_words)
                for value in texts.to_pylist()
            ],
            pa.int64(),
        )

    fingerprint = make_batch_udf(docs.sparkSession, simhash, "bigint")(
        F.col(text).cast("binary")
    )
    return with_struct_fields(docs, F.struct(fingerprint.alias("fingerprint")))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Rows with null or duplicate ids are matched by fingerprint like any other. ``component_id`` is null
    if every id in the group is null. All other columns are dropped.
    """
    fingerprints = with_fingerprints(docs, shingle_words, text).select(
        F.col(doc_id).alias("doc_id"), "fingerprint"
    )
    fingerprints = materialize(fingerprints)
    grouped = _min_per_fingerprint(fingerprints, F.col("doc_id"), max_distance)
    component_ids = materialize(
        grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    )
    labeled = fingerprints.join(grouped, "fingerprint").join(component_ids, "component")
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by a hash of the text, then of the whole row. The columns of ``docs`` are preserved.
    """
    columns = (
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        hash128(doc_id, text).alias("key"),
    )
    keyed = docs.select(*columns, F.struct("*").alias("document")).select("*", "key.*")
    key_cols = ["high", "low"]
    fingerprints = materialize(
        with_fingerprints(keyed, shingle_words).select(
            "doc_id", *key_cols, "fingerprint"
        )
    )
    grouped = _min_per_fingerprint(
        fingerprints,
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *key_cols),
        max_distance,
    )
    canonical = (
        grouped.groupBy("component")
        .agg(F.min("least").alias("least"))
        .select("least.*")
    )

    # Top-level key columns let the window and the join share a single shuffle of the texts.
    deduped = deduplicate_by_key(
        keyed.select(*key_cols, "document", _row_hash("document", text).alias("tie")),
        key_cols,
        ["tie"],
    )
    return deduped.join(canonical, key_cols, "left_semi").select("document.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_bytes: int | None = None,
    block_size: int = 1024,
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    ``key_bytes`` and ``block_size`` only affect performance. ``fingerprints`` is read more than once.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("a shared byte is guaranteed only for distances from 0 to 7")
    ship_library(fingerprints.sparkSession)
    key_bytes = key_bytes or max(
        2, math.ceil(math.log(1 + fingerprints.count() / _SHORT_LIST_THRESHOLD, 256))
    )
    key_bytes = min(key_bytes, 8 - max_distance)
    position_sets = combinations(range(max_distance + key_bytes), key_bytes)
    masks = [
        int.from_bytes(bytes(255 * (i in positions) for i in range(8)), signed=True)
        for positions in position_sets
    ]

    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    postings = masked.select(
        "fingerprint", F.expr("xxhash64(mask, fingerprint & mask)").alias("list")
    )
    block_counts = postings.groupBy("list").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    postings = postings.join(
        materialize(block_counts.where("blocks > 1")), "list", "left"
    ).fillna(1, ["blocks"])

    # A cell is the unit of comparison: a short posting list, or a pair of blocks from a long one.
    block_id = F.pmod(F.xxhash64("fingerprint"), "blocks")
    paired = postings.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cell = F.xxhash64("list", F.least(block_id, "other"), F.greatest(block_id, "other"))
    cells = (
        paired.select(cell.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def build_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.zeros((2, 0), np.int64)
        for batch in filter(len, batches):
            rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
            complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
            yield _find_spanning_edges(*complete, max_distance)
        yield _find_spanning_edges(*pending, max_distance)

    return cells.mapInArrow(build_cell_edges, "a bigint, b bigint").distinct()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _find_spanning_edges(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return edges spanning the matches in each run of equal ``cells``, comparing rows at offsets 1, 2, ..."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    left_idx = np.arange(len(cells))
    offset = 0
    while len(left_idx):
        offset += 1
        left_idx = left_idx[: np.searchsorted(left_idx, len(cells) - offset)]
        left_idx = left_idx[cells[left_idx] == cells[left_idx + offset]]
        diff_bits = fingerprints[left_idx] ^ fingerprints[left_idx + offset]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        verified = left_idx[
            candidates[
                np.bitwise_count(diff_bits[candidates].view(np.uint64)) <= max_distance
            ]
        ]
        _union_sets(roots, nodes[verified], nodes[verified + offset])
    roots = _find_roots(roots, np.arange(len(roots)))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": distinct[roots[non_roots]], "b": distinct[non_roots]})


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return parents[nodes]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _min_per_fingerprint(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``value`` as ``least``, and its ``component`` label."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    components = connected_components(
        distinct.select("fingerprint"), build_fingerprint_edges(distinct, max_distance)
    )
    return materialize(
        distinct.join(
            components.select(F.col("node").alias("fingerprint"), "component"),
            "fingerprint",
        )
    )


def _row_hash(struct_col: str, text: str) -> Column:
    """Hash every field except the text. Serializes to JSON first because Spark cannot hash or order maps."""
    return F.xxhash64(F.to_json(F.col(struct_col).withField(text, F.lit(""))))
