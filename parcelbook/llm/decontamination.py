"""Detect benchmark contamination in training text using a broadcast hash index of word n-grams.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram
of a document is hashed and looked up, and each match is verified against the benchmark's words, so
hash collisions do not affect the result. The corpus is not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import chain
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.columns import sanitize_text, with_struct_fields
from parcelbook.llm.spans import replace_spans
from parcelbook.llm.workers import make_batch_udf
from parcelbook.storage.scratch import materialize

_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_overlap: Fraction = Fraction(1, 20),
    max_broadcast_bytes: int = 32 << 20,
    text: str = "text",
) -> DataFrame:
    """Add the overlap columns ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. All its n-grams of ``ngram_size`` words are indexed,
    and shorter items are indexed whole. A word is a hit if it falls within a matching n-gram. A document is
    contaminated if it has hits and they make up at least ``min_overlap`` of its words. ``hit_spans`` are runs
    of consecutive hits, as end-exclusive code point ranges. ``item_ids`` are distinct, sorted strings.

    Null text has no words. Items without words are ignored. Items with a null ID match but are not listed.

    Each broadcast indexes at most ``max_broadcast_bytes`` of benchmark data, or a single oversized item.
    A larger benchmark is split into batches, with one corpus scan per batch and the same result.
    """
    spans = F.array().cast(_SPANS_TYPE)
    item_ids = F.array().cast("array<string>")
    broadcast_index = None
    for batch in _iter_benchmark_batches(benchmark, max_broadcast_bytes):
        if broadcast_index is not None:
            docs = materialize(docs)
            spans = F.col("hit_spans")
            item_ids = F.col("item_ids")
            broadcast_index.unpersist()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            NgramIndex(batch, ngram_size)
        )
        docs = _scan_for_overlap(
            docs, broadcast_index, sanitize_text(text).cast("binary"), spans, item_ids
        )
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return docs.withColumn(
        "contaminated",
        (n_hit > 0)
        & (n_hit * min_overlap.denominator >= n_words * min_overlap.numerator),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    text: str = "text",
    **kwargs,
) -> DataFrame:
    """Drop contaminated documents from ``docs``, or remove every matching span from the text.

    ``kwargs`` are passed to ``find_contamination``. The result has the columns of ``docs``; null text stays null.
    """
    wrapped_df = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    overlap_df = find_contamination(wrapped_df, benchmark, **kwargs)
    if remove == "documents":
        return overlap_df.where(~F.col("contaminated")).select("document.*")
    if remove == "spans":
        cleaned_text = replace_spans(docs.sparkSession, "text", "hit_spans", "")
        return overlap_df.withColumn(
            "document", F.col("document").withField(text, cleaned_text)
        ).select("document.*")
    raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")


class NgramIndex:
    """Index of benchmark n-grams: sorted hashes, each with its offsets into the items' concatenated words."""

    def __init__(self, items: list[tuple[str | None, bytes]], ngram_size: int):
        self._item_ids = [item_id for item_id, _ in items]
        words, bounds = _words([text for _, text in items])
        self._joined = b" ".join(words)
        offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
        word_to_item = np.repeat(np.arange(len(items)), np.diff(bounds))
        ngram_lengths = np.minimum(np.diff(bounds), ngram_size)[word_to_item]
        is_ngram_start = (
            np.arange(len(words)) + ngram_lengths <= bounds[word_to_item + 1]
        )
        self._lengths = set(np.unique(ngram_lengths).tolist())

        hashes = np.zeros(len(words), np.uint64)
        for length, rolling_hashes in _iter_ngram_hashes(words, self._lengths):
            starts = np.flatnonzero(is_ngram_start & (ngram_lengths == length))
            hashes[starts] = rolling_hashes[starts]
        starts = np.flatnonzero(is_ngram_start)[np.argsort(hashes[is_ngram_start])]
        self._hashes = hashes[starts]
        entries = [
            word_to_item[starts],
            offsets[starts],
            offsets[starts + ngram_lengths[starts]] - 1,
        ]
        self._entries = np.stack(entries, axis=1).astype(np.uint32)

        # Prefilter on the top hash bits to reject most n-grams without a binary search.
        bits = min(len(starts).bit_length() + 7, 26)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def occurrences(
        self, words: list[bytes], bounds: np.ndarray
    ) -> Iterator[tuple[int, range, frozenset]]:
        """Yield (text index, word range within that text, benchmark item IDs) for each verified match."""

        @cache
        def find_item_ids(ngram: bytes, lo: int, hi: int) -> frozenset:
            entries = self._entries[lo:hi].tolist()
            return frozenset(
                self._item_ids[item]
                for item, start, end in entries
                if self._joined[start:end] == ngram
            )

        text_starts = bounds.tolist()
        for length, hashes in _iter_ngram_hashes(words, self._lengths):
            starts = np.flatnonzero(
                self._occupied[(hashes >> self._shift).view(np.int64)]
            )
            lower, upper = (
                np.searchsorted(self._hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(bounds, starts, "right") - 1
            is_candidate = (lower < upper) & (
                starts + length <= bounds[text_indices + 1]
            )
            for text_idx, start, lo, hi in np.stack(
                [text_indices, starts, lower, upper], axis=1
            )[is_candidate].tolist():
                if item_ids := find_item_ids(
                    b" ".join(words[start : start + length]), lo, hi
                ):
                    yield text_idx, range(
                        start - text_starts[text_idx],
                        start - text_starts[text_idx] + length,
                    ), item_ids


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield size-limited batches of items, fetching one partition at a time. Empty input yields one empty batch."""
    batch, batch_bytes = [], 0
    items_df = benchmark.select(
        F.col("item_id").cast("string"),
        sanitize_text("text").cast("binary").alias("text"),
    )
    for item_id, text in items_df.where(F.length("text") > 0).toLocalIterator():
        if batch and batch_bytes + len(text) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, bytes(text)))
        batch_bytes += len(text) + len(item_id or "")
    yield batch


def _scan_for_overlap(
    docs: DataFrame,
    broadcast_index: Broadcast,
    text: Column,
    prev_spans: Column,
    prev_item_ids: Column,
) -> DataFrame:
    def scan_ngrams(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        texts, spans, item_ids = (
            texts.to_pylist(),
            spans.to_pylist(),
            [set(ids) for ids in item_ids.to_pylist()],
        )
        words, bounds = _words(texts)
        hits = defaultdict(list)
        for idx, word_range, matched_ids in broadcast_index.value.occurrences(
            words, bounds
        ):
            hits[idx].append(word_range)
            item_ids[idx] |= matched_ids
        overlaps = [
            (
                n_words,
                *_merge_hit_spans(texts[idx], hits[idx], spans[idx]),
                sorted(item_ids[idx] - {None}),
            )
            for idx, n_words in enumerate(np.diff(bounds).tolist())
        ]
        return pa.array(overlaps, _OVERLAP_TYPE)

    return_type = (
        f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
    )
    scan_udf = make_batch_udf(docs.sparkSession, scan_ngrams, return_type)
    return with_struct_fields(docs, scan_udf(text, prev_spans, prev_item_ids))


def _words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Return a flat list of normalized words, plus each text's start offset in it and a final end offset."""
    words_per_text = [text.translate(_NORMALIZATION_TABLE).split() for text in texts]
    return list(chain.from_iterable(words_per_text)), np.cumsum(
        [0, *map(len, words_per_text)]
    )


def _iter_ngram_hashes(
    words: list[bytes], lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    rolling_hashes = word_hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, rolling_hashes
        rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]


def _merge_hit_spans(
    text: bytes, hits: list[range], prev_spans: list[dict]
) -> tuple[int, list[tuple[int, int]]]:
    """Return the number of words covered by ``hits`` or ``prev_spans``, and their merged spans in code points."""
    if not hits and not prev_spans:
        return 0, []
    normalized = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)
    code_points = np.concatenate([[0], np.cumsum(normalized & 0xC0 != 0x80)])
    starts, ends = (
        code_points[byte_offsets]
        for byte_offsets in _find_run_bounds(normalized != 0x20)
    )
    is_hit = np.zeros(len(starts), bool)
    for word_range in chain(
        hits,
        (
            range(*np.searchsorted(starts, [span["start"], span["end"]]))
            for span in prev_spans
        ),
    ):
        is_hit[word_range.start : word_range.stop] = True
    run_starts, run_ends = _find_run_bounds(is_hit)
    return int(is_hit.sum()), list(
        zip(starts[run_starts].tolist(), ends[run_ends - 1].tolist())
    )


def _find_run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
