"""Word-level token cache, so that only uncached words in a batch are tokenized."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelbook.llm.workers import list_offsets, iter_slices

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Bytes of text to encode per call: large enough to amortize a scan of the cached words.
SLICE_BYTES = 6 << 20


class WordTokenCache:
    """Per-worker cache of token ids by word, stored in Arrow arrays capped at roughly ``max_bytes``.

    ``encode_words`` receives uncached words in ascending order. When the cache is full, it evicts words
    with no hits since the previous eviction. Eviction affects performance but never results.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        max_bytes: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._came_again = np.zeros(0, bool)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        words = texts.flatten().cast(pa.string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            list_offsets(ids)[list_offsets(texts)], ids.flatten()
        )

    def _look_up(self, unique_words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = self._words.filter(
                self._came_again
            ), self._ids.filter(self._came_again)
            self._came_again = np.zeros(len(self._words), bool)

        query_indices = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(unique_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        words = unique_words.take(misses)
        ids = [
            pa.array(self._encode_words(words[rows].to_pylist()), TOKEN_IDS_TYPE)
            for rows in iter_slices(words, 1 << 14)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, *ids])
        self._came_again = np.concatenate(
            [self._came_again | (query_indices >= 0), np.zeros(len(misses), bool)]
        )
        return self._ids.take(cache_indices)
