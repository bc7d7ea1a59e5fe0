"""Byte-level BPE tokenization using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
itself (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each prefix of a piece
(pre-token) therefore has exactly one valid last token: the one compatible with the last token of the
preceding prefix. Appending bytes never changes existing table entries, so encoding is linear in the
piece length, and consecutive pieces reuse the entries for their common prefix.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from parcelbook.llm.columns import sanitize_text
from parcelbook.llm.word_memo import TOKEN_IDS_TYPE, SLICE_BYTES, WordTokenCache
from parcelbook.llm.workers import (
    make_batch_udf,
    from_byte_buffer,
    to_byte_buffer,
    list_offsets,
)

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_NO_TOKEN = -1
# Sentinel rank for a merge that is not in the vocabulary.
_NO_MERGE_RANK = 1 << 29
_QUICK_SPLIT = regex.compile(SPLIT_PATTERN)
_TOKENIZER_SPLIT = Split(Regex(SPLIT_PATTERN), "isolated")


class ByteBpe:
    """BPE tokenizer for DataFrames, loaded from a rank file with one Base64 token and its rank per line.

    There are no special tokens. Null text and null ID arrays are treated as empty. A null or
    out-of-vocabulary ID decodes to empty bytes.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        definition = Path(rank_file).read_bytes()
        _load_codec(definition)
        self._spark = spark
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add an ``ids`` column with the token IDs of each text."""
        return docs.withColumn(
            "ids", self.function(Codec.encode, "array<int>")(sanitize_text(text))
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column. A partial token sequence may not be valid UTF-8."""
        return df.withColumn("decoded", self.function(Codec.decode, "binary")(_ids()))

    def edit(
        self, df: DataFrame, start: Column, end: Column, replacement: Column
    ) -> DataFrame:
        """Update ``ids`` as if the code points in ``[start, end)`` had been replaced before encoding.

        Only the affected words are re-encoded. A position that is null or past the end of the text is
        treated as the end of the text.
        """
        edit_udf = self.function(Codec.edit, "array<int>")
        return df.withColumn(
            "ids", edit_udf(_ids(), start, end, sanitize_text(replacement))
        )

    def append(self, df: DataFrame, suffix: Column) -> DataFrame:
        """Update ``ids`` as if ``suffix`` had been appended to each text before encoding."""
        return self.edit(df, F.lit(None).cast("int"), F.lit(None).cast("int"), suffix)

    def function(
        self, batch_fn: Callable[..., pa.Array], return_type: str
    ) -> Callable[..., Column]:
        """Build a UDF that calls ``batch_fn`` with the worker's ``Codec`` and a batch of each input column."""
        definition = self._definition

        def with_codec(*columns: pa.Array) -> pa.Array:
            return batch_fn(_load_codec(definition.value), *columns)

        with_codec.__name__ = batch_fn.__name__
        return make_batch_udf(self._spark, with_codec, return_type, SLICE_BYTES)


class PrefixTable:
    """Dynamic programming table holding the last token of each prefix of the most recently encoded piece."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = tokens
        self._ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if not all(bytes([byte]) in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._piece, self._last = b"", [_NO_TOKEN]
        self._history = cache(self._merges_of)
        self._may_follow = lru_cache(maxsize=1 << 18)(self._stay_as_they_are)

    def encode(self, piece: bytes) -> list[int]:
        ranks = self._ranks
        last_tokens = self._last
        is_valid_pair = self._may_follow
        if piece in ranks:
            return [ranks[piece]]

        del last_tokens[len(commonprefix([self._piece, piece])) + 1 :]
        self._piece = piece
        for end in range(len(last_tokens), len(piece) + 1):
            start = end - 1
            while (token := ranks.get(piece[start:end])) is None or not is_valid_pair(
                last_tokens[start], token
            ):
                start -= 1
            last_tokens.append(token)

        ids, end = [], len(piece)
        while end:
            ids.append(last_tokens[end])
            end -= len(self._tokens[last_tokens[end]])
        return ids[::-1]

    def _stay_as_they_are(self, left: int, right: int) -> bool:
        """Return whether a token pair re-encodes to itself, merging by lowest rank and then leftmost position.

        Each side merges independently until a merge across the token boundary takes priority, so it is
        enough to replay both merge histories in rank order and check the two parts at the boundary.
        """
        if left == _NO_TOKEN or not self._history(right):
            return bool(self._history(right))
        left_states = iter(self._history(left))
        right_states = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_states), next(
            right_states
        )
        while (
            cross_rank := self._ranks.get(tail + head, _NO_MERGE_RANK)
        ) >= left_rank or cross_rank > right_rank:
            if left_rank > right_rank:
                right_rank, head, _ = next(right_states)
            elif left_rank == _NO_MERGE_RANK:
                return True
            else:
                left_rank, _, tail = next(left_states)
        return False

    def _merges_of(self, token: int) -> tuple[tuple[int, bytes, bytes], ...]:
        """Return a token's merge history as (next merge rank, first part, last part) states.

        The history is empty if BPE merges can never produce the token.
        """
        parts = [bytes([byte]) for byte in self._tokens[token]]
        states = []
        while len(parts) > 1:
            merge_ranks = [
                self._ranks.get(first + second, _NO_MERGE_RANK)
                for first, second in pairwise(parts)
            ]
            if (rank := min(merge_ranks)) == _NO_MERGE_RANK:
                return ()
            states.append((rank, parts[0], parts[-1]))
            merge_idx = merge_ranks.index(rank)
            parts[merge_idx : merge_idx + 2] = [self._tokens[rank]]
        return (*states, (_NO_MERGE_RANK, parts[0], parts[0]))


class Codec:
    """Worker-side encoding, decoding and editing of Arrow batches."""

    def __init__(self, tokens: list[bytes]):
        self._table = PrefixTable(tokens)
        self._tokens = pa.array([*tokens, b""], pa.binary())
        self._memo = WordTokenCache(
            lambda words: [self._encode_text(word) for word in words]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        bounds = _find_word_boundaries(data, offsets)
        return self._memo.encode(
            pa.ListArray.from_arrays(
                np.searchsorted(bounds, offsets), from_byte_buffer(data, bounds)
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        data, offsets = self._spell(ids.flatten())
        return from_byte_buffer(data, offsets[list_offsets(ids)])

    def edit(self, ids: pa.ListArray, *edits: pa.Array) -> pa.ListArray:
        rows = zip(ids, *(column.to_pylist() for column in edits))
        return pa.array(
            [self._edit(old_ids.values, *edit) for old_ids, *edit in rows],
            TOKEN_IDS_TYPE,
        )

    def _edit(
        self, ids: pa.Array, start: int | None, end: int | None, replacement: str
    ) -> np.ndarray:
        data, token_starts = self._spell(ids)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        start, end = (
            len(data) if pos is None else char_offsets.take(pos, mode="clip")
            for pos in (start, end)
        )
        end = max(start, end)

        # A word boundary stays valid if the edit changes neither its space nor the two preceding bytes.
        bounds = _find_word_boundaries(data, np.array([0, len(data)]))
        left = bounds[bounds < start].max(initial=0)
        right = bounds[bounds >= end + 2].min(initial=len(data))
        edited_bytes = (
            data[left:start].tobytes()
            + replacement.encode()
            + data[end:right].tobytes()
        )
        new_ids = np.array(
            self._encode_text(edited_bytes.decode(errors="replace")), np.int32
        )
        start_idx, end_idx = np.searchsorted(token_starts, [left, right])
        old_ids = ids.fill_null(_NO_TOKEN).to_numpy()
        return np.concatenate([old_ids[:start_idx], new_ids, old_ids[end_idx:]])

    def _encode_text(self, text: str) -> list[int]:
        return [
            token
            for piece in pretokenize(text)
            for token in self._table.encode(piece.encode())
        ]

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Viewed as unsigned, every out-of-range ID clamps to the empty token at the end of the vocabulary.
        clamped_ids = np.minimum(
            ids.fill_null(_NO_TOKEN).to_numpy().view(np.uint32), len(self._tokens) - 1
        )
        return to_byte_buffer(self._tokens.take(clamped_ids))


def pretokenize(text: str) -> list[str]:
    """Split text into ``SPLIT_PATTERN`` matches, classifying letters and digits as the tokenizer libraries do.

    ``regex`` is fast but uses a newer Unicode version, so it only handles text without recently assigned characters.
    """
    if text.isascii() or "Cn" not in map(unicodedata.category, text):
        return _QUICK_SPLIT.findall(text)
    return [piece for piece, _ in _TOKENIZER_SPLIT.pre_tokenize_str(text)]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no piece crosses: text boundaries and spaces not preceded by whitespace."""
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev_bytes = data[spaces - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~np.isin(data[spaces - 2], _WIDE_SPACE_BYTES)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _ids() -> Column:
    return F.coalesce(F.col("ids").cast("array<int>"), F.array())


@lru_cache(maxsize=1)
def _load_codec(definition: bytes) -> Codec:
    tokens = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, definition.splitlines())
    }
    return Codec([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])
