"""Store a tokenized corpus as flat integer files that a trainer can memory-map.

A location contains a Parquet ``manifest`` with one row per part, and three little-endian files per
part under ``parts``:

- ``<name>.tokens``: the token ids, as unsigned integers of ``id_bytes`` bytes (2 or 4);
- ``<name>.offsets``: each document's start offset plus the final end offset, as unsigned 64-bit integers;
- ``<name>.documents``: the document ids as signed 64-bit integers, omitting nulls, which sort last.

A part's ``base`` is the total ``tokens`` of all preceding parts. Each task attempt writes under a
unique name, and the manifest lists only attempts that Spark accepted, so a lost executor at worst
leaves orphan files that are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelbook.llm.columns import sanitize_text
from parcelbook.llm.word_memo import TOKEN_IDS_TYPE, SLICE_BYTES, WordTokenCache
from parcelbook.llm.workers import (
    from_byte_buffer,
    list_offsets,
    ship_library,
    iter_slices,
)
from parcelbook.storage.files import Folder

_FILE_KINDS = ("tokens", "offsets", "documents")
_PART_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "name": pa.string(),
        "documents": pa.int64(),
        "tokens": pa.int64(),
    }
)
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str | Path,
    eos_id: int,
    by_word: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids in ascending order of the integer ``doc_id``.

    Null text is treated as empty. Null ids sort last, and ties are broken by a hash of the text.
    Other columns are ignored. ``location`` must not already contain a manifest.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it. Each distinct word is
    then tokenized once, which gives the same ids about ten times faster.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(eos_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else 4
    )
    broadcast_definition = spark.sparkContext.broadcast(definition)
    parts_uri = Folder(spark, f"{location}/parts").uri

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            if len(batch)
            for rows in iter_slices(batch, SLICE_BYTES)
        )
        if (first := next(chunks, None)) is not None:
            encode = _build_encoder(broadcast_definition.value, by_word)
            yield _write_part(
                chain([first], chunks), parts_uri, encode, eos_id, id_bytes
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("tie")]
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    sorted_df = (
        texts.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    parts = sorted_df.mapInArrow(
        write_part, "part int, name string, documents bigint, tokens bigint"
    )

    # There is only one row per partition, so an unpartitioned window is safe.
    base = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts.withColumns({"base": base, "id_bytes": F.lit(id_bytes)}).write.parquet(
        f"{location}/manifest"
    )


def read_token_files(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    With ``packed``, ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
    """
    ship_library(spark)
    parts_uri = Folder(spark, f"{location}/parts").uri
    manifest = spark.read.parquet(f"{location}/manifest")

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(parts_uri, part, packed)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read_parts, schema)


@lru_cache(maxsize=1)
def _build_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if by_word:
        cache = WordTokenCache(encode)
        return lambda texts: cache.encode(pc.ascii_split_whitespace(texts))
    return lambda texts: pa.concat_arrays(
        [
            pa.array(encode(texts[rows].to_pylist()), TOKEN_IDS_TYPE)
            for rows in iter_slices(texts, 1 << 18)
        ]
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_part(
    batches: Iterator[pa.RecordBatch],
    parts_uri: str,
    encode: Callable[[pa.Array], pa.ListArray],
    eos_id: int,
    id_bytes: int,
) -> pa.RecordBatch:
    filesystem, path = _resolve_filesystem(parts_uri)
    filesystem.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    part = {
        "part": partition_id,
        "name": f"{partition_id:06d}-{uuid.uuid4().hex}",
        "documents": 0,
        "tokens": 0,
    }
    with ExitStack() as stack:
        tokens, offsets, documents = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{part['name']}.{kind}")
            )
            for kind in _FILE_KINDS
        )
        offsets.write(bytes(8))
        for batch in batches:
            ids = encode(batch["text"])
            end_offsets = list_offsets(ids)[1:].astype(np.int64)
            tokens.write(
                np.insert(
                    ids.flatten().to_numpy().astype(f"<u{id_bytes}"),
                    end_offsets,
                    eos_id,
                )
            )
            offsets.write(
                (part["tokens"] + end_offsets + np.arange(1, len(batch) + 1)).astype(
                    "<u8"
                )
            )
            documents.write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            part["documents"] += len(batch)
            part["tokens"] += int(end_offsets[-1]) + len(batch)
    return pa.RecordBatch.from_pylist([part], _PART_SCHEMA)


def _read_part(parts_uri: str, part: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    """Read one part in batches, memory-mapping local files and using range reads on object stores."""
    filesystem, path = _resolve_filesystem(parts_uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with ExitStack() as stack:
        tokens, offsets, documents = (
            stack.enter_context(open_file(f"{path}/{part['name']}.{kind}"))
            for kind in _FILE_KINDS
        )
        offsets = np.frombuffer(offsets.read_buffer(), "<u8").astype(np.int64)
        doc_ids = pa.array(np.frombuffer(documents.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [doc_ids, pa.nulls(part["documents"] - len(doc_ids), pa.int64())]
        )

        start = 0
        while start < part["documents"]:
            end = min(
                np.searchsorted(offsets, offsets[start] + _TOKENS_PER_READ),
                part["documents"],
            )
            batch_offsets = offsets[start : end + 1] - offsets[start]
            tokens.seek(offsets[start] * part["id_bytes"])
            ids = np.frombuffer(
                tokens.read_buffer(batch_offsets[-1] * part["id_bytes"]),
                f"<u{part['id_bytes']}",
            )
            if packed:
                ids = from_byte_buffer(ids.astype("<u4"), 4 * batch_offsets)
            else:
                ids = pa.ListArray.from_arrays(batch_offsets, ids.astype(np.int32))
            columns = [
                doc_ids[start:end],
                part["base"] + offsets[start:end],
                np.diff(batch_offsets),
                ids,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
            start = end
