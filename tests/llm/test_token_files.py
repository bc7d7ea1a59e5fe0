import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from parcelbook.llm.queries import (
    WORD_TOKENIZER,
    token_file_digests,
    resolve_tokenizer_path,
)
from parcelbook.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, make_df

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_encode(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_per_word_encoding_matches_reference_and_offsets_are_contiguous_across_parts(
    spark, corpus, documents, settings
):
    with settings(NO_COALESCE_SETTINGS):
        rows = sorted(
            token_file_digests(spark, corpus).collect(), key=lambda row: row.start
        )
    doc_ids, texts = zip(*documents)
    checksums = [
        (len(ids), zlib.crc32(np.array(ids, "<u4")))
        for ids in reference_encode(WORD_TOKENIZER, texts, 2)
    ]
    assert to_multiset(
        (row.doc_id, (row.n_tokens, row.ids_crc32)) for row in rows
    ) == to_multiset(zip(doc_ids, checksums))
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()


@pytest.mark.parametrize("end_id, id_type", [(50256, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped_without_spark(
    spark, tmp_path, settings, end_id, id_type
):
    output_dir = tmp_path / "token files"
    docs_df = make_df(spark, reversed([*enumerate(EDGE_CASE_TEXTS)]))
    with settings(NO_COALESCE_SETTINGS):
        write_token_files(
            docs_df,
            str(output_dir),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            end_id,
        )
    expected = reference_encode("byte_bpe_50k.json", EDGE_CASE_TEXTS, end_id)

    actual = []
    for part in pq.read_table(output_dir / "manifest").sort_by("part").to_pylist():
        assert part["base"] == sum(map(len, actual))
        tokens = np.memmap(output_dir / "parts" / f"{part['name']}.tokens", id_type)
        offsets = np.memmap(output_dir / "parts" / f"{part['name']}.offsets", "<u8")
        actual += [
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
    assert actual == expected

    (output_dir / "parts" / "000000-lost-attempt.tokens").write_bytes(b"half a file")
    assert [
        row.ids
        for row in read_token_files(spark, str(output_dir)).sort("start").collect()
    ] == expected
    with pytest.raises(AnalysisException):
        write_token_files(
            docs_df,
            str(output_dir),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            end_id,
        )
