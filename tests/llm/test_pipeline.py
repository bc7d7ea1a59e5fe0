import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelbook.llm import queries
from parcelbook.storage.scratch import materialize
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    to_multiset,
    make_df,
    make_edge_case_documents,
    plan,
    generate_text,
    sha256,
    write_tables,
)

EXPECTED_SCHEMAS = {
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int, virtual_slot int",
    queries.token_file_digests: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.kept_line_digests: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "spans string",
    queries.bpe_round_trips: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.benchmark_overlaps: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
}


@pytest.fixture
def empty(tmp_path):
    return write_tables(tmp_path, documents=[], pages=[], benchmark=[], embeddings=[])


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty, query):
    result_df = query(spark, empty)
    assert (
        result_df.collect() == []
        and ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    )


def test_repartitions_single_file_input_and_skips_shuffle_for_many_files(
    spark, corpus, documents, tmp_path
):
    repartitioned_df = queries.read_documents(spark, corpus).select("doc_id", "text")
    assert (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )

    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    multi_file_df = queries.read_documents(spark, str(tmp_path))
    assert "Exchange" not in plan(multi_file_df) and to_multiset(
        multi_file_df
    ) == to_multiset(documents)


def test_pipeline_handles_empty_corpus(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, tmp_path):
    xb_syllables = ("жу", "ли", "но", "та")
    benchmark_text = generate_text(1, 40)
    original_text = generate_text(2, 2000)
    clean_texts = {
        doc_id: (
            generate_text(doc_id + 10, 80, xb_syllables)
            if doc_id % 2
            else generate_text(doc_id + 10, 80)
        )
        for doc_id in range(30)
    }
    docs = [
        (doc_id, f"{text}\nlomi banner", "xb" if doc_id % 2 else "xa")
        for doc_id, text in clean_texts.items()
    ]
    docs += [
        (30, None, "xa"),
        (31, "404 !", "xa"),
        (32, original_text, "xa"),
        (33, original_text + " more", None),
    ]
    docs += [(34, f"{generate_text(3, 100)} {benchmark_text}", "xa"), docs[0]]
    data_dir = write_tables(tmp_path, documents=docs, benchmark=[(1, benchmark_text)])

    df, dropped_ids = (
        spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
            "n_chars", F.lit(0).cast("bigint")
        ),
        [],
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, df, data_dir))
        assert output_df.dtypes == df.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in to_multiset(df.select("doc_id"))
                - to_multiset(output_df.select("doc_id"))
            )
        )
        df = output_df
    assert dropped_ids == [[30, 31], [], [0, 33], [34]]

    encoded_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, df, data_dir)
    expected = [
        (doc_id, len(text), sha256(text))
        for doc_id, text in (clean_texts | {32: original_text}).items()
    ]
    assert to_multiset(
        encoded_df.select("doc_id", "n_chars", "decoded_sha256")
    ) == to_multiset(expected)
    assert all(
        row[name] == "mine" for row in df.collect() for name in COLLIDING_COLUMN_NAMES
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_sample):
    docs_df = make_df(spark, [(*row, "xa") for row in make_edge_case_documents()])
    row_counts = [
        len(stage(spark, docs_df, small_sample).collect())
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    assert row_counts == [14, 20, 14, 20, 20]


def test_pipeline_retains_most_sample_documents(spark, small_sample):
    encoded = (
        corpus_pipeline.run(spark, small_sample)
        .select("doc_id", "decoded_sha256")
        .toPandas()
    )
    assert (
        0.8
        < len(encoded) / pq.read_metadata(f"{small_sample}/documents.parquet").num_rows
        < 1
    )
    assert encoded.doc_id.is_unique and encoded.decoded_sha256.is_unique
