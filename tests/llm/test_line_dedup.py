import random
from collections import Counter

import pytest

from parcelbook.llm.line_dedup import LineIndex
from parcelbook.llm.queries import kept_line_digests
from parcelbook.sql import load_sql
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import to_multiset, make_df, plan, sha256, write_tables


def test_edge_case_and_sample_documents_match_reference_sql(spark, corpus):
    assert_matches_sql(
        kept_line_digests(spark, corpus),
        connect_duckdb(corpus),
        load_sql("kept_line_digests"),
    )


def test_drops_lines_found_in_ten_documents_but_not_nine(spark, tmp_path):
    variants = ["Menü", " MENü\t", "menü\r", "\vmenü\f"]
    docs = [
        (doc_id, f"{variants[doc_id % 4]}\nnine\n\nnine\nown {doc_id}\n")
        for doc_id in range(9)
    ]
    docs += [
        docs[0],
        (9, "menü\nMenü"),
        (10, "MENÜ"),
        (11, None),
        (12, "menü\nx\n" * 20_000),
    ]
    expected = [
        (doc_id, 6, 1, sha256(f"nine\n\nnine\nown {doc_id}\n"))
        for doc_id in [*range(9), 0]
    ]
    expected += [
        (9, 2, 2, sha256("")),
        (10, 1, 0, sha256("MENÜ")),
        (11, 1, 0, sha256("")),
    ]
    expected += [(12, 40_001, 20_000, sha256("x\n" * 20_000))]
    result_df = kept_line_digests(spark, write_tables(tmp_path, documents=docs))
    assert to_multiset(result_df) == to_multiset(expected) and "Python" not in plan(
        result_df
    )


def test_incremental_dedup_uses_cumulative_counts_and_compacts_runs(
    spark, tmp_path, settings
):
    rng = random.Random(2)
    doc_counts = Counter()
    runs_per_level = []
    with settings({"spark.sql.shuffle.partitions": "2"}):
        for batch_id in range(4):
            doc_lines = [
                [f"line {rng.randrange(25)}" for _ in range(4)] for _ in range(6)
            ]
            doc_counts.update(line for lines in doc_lines for line in set(lines))
            docs_df = make_df(
                spark,
                [
                    (6 * batch_id + i, "\n".join(lines))
                    for i, lines in enumerate(doc_lines)
                ],
            )

            index = LineIndex(
                spark, str(tmp_path / "it's an index"), min_documents=3, fan_in=2
            )
            cleaned = (
                index.ingest(docs_df, batch_id)
                .sort("doc_id")
                .select("text", "_cuts")
                .collect()
            )
            assert cleaned == [
                ("\n".join(line for line in lines if doc_counts[line] < 3), "mine")
                for lines in doc_lines
            ]
            runs_per_level.append([len(level) for level in index.levels()])
        assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1]]

        index.add(index.lines(docs_df), 3)
        assert index.frequent().count() == sum(
            count >= 3 for count in doc_counts.values()
        )

        index.add(
            index.lines(
                make_df(spark, [(99, f"{doc_counts.most_common(1)[0][0]}\nbrand new")])
            ),
            4,
        )
        assert (
            spark.read.parquet(f"{index.location}/{index.levels()[0][0]}").count() == 1
        )
        assert "Exchange" not in plan(
            index.frequent()
        ) and not spark.catalog.listTables(pattern="run_*")
    with pytest.raises(ValueError, match="counted for"):
        LineIndex(spark, index.location, min_documents=4).frequent()
