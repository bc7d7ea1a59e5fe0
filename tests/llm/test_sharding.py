import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcelbook.llm.queries import document_shards
from parcelbook.llm.sharding import Sharder, rebalance_slots, with_shard_positions
from parcelbook.operators.ordered import GROUP_LIMIT_SETTING
from tests.llm.corpus import to_multiset, make_df, generate_text, write_tables


def assert_contiguous_positions(assignments, position_col):
    assert all(
        sorted(rows[position_col]) == list(range(len(rows)))
        for _, rows in assignments.groupby("shard")
    )


def test_assigns_each_edge_case_row_exactly_one_position(spark, corpus, documents):
    result_df = document_shards(spark, corpus)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert to_multiset(
        result_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == to_multiset(expected)
    assert_contiguous_positions(result_df.toPandas(), "slot")


def test_colocates_duplicates_but_spreads_hot_key_across_shards(
    spark, tmp_path, settings
):
    texts = [generate_text(0, 20)] * 1000 + [
        generate_text(1 + i // 2, 20) for i in range(2000)
    ]
    with settings({GROUP_LIMIT_SETTING: "50"}):
        assignments = document_shards(
            spark, write_tables(tmp_path, documents=enumerate(texts))
        ).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.01 * sizes.min()
    assert sorted(assignments.groupby("text_crc32").shard.nunique()) == [1] * 1000 + [8]
    assert_contiguous_positions(assignments, "slot")


def test_adding_shard_moves_proportional_share_and_keeps_old_versions_readable(
    spark, tmp_path
):
    docs_df = make_df(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(3000)]
    )
    sharder = Sharder(spark, str(tmp_path / "maps"))
    with pytest.raises(LookupError):
        sharder.assign(docs_df)
    map_v1 = sharder.rebalance(docs_df, 8)
    map_v2 = sharder.rebalance(docs_df, 9)

    reopened = Sharder(spark, str(tmp_path / "maps"))
    assert (reopened.slot_map(1), reopened.slot_map(), map_v2.version) == (
        map_v1,
        map_v2,
        2,
    )
    target_shards = reopened.moves(docs_df, since=1).select("shard").toPandas().shard
    assert 0.1 < len(target_shards) / 3000 < 0.13 and (target_shards == 8).mean() > 0.95

    reopened.write(docs_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(stored_df.select("doc_id", "shard")) == to_multiset(
        reopened.assign(docs_df).select("doc_id", "shard")
    )
    assignments = (
        with_shard_positions(stored_df, ["lang"])
        .select("shard", "position", "record")
        .toPandas()
    )
    assert_contiguous_positions(assignments, "position")
    assert set(assignments.record) == {"mine"}


@given(
    st.lists(st.tuples(st.integers(-1, 9), st.integers(0, 1000)), min_size=1),
    st.integers(1, 9),
)
def test_shard_load_exceeds_mean_by_at_most_largest_slot(slots, num_shards):
    slot_to_shard, slot_bytes = np.array(slots).T
    loads = np.bincount(
        rebalance_slots(slot_to_shard.tolist(), slot_bytes, num_shards),
        slot_bytes,
        num_shards,
    )
    assert len(loads) == num_shards and loads.max() <= loads.mean() + slot_bytes.max()
