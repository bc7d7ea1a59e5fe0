"""Test the generic DataFrame operators against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from parcelbook.catalog import FACT, MARKING, TableSpec
from parcelbook.operators import itemsets
from parcelbook.operators.combine import inline_rows
from parcelbook.operators.components import connected_components
from parcelbook.operators.conform import (
    SchemaMismatchError,
    rename_by_position,
    conform_to_schema,
)
from parcelbook.operators.latest import get_latest_by_key
from parcelbook.operators.ordered import GROUP_LIMIT_SETTING, OrderedGroups, as_of_join
from tests.records import values

MANY_RANGES_SETTINGS = {
    GROUP_LIMIT_SETTING: "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_bigint_df(spark, column_names, rows):
    return inline_rows(spark, dict.fromkeys(column_names.split(), "bigint"), rows)


def test_get_latest_by_key_keeps_entire_latest_row_and_breaks_ties_by_greater_row(
    spark,
):
    writes = [(1, 1, "z", 9.0), (1, 2, None, None)]
    writes += [(None, 5, "a", 1.0), (None, 5, "a", float("nan")), (None, 5, None, 2.0)]
    changelog_df = inline_rows(
        spark,
        {"key": "bigint", "seq": "bigint", "text": "string", "value": "double"},
        writes * 2,
    )
    assert (
        str(values(get_latest_by_key(changelog_df, ["key"], ["seq"])))
        == "[(None, 5, 'a', nan), (1, 2, None, None)]"
    )


def test_rename_by_position_maps_columns_and_rejects_schema_mismatch(spark):
    df = make_bigint_df(spark, "b a c", [(1, 2, 3)])
    assert rename_by_position(df, ["a", "b"], ignore_extra=True).first().asDict() == {
        "a": 1,
        "b": 2,
    }
    for column_names in (["a", "b"], ["a", "b", "c", "d"], ["a", "a", "b"]):
        with pytest.raises(SchemaMismatchError):
            rename_by_position(df, column_names)


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    schema = dict.fromkeys(["id", "type_id", "customer_id"], "bigint") | {
        "color": "string",
        "end_date": "date",
    }
    spec = TableSpec(
        "target", schema, version=None, defaults={**FACT.defaults, **MARKING.defaults}
    )
    assert values(
        conform_to_schema(
            make_bigint_df(spark, "customer_id id", [(None, 1), (5, 2)]), spec
        )
    ) == [
        (1, -1, None, "-1", None),
        (2, -1, 5, "-1", None),
    ]
    for column_names in ("type_id customer_id", "id unheard_of"):
        with pytest.raises(SchemaMismatchError):
            conform_to_schema(make_bigint_df(spark, column_names, [(1, 2)]), spec)


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "one group"])
def test_ordered_groups_compute_window_functions_across_range_partitions(
    spark, settings, keys
):
    rng = random.Random(2)
    sparse_values = [None] * 30 + [-3, 5]
    rows = [
        (rng.choice([1, 1, None, rng.randrange(99)]), time, rng.choice(sparse_values))
        for time in range(400)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if keys else 0].append(row)
    expected = []
    for group in groups.values():
        for index, row in enumerate(group):
            prior_values = [value for _, _, value in group[:index] if value is not None]
            next_time = group[index + 1][1] if index + 1 < len(group) else None
            expected.append(
                (
                    *row,
                    prior_values[-1] if prior_values else None,
                    next_time,
                    sum(prior_values),
                    index + 1,
                )
            )

    with settings(MANY_RANGES_SETTINGS):
        ordered = OrderedGroups.of(
            make_bigint_df(spark, "key time value", rng.sample(rows, len(rows))),
            keys,
            ["time"],
        )
        assert (
            ordered.crowded.groupBy("_range").count().agg(F.max("count")).first()[0]
            < 70
        )
        ordered = ordered.with_previous("previous", F.col("value")).with_next(
            "next", F.col("time")
        )
        result = (
            ordered.with_sum_before("sum", F.col("value"))
            .with_row_number("place")
            .rows()
            .collect()
        )
    assert Counter(map(tuple, result)) == Counter(expected)


def test_as_of_join_matches_latest_record_at_or_before_row_time(spark, settings):
    rng = random.Random(3)
    left_rows = [
        (rng.choice([1, 1, 1, 2, n, None]), rng.randrange(40), n) for n in range(200)
    ]
    right_rows = [
        (rng.choice([1, 1, 1, 2, n, None]), rng.randrange(40), n) for n in range(50)
    ]
    expected = [
        (
            key,
            time,
            id,
            max(
                (
                    r[1:]
                    for r in right_rows
                    if key is not None and r[0] == key and r[1] <= time
                ),
                default=None,
            ),
        )
        for key, time, id in left_rows
    ]
    with settings(MANY_RANGES_SETTINGS):
        left_df = make_bigint_df(spark, "key time id", left_rows)
        right_df = make_bigint_df(spark, "key since tie", right_rows)
        joined_rows = as_of_join(
            left_df, right_df, ["key"], ["time", "id"], ["since", "tie"], "match"
        ).collect()
    assert Counter(
        (*row[:3], row.match and row.match[1:]) for row in joined_rows
    ) == Counter(expected)


def collect_frequent_itemsets(spark, baskets, *args):
    items_df = make_bigint_df(
        spark,
        "basket item",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    itemset_rows = itemsets.frequent_sets(items_df, *args).collect()
    return sorted(
        (tuple(sorted(entry.item for entry in row["items"])), row.baskets)
        for row in itemset_rows
    )


@pytest.mark.parametrize("min_baskets, max_size", [(1, 2), (3, 2), (5, 4)])
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, min_baskets, max_size
):
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", 4)
    rng = random.Random(4)
    baskets = [
        rng.sample(range(22), rng.choice([1, 2, 3, 4, 5, 9, 14])) for _ in range(45)
    ] + [list(range(22))]
    counts = Counter(
        itemset
        for b in baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(sorted(b), size)
    )
    expected = sorted(entry for entry in counts.items() if entry[1] >= min_baskets)
    assert max(len(itemset) for itemset, _ in expected) == max_size
    assert (
        collect_frequent_itemsets(spark, baskets, min_baskets, max_size, 4) == expected
    )


def test_large_baskets_are_counted_without_enumerating_combinations(spark):
    """Every item is frequent, and each large basket contains 800 million item pairs."""
    all_items = list(range(40_000))
    pairs = [all_items[start : start + 2] for start in range(0, len(all_items), 2)]
    assert collect_frequent_itemsets(spark, [all_items, all_items, *pairs], 3, 3) == [
        (tuple(pair), 3) for pair in pairs
    ]


@pytest.mark.parametrize("edges_per_batch", ["2", "10000"])
def test_connected_components_handles_long_chain_star_cycle_and_isolated_node(
    spark, settings, edges_per_batch
):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(550, leaf) for leaf in range(500, 600)],
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
    ]
    nodes = [*chain, *range(500, 600), 1, 2, 3, -7]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}):
        components_df = connected_components(
            make_bigint_df(spark, "n", [[node] for node in nodes]),
            make_bigint_df(spark, "x y", edges),
        )
    expected = [range(-7, -6), range(1, 4), range(100, 400), range(500, 600)]
    assert values(components_df) == [
        (node, members[0], len(members)) for members in expected for node in members
    ]
