import random
import re

import pytest
import xxhash

from parcelbook.llm.queries import simhash_groups
from parcelbook.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from parcelbook.operators.combine import inline_rows
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    make_df,
    generate_text,
    write_tables,
)


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def groups(fingerprints, edges):
    components = {fp: {fp} for fp in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_near_duplicate_chain(count):
    """Yield texts that each differ from the previous one by one word, so the first and last are dissimilar."""
    words = generate_text(4, 400).split()
    for i in range(0, 4 * count, 4):
        yield " ".join(words)
        words[i] = f"new{i}"


def test_components_match_brute_force(spark, documents, tmp_path):
    docs = [*documents, *enumerate(make_near_duplicate_chain(40), start=500)]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = groups(fingerprints, find_pairs_within_distance(fingerprints, 4))

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in component and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(components[fp]))
        for doc_id, fp in doc_fingerprints
    ]
    assert to_multiset(
        simhash_groups(spark, write_tables(tmp_path, documents=docs))
    ) == to_multiset(expected)
    assert any(
        (a ^ b).bit_count() > 4
        for a, component in components.items()
        for b in component
    )


@pytest.mark.parametrize(
    "distance, key_bytes, block_size",
    [(4, 1, 1024), (4, 2, 16), (4, 4, 8), (7, 3, 50), (1, None, 9)],
)
def test_edges_preserve_components_across_key_and_block_sizes(
    spark, settings, distance, key_bytes, block_size
):
    rng = random.Random(distance)
    cluster_centre = rng.getrandbits(64)
    fingerprints = {
        cluster_centre ^ (rng.getrandbits(24) & rng.getrandbits(24)) for _ in range(300)
    }
    for num_flips in list(range(1, 9)) * 30:
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << 8 * byte_index + rng.randrange(8)
                for byte_index in rng.sample(range(8), num_flips)
            ),
        }

    fingerprints_df = inline_rows(
        spark,
        {"fingerprint": "bigint"},
        [[(fp + 2**63) % 2**64 - 2**63] for fp in fingerprints],
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        signed_edges = build_fingerprint_edges(
            fingerprints_df, distance, key_bytes, block_size
        ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_keeps_exactly_one_row_per_component(spark):
    text = generate_text(5, 2000)
    other_text = generate_text(6, 50)
    null_id_text = generate_text(7, 50)
    docs = [
        (3, text + " more"),
        (2, text),
        (2, text),
        (None, text),
        (2, other_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs += [
        (8, None),
        (9, " "),
        *[(doc_id, text.replace("a", "A")) for doc_id in range(10, 40)],
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, docs))
    assert to_multiset(deduplicated_df) == to_multiset(
        make_df(spark, [(2, text), (2, other_text), (None, null_id_text), (8, None)])
    )
