import re

import numpy as np

from parcelbook.llm import decontamination
from parcelbook.llm.decontamination import NgramIndex, decontaminate, find_contamination
from parcelbook.llm.queries import benchmark_overlaps
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    make_df,
    generate_text,
    read_rows,
    sha256,
    write_tables,
)

PASSAGE = generate_text(1, 20).split()
BENCHMARK_ITEMS = [
    (9, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[:13])),
    (11, "Short item"),
    (11, "short ITEM"),
    (12, "?!"),
]
BENCHMARK_ITEMS += [(13, None), (None, "nameless")]
CONTAMINATED_TEXTS = [
    f"é {', '.join(PASSAGE[:14])}; {generate_text(2, 266)}",
    f"{' '.join(PASSAGE[:14])} {generate_text(2, 267)}",
    " ".join(PASSAGE[:12]),
    " ".join(PASSAGE[12:]) + " short",
    "item, a SHORT_item; and nameless",
]


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_overlaps(docs, items):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        hit_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions = hit_positions.union(range(start, start + length))
                    matched_ids = matched_ids | item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_overlaps_match_brute_force(spark, documents, small_sample, tmp_path):
    docs = [*enumerate(CONTAMINATED_TEXTS), *documents]
    items = read_rows(small_sample, "benchmark") + BENCHMARK_ITEMS
    expected = list(compute_expected_overlaps(docs, items))
    assert to_multiset(
        benchmark_overlaps(
            spark, write_tables(tmp_path, documents=docs, benchmark=items)
        )
    ) == to_multiset(expected)
    hand_computed = [
        (281, 14, 2, False),
        (281, 14, 2, False),
        (12, 0, 0, False),
        (9, 0, 0, False),
        (6, 3, 1, True),
    ]
    assert [(*row[1:4], row[5]) for row in expected[:5]] == hand_computed


def test_result_is_unchanged_when_benchmark_exceeds_broadcast_limit(spark):
    docs_df = make_df(spark, enumerate([*CONTAMINATED_TEXTS, None]))
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, "benchmark")
    assert to_multiset(
        find_contamination(docs_df, benchmark_df, max_broadcast_bytes=100)
    ) == to_multiset(find_contamination(docs_df, benchmark_df))


def test_drops_documents_at_five_percent_overlap_and_spans_on_any_match(spark):
    texts = [
        f"short item {generate_text(3, 38)}",
        f"é: Short, item! {generate_text(3, 38)}",
        "clean",
        None,
    ]
    docs_df = make_df(spark, enumerate(texts))
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, "benchmark")
    assert to_multiset(decontaminate(docs_df, benchmark_df)) == to_multiset(
        docs_df.where("doc_id > 0")
    )
    cleaned_texts = [
        f" {generate_text(3, 38)}",
        f"é: ! {generate_text(3, 38)}",
        "clean",
        None,
    ]
    assert to_multiset(decontaminate(docs_df, benchmark_df, "spans")) == to_multiset(
        make_df(spark, enumerate(cleaned_texts))
    )
    assert to_multiset(decontaminate(docs_df, benchmark_df.limit(0))) == to_multiset(
        docs_df
    )


def test_verification_rejects_hash_collisions(monkeypatch):
    monkeypatch.setattr(decontamination.xxhash, "xxh3_64_intdigest", len)
    index = NgramIndex([("1", b"red fox"), ("2", b"old cat")], 13)
    assert list(index.occurrences(b"the old cat ran".split(), np.array([0, 4]))) == [
        (0, range(1, 3), {"2"})
    ]
