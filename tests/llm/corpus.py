"""Small test tables and helpers for the corpus operators. All text here is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two Words",
    "12 345 -- !!",
    "it's THEY'RE we'll 'tis",
    "  padded \t with \r\n all \v kinds \f of   space  \n",
    "no\u00a0break \u00a0 and\u2003em \u2003 x\u0085 \u3000 y \u2028 z \x1c \x00 end",
    "Éé ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 \u0301 \u212a ſ",
    "Привет, мир! 你好，世界。 مرحبا 👩‍👩‍👧 𝒳 ²½",
    "<|endoftext|> inside <|startoftext|>text",
    "a" * 3000,
]

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Column names the operators add or use internally, which may collide with columns of an input table.
COLLIDING_COLUMN_NAMES = """
    host path rule verdict target _winner _record shard slot size virtual_slot position record ids start tie
    n_lines n_dropped _cuts document batch lang_pred score label secrets n_words n_hit hit_spans contaminated
    fingerprint rank _rank component_id part id vector row a.b
    """.split()


def table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and appending the colliding columns."""
    schema_columns = {
        column: pa.array([row[i] if i < len(row) else None for row in rows], dtype)
        for i, (column, dtype) in enumerate(SCHEMAS[name].items())
    }
    return pa.table(
        schema_columns
        | {
            column: pa.array(["mine"] * len(rows), pa.string())
            for column in COLLIDING_COLUMN_NAMES
        }
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(name, list(rows))).coalesce(3)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(table(name, list(rows)), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=[*SCHEMAS[name]]
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ba", "lo", "mi", "ter", "su", "an", "qui", "é"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return the edge-case texts plus a very long text, a duplicate row, and duplicate, null and negative IDs."""
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)])]
    return [
        *rows,
        rows[5],
        (4, "another text of id four"),
        (None, "no id"),
        (None, None),
        (-3, "one"),
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
