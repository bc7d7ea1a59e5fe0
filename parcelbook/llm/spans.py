"""Span replacement that runs in time linear in the text length, regardless of the number of spans."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.workers import make_batch_udf


def replace_spans(
    spark: SparkSession, text: Column | str, spans: Column | str, replacement: str
) -> Column:
    """Replace each span with ``replacement``, merging overlapping spans. Null text stays null.

    Spans have a ``start`` and an exclusive ``end`` in code points, and must be sorted by start. This runs
    in Python because Spark's ``substr`` scans from the start of the text to find each code point.
    """

    def replace_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                (
                    replacement.join(_split_around_spans(text, row_spans))
                    if text and row_spans
                    else text
                )
                for text, row_spans in rows
            ],
            pa.string(),
        )

    return make_batch_udf(spark, replace_batch_spans, "string")(
        F.make_valid_utf8(text), spans
    )


def _split_around_spans(text: str, spans: list[dict]) -> list[str]:
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return [*segments, text[cursor:]]
