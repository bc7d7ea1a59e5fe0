"""Schemas, parsing and response validation for the ERP system's two JSON feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import ERP_MARKING, ERP_POSITION, TableSpec
from parcelbook.functions.strict_json import (
    parse_object_array,
    is_valid_json,
    cast_variant,
)
from parcelbook.operators.conform import REJECTION_COLUMN, rejection_struct

RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "requested_since": "timestamp_ntz",
    "body": "string",
}

# Ordering columns for elements with the same id: the one that sorts last was sent most recently.
ARRIVAL_ORDER = ("fetched_at", "response_id", "place")


@dataclass(frozen=True, eq=False)
class Feed:
    """An ERP endpoint and its staging table.

    ``keys`` maps JSON keys to column names. Every element must contain all of these keys, with values
    that match the column types. Only the ``nullable`` keys may be JSON null.
    """

    name: str
    table: TableSpec
    keys: Mapping[str, str]
    nullable: tuple[str, ...]


POSITIONS = Feed(
    "positions",
    ERP_POSITION,
    keys={
        "id": "id",
        "goodId": "good_id",
        "count": "quantity",
        "totalPrice": "total_price",
        "lastDate": "last_date",
    },
    nullable=("goodId", "totalPrice"),
)
MARKINGS = Feed(
    "markings",
    ERP_MARKING,
    keys={
        "id": "id",
        "weight": "weight",
        "typeName": "type_name",
        "typeCode": "type_code",
        "country": "country",
        "season": "season",
        "color": "color",
        "createdDate": "create_date",
        "updatedDate": "last_date",
    },
    nullable=("weight", "country", "season", "color"),
)
FEEDS = (POSITIONS, MARKINGS)
FEED_BY_TABLE = {feed.table: feed for feed in FEEDS}


def validate_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add a typed ``elements`` array, with invalid elements set to null, and a validation ``outcome``.

    The outcome is ``no_body``, ``invalid_json``, ``not_array``, ``empty``, ``bad_element`` or
    ``accepted``. Valid bodies are parsed once; only rejected ones are reparsed to determine the reason.
    """

    def cast_element(raw: Column) -> Column:
        types = feed.table.columns
        return F.struct(
            *[
                cast_variant(raw[key], types[name]).alias(name)
                for key, name in feed.keys.items()
            ]
        )

    def null_if_invalid(raw: Column, element: Column) -> Column:
        def is_valid_field(key: str) -> Column:
            has_value = element[feed.keys[key]].isNotNull()
            return (
                has_value | F.is_variant_null(raw[key])
                if key in feed.nullable
                else has_value
            )

        return F.when(reduce(and_, map(is_valid_field, feed.keys)), element)

    body, elements = F.col("body"), F.col("elements")
    outcome = (
        F.when(body.isNull(), "no_body")
        .when(F.array_size(elements) == 0, "empty")
        .when(F.forall(elements, lambda element: element.isNotNull()), "accepted")
        .when(~is_valid_json(body), "invalid_json")
        .when(elements.isNull(), "not_array")
        .otherwise("bad_element")
    )

    # JSON compresses so well that a few small files can take minutes to parse, so repartition across all cores.
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if len(responses.inputFiles()) < parallelism:
        responses = responses.repartition(parallelism, "response_id")
    return (
        responses.withColumn("_raw", parse_object_array(body, list(feed.keys)))
        .withColumn(
            "elements",
            F.zip_with("_raw", F.transform("_raw", cast_element), null_if_invalid),
        )
        .withColumn("outcome", outcome)
        .drop("_raw")
    )


def explode_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per element of each accepted response, and one flagged row per rejected response.

    A single invalid element rejects the whole response. Null labels are filled with the table's defaults.
    """
    outcome = F.col("outcome")
    rejection = F.when(
        ~outcome.isin("accepted", "empty"), rejection_struct(outcome, RESPONSE_COLUMNS)
    )
    placeholder = F.when(outcome != "empty", F.array(F.lit(None)))

    # Embed the rejection in the exploded array to block predicate pushdown. A filter on a top-level
    # column would be pushed below the projection, and every body would be reparsed to evaluate it.
    items = F.arrays_zip(
        F.when(outcome == "accepted", F.col("elements"))
        .otherwise(placeholder)
        .alias("element"),
        F.array(rejection).alias(REJECTION_COLUMN),
    )
    return (
        validate_responses(responses, feed)
        .select("fetched_at", "response_id", F.posexplode(items).alias("place", "item"))
        .select("item.element.*", *ARRIVAL_ORDER, f"item.{REJECTION_COLUMN}")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(default))
                for name, default in feed.table.defaults.items()
            }
        )
    )


def get_accepted_elements(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed elements of all accepted responses, with their ``ARRIVAL_ORDER`` columns."""
    return (
        explode_responses(responses, feed)
        .where(F.col(REJECTION_COLUMN).isNull())
        .drop(REJECTION_COLUMN)
    )
