"""Strict JSON reading with built-in expressions.

On its own ``from_json`` is too forgiving for a feed that has to be validated: it ignores text
after the first value, coerces between strings and numbers, and gives null both for a missing key
and for a JSON null. Reading values as variants keeps their JSON type and tells those cases apart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A time such as 2021-03-05 01:02:03; the fields after the year may lack their leading zero.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"

# The escapes that stand for a backslash or a quotation mark inside a JSON string.
_QUOTE_ESCAPES = r'\\(\\|"|u0022)'


def _parse_with_sentinel(
    text: Column, schema: str, seal_json: str, read_seal: Callable[[Column], Column]
) -> Column:
    """Parse ``[text, seal]``; null unless ``text`` is exactly one value and all of it fits ``schema``.

    The seal holds a hash of the text. The parser finds it in second place only if it has consumed
    the whole text as a single value.
    """
    seal = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.format_string(f",{seal_json}]}}", seal)
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flawed"}
    parsed = F.from_json(wrapped, f"pair array<{schema}>, flawed string", options)

    def is_whole(result: Column) -> Column:
        return result["flawed"].isNull() & (read_seal(F.get(result["pair"], 1)) == seal)

    return F.get(F.filter(F.array(parsed), is_whole), 0)["pair"]


def is_valid_json(text: Column) -> Column:
    """Whether ``text`` is one strictly valid JSON value and nothing more."""
    return _parse_with_sentinel(text, "string", '"%s"', lambda seal: seal).isNotNull()


def parse_object_array(text: Column, keys: Sequence[str]) -> Column:
    """The elements of a JSON array as structs of variants, or null if ``text`` is no valid array.

    A field is null where the element lacks the key or is no object. Keys are matched with their
    case, others are ignored, and the last value of a repeated key counts.
    """
    schema = f"array<{_object_schema(keys, 'variant')}>"
    at_once = _parse_with_sentinel(
        text, schema, '[{"_seal":"%s"}]', lambda seal: F.get(seal, 0)["_seal"]
    )
    return F.coalesce(F.get(at_once, 0), _parse_per_element(text, keys))


def _object_schema(keys: Sequence[str], sql_type: str) -> str:
    return (
        "struct<" + "".join(f"`{key}`: {sql_type}, " for key in keys) + "_seal: string>"
    )


def _parse_per_element(text: Column, keys: Sequence[str]) -> Column:
    """The slow way, for arrays in which some element is no object or some value makes no variant."""
    # Without its escaped quotes, an element that is a string cannot pass for an object.
    defused = F.regexp_replace(text, _QUOTE_ESCAPES, "_")
    items = F.get(
        _parse_with_sentinel(
            defused, "array<string>", '["%s"]', lambda seal: F.get(seal, 0)
        ),
        0,
    )

    def parsed(sql_type: str) -> Column:
        return F.transform(
            items,
            lambda item: F.from_json(
                item, _object_schema(keys, sql_type), _STRICT_JSON_OPTIONS
            ),
        )

    def last_values(variants: Column, texts: Column) -> Column:
        """A nested object that repeats a key makes no variant, and would leave an earlier value standing."""

        def last(key: str) -> Column:
            nested = texts[key].rlike(r"^[\[{]") & ~texts[key].eqNullSafe(
                variants[key].cast("string")
            )
            return F.when(nested, None).otherwise(variants[key]).alias(key)

        return F.struct(*map(last, [*keys, "_seal"]))

    return F.zip_with(parsed("variant"), parsed("string"), last_values)


def cast_variant(value: Column, sql_type: str) -> Column:
    """A variant as ``sql_type``, or null if its JSON type or its range does not fit."""
    json_type = F.schema_of_variant(value)
    if sql_type in ("int", "bigint"):
        return F.when(json_type == "BIGINT", F.try_variant_get(value, "$", sql_type))
    if sql_type in ("float", "double"):
        is_number = F.substring_index(json_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
        return F.when(is_number, F.try_variant_get(value, "$", "double").cast(sql_type))
    text = F.try_variant_get(value, "$", "string")
    if sql_type == "string":
        return F.when(json_type == "STRING", text)
    if sql_type == "timestamp_ntz":
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(sql_type))
    raise ValueError(f"JSON has no value of type {sql_type}")
