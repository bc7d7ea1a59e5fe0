"""Conform a batch to a table schema: map columns, fill defaults, cast types and flag invalid rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import BLANK_KEY, TableSpec
from parcelbook.functions.keys import unsigned_hash_key

# Optional batch column. Rows where it is non-null are quarantined.
REJECTION_COLUMN = "rejection"
REJECTION_FIELDS = {"reason": "string", "record": "string"}

# Optional lineage column identifying a row's source records. It is only retained in quarantine.
ORIGIN_COLUMN = "origin"

_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class SchemaMismatchError(ValueError):
    """Raised when a batch's columns do not match the target schema."""


def rename_by_position(
    df: DataFrame, names: Sequence[str], *, ignore_extra: bool = False
) -> DataFrame:
    """Rename the columns of ``df`` to ``names`` by position."""
    num_columns = len(df.columns)
    if num_columns < len(names) or (num_columns > len(names) and not ignore_extra):
        raise SchemaMismatchError(
            f"{num_columns} columns cannot be bound to {list(names)}"
        )
    if len(set(names)) < len(names):
        raise SchemaMismatchError(f"a column is listed twice in {list(names)}")
    extra_cols = [f"_extra_{i}" for i in range(len(names), num_columns)]
    return df.toDF(*names, *extra_cols).drop(*extra_cols)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reorder and cast columns to the table's schema, matching them by name.

    Missing columns are filled with their default, or null if they have none. Explicit nulls stay null.
    """
    input_cols = df.columns
    metadata_cols = [
        name for name in (REJECTION_COLUMN, ORIGIN_COLUMN) if name in input_cols
    ]
    if unknown := [
        name for name in input_cols if name not in (*spec.columns, *metadata_cols)
    ]:
        raise SchemaMismatchError(f"{spec.name} has no columns {unknown}")
    if missing := [
        name
        for name in spec.never_null
        if name not in input_cols and name not in spec.defaults
    ]:
        raise SchemaMismatchError(f"{spec.name} requires the columns {missing}")
    if defaults := {
        name: F.lit(spec.defaults.get(name))
        for name in spec.columns
        if name not in input_cols
    }:
        df = df.withColumns(defaults)
    return cast_columns(df, spec.columns, *metadata_cols)


def cast_columns(
    df: DataFrame, columns: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Select ``columns`` cast to the given SQL types, followed by ``passthrough_cols`` unchanged."""
    casts = [
        f"CAST(`{name}` AS {sql_type}) AS `{name}`"
        for name, sql_type in columns.items()
    ]
    return df.selectExpr(*casts, *passthrough_cols)


def null_column_names(names: Iterable[str]) -> Column:
    """Return the comma-separated names of the null columns among ``names``, or null if there are none."""
    return matching_condition_names({name: f"`{name}` IS NULL" for name in names})


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names whose SQL condition is true, or null if there are none."""
    case_exprs = "".join(
        f", CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return F.expr(f"nullif(concat_ws(','{case_exprs}), '')")


def row_to_json(names: Iterable[str]) -> Column:
    """Serialize the named columns as a JSON object, including nulls, for manual repair."""
    return F.to_json(F.struct(*names), _RECORD_JSON_OPTIONS)


def rejection_struct(reason: Column, record_cols: Iterable[str]) -> Column:
    """Build the struct stored in the rejection column."""
    return F.struct(reason.alias("reason"), row_to_json(record_cols).alias("record"))


def fill_blank_keys(
    df: DataFrame, spec: TableSpec, *, only_incomplete: bool = False
) -> DataFrame:
    """Replace blank keys with a hash of the table's ``key_parts``.

    With ``only_incomplete``, only fill the keys of rows that will be rejected because of a null.
    """
    if not spec.key_parts:
        return df
    [key] = spec.key
    needs_key = F.col(key) == BLANK_KEY
    if only_incomplete:
        needs_key &= F.expr(
            " OR ".join(
                f"`{name}` IS NULL" for name in (*spec.key_parts, *spec.never_null)
            )
        )
    return conform_to_schema(df, spec).withColumn(
        key, F.when(needs_key, unsigned_hash_key(*spec.key_parts)).otherwise(F.col(key))
    )


def _is_complete(spec: TableSpec) -> Column:
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in spec.never_null) or "true"
    )


def mark_rejections(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform a batch and flag rows that violate not-null constraints, preserving existing rejections."""
    reason = F.concat(F.lit("null: "), null_column_names(spec.never_null))
    rejection_cols = [REJECTION_COLUMN] if REJECTION_COLUMN in df.columns else []
    record_cols = [
        *spec.columns,
        *([ORIGIN_COLUMN] if ORIGIN_COLUMN in df.columns else []),
    ]
    null_rejection = F.when(~_is_complete(spec), rejection_struct(reason, record_cols))
    return (
        conform_to_schema(df, spec)
        .withColumn(REJECTION_COLUMN, F.coalesce(*rejection_cols, null_rejection))
        .drop(ORIGIN_COLUMN)
    )


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the conformed rows that are not already rejected and satisfy the table's not-null constraints."""
    if REJECTION_COLUMN in df.columns:
        df = df.where(F.col(REJECTION_COLUMN).isNull()).drop(REJECTION_COLUMN)
    return conform_to_schema(df.drop(ORIGIN_COLUMN), spec).where(_is_complete(spec))
