from datetime import date

from parcelbook.functions.keys import return_key, sale_key
from parcelbook.functions.time import (
    timestamp_diff,
    truncate_to_month,
    calendar_months_between,
    truncate_to_second,
)
from parcelbook.operators.combine import inline_rows
from parcelbook.periods import HISTORY_START, next_cursor, first_of_month
from tests.records import ts

KEY_PART_COLUMNS = {
    "number": "string",
    "posting": "string",
    "good": "bigint",
    "claim": "string",
}


def test_hash_keys_match_known_values_above_signed_int64_range(spark):
    df = inline_rows(
        spark,
        KEY_PART_COLUMNS,
        [("W1", "P1", 100, None), ("Я", "P1", 100, None), ("O1", "Q1", 100, "9")],
    )
    keys = df.select(
        sale_key("number", "posting", "good"), return_key(*KEY_PART_COLUMNS)
    ).collect()
    assert [tuple(row) for row in keys[:2]] == [
        ("15692150488193552907", None),
        ("16458808823537746054", None),
    ]
    assert keys[2][1] == "12117015216224331442"


def test_hash_keys_avoid_concatenation_collisions(spark):
    key_parts = [
        ("ab", "c", 1, ""),
        ("a", "bc", 1, ""),
        ("ab ", "c", 1, ""),
        ("AB", "c", 1, ""),
        ("abc", "", 1, ""),
    ]
    assert (
        inline_rows(spark, KEY_PART_COLUMNS, key_parts)
        .select(sale_key("number", "posting", "good"))
        .distinct()
        .count()
        == 5
    )


def test_truncate_to_second_rounds_down_before_epoch_and_in_dst_gap(spark):
    timestamps = [
        ts("1969-12-31 23:59:59.5"),
        ts("2021-03-28 02:30:00.999999"),
        ts("9999-12-31 23:59:59.999999"),
    ]
    df = inline_rows(
        spark,
        {"time": "timestamp_ntz"},
        [[timestamp] for timestamp in [*timestamps, None]],
    )
    truncated = [row[0] for row in df.select(truncate_to_second("time")).collect()]
    assert truncated == [
        *[timestamp.replace(microsecond=0) for timestamp in timestamps],
        None,
    ]


def test_time_differences_are_calendar_based_and_ignore_session_time_zone(spark):
    schema = {"start": "timestamp_ntz", "end": "timestamp_ntz"}
    df = inline_rows(spark, schema, [(ts("2021-03-28 02:30"), ts("2021-04-01 02:30"))])
    result_df = df.select(
        timestamp_diff("HOUR", "start", "end"),
        calendar_months_between("end", "start"),
        truncate_to_month("start"),
    )
    assert tuple(result_df.first()) == (96, -1, date(2021, 3, 1))


def test_next_cursor_looks_back_one_month_clamped_to_history_start():
    assert first_of_month(date(2021, 12, 31), 1) == ts("2022-01-01")
    assert next_cursor(ts("2022-01-01 03:00")) == ts("2021-12-01")
    assert next_cursor(ts("2020-01-15")) == HISTORY_START
