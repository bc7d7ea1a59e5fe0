"""Test the feed validator against Python's JSON parser. The malformed response bodies are synthetic."""

import json
import random
import re
from datetime import datetime

import numpy as np
import pytest

from parcelbook.quality.sources import erp_feed_audit
from parcelbook.sources.feeds import MARKINGS, POSITIONS, get_accepted_elements
from tests.records import ts, marking, position, make_response, values


def cast_value(value, sql_type):
    """Cast a JSON value to the given SQL type, raising ValueError if it is not valid for that type."""
    if sql_type in ("int", "bigint"):
        limit = 2 ** (31 if sql_type == "int" else 63)
        if type(value) is int and -limit <= value < limit:
            return value
    elif sql_type == "float":
        if type(value) in (int, float):
            with np.errstate(over="ignore"):
                return float(np.float32(float(value)))
    elif type(value) is str:
        if sql_type == "string":
            return value
        if match := re.fullmatch(
            r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", value, re.ASCII
        ):
            return datetime(*map(int, match.groups()))
    raise ValueError(value)


def classify_body(body, feed):
    """Return a response body's validation outcome and parsed elements, with None for each invalid element."""

    def parse_element(item):
        try:
            return tuple(
                (
                    feed.table.defaults.get(column)
                    if item[key] is None and key in feed.nullable
                    else cast_value(item[key], feed.table.columns[column])
                )
                for key, column in feed.keys.items()
            )
        except (KeyError, TypeError, ValueError):
            return None

    if body is None:
        return "no_body", None
    try:
        parsed = json.loads(body, parse_constant=int)
    except ValueError:
        return "invalid_json", None
    if not isinstance(parsed, list):
        return "not_array", None
    elements = [parse_element(item) for item in parsed]
    return (
        "empty" if not elements else "bad_element" if None in elements else "accepted"
    ), elements


def make_edge_case_bodies(valid_record: dict) -> list:
    valid_json = json.dumps(valid_record, ensure_ascii=False)
    literals = ["null", "true", "0", "-0", "1.0", "1e2", "1E-2", "0.1", "1e39"]
    literals += ["2147483647", "2147483648", "-2147483648"]
    literals += [
        "9223372036854775807",
        "9223372036854775808",
        "1" * 50,
        "0." + "3" * 50,
        "01",
        "+1",
        "1.",
        ".5",
        "0x1",
    ]
    literals += [
        "NaN",
        "Infinity",
        "-Infinity",
        '"NaN"',
        '"7"',
        '""',
        "'x'",
        "[]",
        "[1]",
        "{}",
        '{"a":1,"a":2}',
    ]
    literals += ['"a\nb"', '"a\tb"', r'"a\qb"', r'"\u12"', '"null"', "nul"]
    literals += [r'"\u0416\ud83d\udce6 \" \\ \/ \u0022"']
    literals += [
        '"2021-3-5 1:2:3"',
        '"2020-02-29 23:59:59"',
        '"2021-02-29 00:00:00"',
        '"2021-01-01 24:00:00"',
    ]
    literals += [
        '"2021-01-01 00:00:60"',
        '"2021-01-01T00:00:00"',
        '"2021-01-01"',
        '" 2021-01-01 00:00:00"',
    ]
    literals += [
        r'"2021-01-01 00:00:00\n"',
        '"2021-01-01 00:00:00.5"',
        '"0000-01-01 00:00:00"',
        '"21-01-01 00:00:00"',
    ]
    literals += [
        '"0001-01-01 00:00:00"',
        '"1582-10-10 00:00:00"',
        '"2021-03-28 02:30:00"',
        '"٢٠٢١-01-01 00:00:00"',
    ]

    bodies = [None, "", " ", "[]", " [ ]\r\n", "[", "]", "[,]", "<html>"]
    bodies += [valid_json, f"[{valid_json},]", f"[{valid_json}] x", f"[{valid_json}]]"]
    bodies += [
        f"[{valid_json}][{valid_json}]",
        f"[{valid_json}],[{valid_json}]",
        f"\ufeff[{valid_json}]",
        f"[{valid_json}] // note",
        f"[[{valid_json}]]",
    ]
    bodies += [
        json.dumps([valid_json]),
        json.dumps([valid_record, valid_json]).replace('\\"', "\\u0022"),
        json.dumps(f"[{valid_json}]"),
    ]
    bodies += [
        json.dumps([valid_record, valid_record], indent=2),
        f"[{valid_json}]".replace('"id"', r'"\u0069d"'),
        f"[{valid_json}]\0",
    ]
    bodies += [f"[{valid_json}]"[:length] for length in range(1, len(valid_json), 7)]
    for literal in literals:
        bodies += [
            literal,
            f"[{valid_json},{literal},{valid_json}]",
            f'[{valid_json[:-1]},"extra":{literal}}}]',
        ]
        for key in valid_record:
            bodies += [
                f'[{valid_json[:-1]},"{key}":{literal}}}]',
                f'[{{"{key}":{literal},{valid_json[1:]}]',
            ]
    for key in valid_record:
        bodies.append(
            json.dumps(
                [
                    valid_record,
                    {
                        name.swapcase() if name == key else name: valid_record[name]
                        for name in valid_record
                    },
                ]
            )
        )

    rng = random.Random(1)
    valid_body = f"[{valid_json},{valid_json}]"
    for _ in range(1500):
        offset = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:offset]
            + rng.choice(["", *'"\\{}[],: 0-e.\n'])
            + valid_body[offset + rng.randrange(2) :]
        )
    return bodies


@pytest.mark.parametrize(
    "feed, sound", [(POSITIONS, position(1)), (MARKINGS, marking(1))]
)
def test_validation_outcomes_and_values_match_strict_json_parser(
    spark, land, landing, feed, sound
):
    bodies = make_edge_case_bodies(sound)
    land(
        **{
            f"{feed.table.name}_feed": [
                make_response(response_id, body)
                for response_id, body in enumerate(bodies)
            ]
        }
    )
    audit = {
        row.response_id: row[2:]
        for row in erp_feed_audit(spark, land.location).collect()
    }
    accepted = {}
    accepted_df = get_accepted_elements(landing.responses(feed), feed)
    for response_id, _, *element in values(
        accepted_df, "response_id", "place", *feed.keys.values()
    ):
        accepted.setdefault(response_id, []).append(tuple(element))

    mismatches = []
    for response_id, body in enumerate(bodies):
        outcome, elements = classify_body(body, feed)
        counts = (
            (None, None) if elements is None else (len(elements), elements.count(None))
        )
        first_invalid_position = (
            elements.index(None) + 1 if outcome == "bad_element" else None
        )
        expected = (outcome, *counts, first_invalid_position), (
            elements if outcome == "accepted" else None
        )
        if (audit[response_id], accepted.get(response_id)) != expected:
            mismatches.append(
                (body, audit[response_id], accepted.get(response_id), expected)
            )
    assert not mismatches


def test_null_labels_get_defaults_and_empty_strings_are_preserved(land, landing):
    record = marking(
        5, country=None, color="", weight=None, updatedDate="2021-3-5 1:2:3"
    )
    land(erp_marking_feed=[make_response(1, [record])])
    elements_df = get_accepted_elements(landing.responses(MARKINGS), MARKINGS)
    assert values(elements_df, "country", "color", "weight", "last_date") == [
        ("-1", "", None, ts("2021-03-05 01:02:03"))
    ]
