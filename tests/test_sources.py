"""Test landing zone, database and HTTP sources. Derby is embedded in the test JVM, and files stub the endpoints."""

import io
import re
from dataclasses import replace
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import duckdb
import pytest
from pyspark.sql import functions as F

from parcelbook.catalog import WB
from parcelbook.jobs.loads import initialise
from parcelbook.operators.conform import SchemaMismatchError
from parcelbook.sources.feeds import FEEDS
from parcelbook.sources.http import make_downloader
from parcelbook.sources.landing import Landing
from tests.records import ts, claim, header, line, make_response, values

EDGE_CASE_TEXT = "Я📦 'q' \"q\"\r\n" * 4000 + "  "


@pytest.fixture
def fresh_landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "fresh"))


def test_header_columns_are_mapped_by_position(land, landing, spark, tmp_path):
    land(wb_order=[header(1)])
    headers_df = landing.captures(WB.orders)
    renamed_df = headers_df.toDF(*[f"c{i}" for i in range(9)], "captured_at")
    renamed_df.withColumn("extra", F.lit("ignored")).write.parquet(
        f"{tmp_path}/wide/wb_order.parquet"
    )
    renamed_df.drop("c8").write.parquet(f"{tmp_path}/narrow/wb_order.parquet")

    assert (
        Landing(spark, f"{tmp_path}/wide").captures(WB.orders).first().asDict()
        == headers_df.first().asDict()
    )
    with pytest.raises(SchemaMismatchError):
        Landing(spark, f"{tmp_path}/narrow").captures(WB.orders)


def test_response_bodies_at_or_after_cursor_round_trip_unchanged(
    land, landing, fresh_landing
):
    bodies = ["", EDGE_CASE_TEXT, "not json", "[]", "[]"]
    before_cursor = make_response(9, "[]", requested_since="2021-03-14 23:59:59")
    land(
        erp_position_feed=[
            before_cursor,
            *[
                make_response(i, body, requested_since="2021-03-15")
                for i, body in enumerate(bodies)
            ],
        ]
    )
    for feed in FEEDS:
        fresh_landing.land_responses(feed, landing.responses(feed))
    actual = values(
        fresh_landing.all_responses(ts("2021-03-15")), "feed", "response_id", "body"
    )
    assert actual == [("positions", *response) for response in enumerate(bodies)]


def make_fact_row(id: int, order_number: str):
    return (
        str(id),
        order_number,
        "",
        ts("2021-03-28 02:30"),
        None,
        2,
        -1,
        2**62,
        0.1,
        -0.5,
        3e38,
        -1,
        ts("2022-01-01"),
    )


def make_http_response(status_code: int, body: bytes, charset: str = "utf-8"):
    headers = Message()
    headers["Content-Type"] = f"application/json; charset={charset}"
    if status_code == 200:
        return addinfourl(io.BytesIO(body), headers, "url", status_code)
    return HTTPError("url", status_code, "error", headers, io.BytesIO(body))


@pytest.mark.parametrize(
    "answers, expected",
    [
        (
            [
                URLError("refused"),
                make_http_response(503, b"busy"),
                make_http_response(200, "ёж".encode("cp1251"), "cp1251"),
            ],
            ("ёж", None),
        ),
        (
            [
                make_http_response(500, b"a"),
                make_http_response(429, b"b"),
                make_http_response(502, b"gateway"),
            ],
            ("gateway", "http_502"),
        ),
        ([make_http_response(404, b"gone")], ("gone", "http_404")),
        ([make_http_response(200, b'["\xff"]')], ('["\\xff"]', "undecodable")),
        ([TimeoutError()] * 3, (None, "no_answer")),
    ],
)
def test_downloader_retries_only_transient_failures(answers, expected):
    def fake_urlopen(url, timeout):
        if isinstance(answers[0], Exception):
            raise answers.pop(0)
        return answers.pop(0)

    assert make_downloader(pause=0, open_url=fake_urlopen)("url") == expected
    assert not answers
