"""HTTP requests to the ERP system's endpoints, run on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen
from urllib.response import addinfourl

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.functions.time import timestamp_ntz_lit

# Takes a URL and returns (response body, failure code); either may be None.
Downloader = Callable[[str], tuple[str | None, str | None]]

# A worker flushes its buffered responses once their bodies total this many characters.
MAX_BUFFERED_CHARS = 2**20


def make_downloader(
    timeout: float = 60,
    attempts: int = 3,
    pause: float = 1,
    open_url: Callable = urlopen,
) -> Downloader:
    """Build a ``Downloader`` that reports failures as ``no_answer``, ``undecodable`` or ``http_<status>``.

    Connection failures, server errors and HTTP 429 responses are retried with exponential backoff.
    """

    def read_response(response: addinfourl) -> tuple[bytes, str]:
        with response:
            return response.read(), response.headers.get_content_charset() or "utf-8"

    def try_download(url: str) -> tuple[str | None, str | None, bool]:
        failure, retryable = None, False
        try:
            try:
                content, charset = read_response(open_url(url, timeout=timeout))
            except HTTPError as error:
                # If kept past this block, the error would form a reference cycle with its traceback and retain the body.
                failure, retryable = (
                    f"http_{error.code}",
                    error.code == 429 or error.code >= 500,
                )
                content, charset = read_response(error)
        except (OSError, HTTPException) as error:
            return (
                None,
                "no_answer",
                not isinstance(getattr(error, "reason", None), FileNotFoundError),
            )
        try:
            return (
                content.decode(charset).removeprefix("\N{BYTE ORDER MARK}"),
                failure,
                retryable,
            )
        except (UnicodeError, LookupError):
            return (
                content.decode(errors="backslashreplace"),
                failure or "undecodable",
                retryable,
            )

    def download(url: str) -> tuple[str | None, str | None]:
        for attempt in range(attempts):
            time.sleep(pause * (2**attempt // 2))
            body, failure, retryable = try_download(url)
            if not retryable:
                break
        return body, failure

    return download


def fetch_responses(
    requests: DataFrame, feed_name: str, fetched_at: datetime, download: Downloader
) -> DataFrame:
    """Fetch a feed's changes from ERP installations, returning a ``body`` and ``failure`` per request.

    Each request has the installation's ``name`` and ``base_url``, and the cursor as ``requested_since``. The
    response id is a hash of the name, cursor and fetch time, so it is stable across task retries.
    """
    cursor = F.replace(
        F.url_encode(F.col("requested_since").cast("string")), F.lit("+"), F.lit("%20")
    )
    url = F.concat(
        F.rtrim("base_url", F.lit("/")), F.lit(f"/{feed_name}?date="), cursor
    )
    response_id = F.shiftrightunsigned(
        F.xxhash64("name", "requested_since", timestamp_ntz_lit(fetched_at)), 1
    )
    partitioned_df = requests.repartition(
        requests.sparkSession.sparkContext.defaultParallelism, "name", "requested_since"
    )
    prepared_df = partitioned_df.withColumns(
        {
            "response_id": response_id,
            "fetched_at": timestamp_ntz_lit(fetched_at),
            "url": url,
        }
    )
    prepared_df = prepared_df.select(
        "response_id", "fetched_at", "requested_since", "name", "url"
    )
    schema = (
        prepared_df.drop("url").schema.add("body", "string").add("failure", "string")
    )
    return prepared_df.mapInArrow(partial(_download_batches, download), schema)


def _download_batches(
    download: Downloader, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Download each ``url`` and replace it with ``body`` and ``failure``, yielding chunks to limit memory use."""
    for batch in batches:
        urls, responses, buffered_chars = batch.column("url"), [], 0
        for num_fetched, url in enumerate(urls, start=1):
            responses.append(download(url.as_py()))
            buffered_chars += len(responses[-1][0] or "")
            if buffered_chars >= MAX_BUFFERED_CHARS or num_fetched == len(urls):
                chunk = batch.drop_columns("url").take(
                    list(range(num_fetched - len(responses), num_fetched))
                )
                result_arrays = [
                    pa.array(column, urls.type) for column in zip(*responses)
                ]
                responses, buffered_chars = [], 0
                yield pa.record_batch(
                    [*chunk.columns, *result_arrays],
                    names=[*chunk.schema.names, "body", "failure"],
                )
