"""The landing zone: append-only storage for all raw data extracted from the sources.

It holds one Parquet file or directory per source, named ``<source>.parquet``. A marketplace row is a
snapshot of one record, with its extraction time in ``captured_at``; a feed row is one HTTP
response. Extract jobs write here, and both batch and streaming loads read from here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import (
    MARKETPLACE_BY_TABLE,
    OZON_ORDER_RETURN,
    TableSpec,
    columns_to_ddl,
)
from parcelbook.functions.time import timestamp_ntz_lit, truncate_to_month
from parcelbook.operators.combine import inline_rows, union_all
from parcelbook.operators.conform import rename_by_position, cast_columns
from parcelbook.sources.feeds import FEEDS, RESPONSE_COLUMNS, Feed
from parcelbook.storage.files import Folder

_STATUS_EDITS_PATH = "type_order_edit.parquet"
STATUS_EDIT_COLUMNS = {
    "write_seq": "bigint",
    "id": "bigint",
    "status_name": "string",
    "customer_status": "string",
    "src": "string",
}

_FAILED_REQUESTS_DIR = "failed_requests"
FAILED_REQUEST_COLUMNS = {**RESPONSE_COLUMNS, "name": "string", "failure": "string"}

# The only source that orders its columns differently from its staging table.
_RETURN_COLUMNS = ("id", "good_id", "market_price", "order_id", "quantity", "return_id")


def source_columns(spec: TableSpec) -> dict[str, str]:
    """Return the schema of a staging table's marketplace source, where amounts are doubles."""
    names = (
        _RETURN_COLUMNS
        if spec is OZON_ORDER_RETURN
        else [name for name in spec.columns if name != spec.version]
    )
    return {name: spec.columns[name].replace("float", "double") for name in names}


def capture_columns(spec: TableSpec) -> dict[str, str]:
    return {**source_columns(spec), "captured_at": "timestamp_ntz"}


def build_capture_spec(spec: TableSpec) -> TableSpec:
    """Build a table spec for captured source rows that keeps the latest capture per id."""
    return TableSpec(spec.name, capture_columns(spec), version="captured_at")


def apply_capture_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename and cast source columns by position, ignoring extra columns and failing if there are too few.

    ``captured_at`` is added at ingestion rather than by the source, so it is matched by name.
    """
    reordered_df = df.selectExpr("captured_at", "* EXCEPT (captured_at)")
    renamed_df = rename_by_position(
        reordered_df, ["captured_at", *source_columns(spec)], ignore_extra=True
    )
    return cast_columns(renamed_df, capture_columns(spec))


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    location: str
    landed_before: datetime | None = None

    def before(self, cutoff: datetime | None) -> Landing:
        """Return a point-in-time view of the data landed before ``cutoff``, or of all data if it is ``None``."""
        return replace(self, landed_before=cutoff)

    def path(self, source: TableSpec | Feed) -> str:
        name = f"{source.table.name}_feed" if isinstance(source, Feed) else source.name
        return f"{self.location}/{name}.parquet"

    def captures(self, spec: TableSpec) -> DataFrame:
        """Read all captured source rows for a marketplace staging table, including duplicates.

        Order headers are extracted with all columns, under their source names, and are matched by
        position. Order lines and returns are extracted with an explicit column list and are matched by name.
        """
        if spec is MARKETPLACE_BY_TABLE[spec].orders:
            df = apply_capture_schema(self.spark.read.parquet(self.path(spec)), spec)
        else:
            df = self.spark.read.schema(columns_to_ddl(capture_columns(spec))).parquet(
                self.path(spec)
            )
        return self._visible(df, "captured_at")

    def responses(
        self,
        feed: Feed,
        *,
        fetched_since: datetime | None = None,
        requested_since: datetime | None = None,
    ) -> DataFrame:
        """Read a feed's landed responses, one complete body per row."""
        df = self.spark.read.schema(columns_to_ddl(RESPONSE_COLUMNS)).parquet(
            self.path(feed)
        )
        if fetched_since:
            df = df.where(F.col("fetched_at") >= timestamp_ntz_lit(fetched_since))
        if requested_since:
            df = df.where(
                F.col("requested_since") >= timestamp_ntz_lit(requested_since)
            )
            if "cursor_month" in df.columns:
                df = df.where(
                    F.col("cursor_month")
                    >= truncate_to_month(timestamp_ntz_lit(requested_since))
                )
        return self._visible(df, "fetched_at").select(*RESPONSE_COLUMNS)

    def all_responses(self, requested_since: datetime | None = None) -> DataFrame:
        """Union both feeds' responses with cursors at or after ``requested_since``, adding a ``feed`` column."""
        return union_all(
            self.responses(feed, requested_since=requested_since).select(
                F.lit(feed.name).alias("feed"), "*"
            )
            for feed in FEEDS
        )

    def status_edits(self) -> DataFrame:
        """Read manual edits to the status lookup table, or an empty DataFrame if there are none."""
        return self._optional(_STATUS_EDITS_PATH, STATUS_EDIT_COLUMNS)

    def failed_requests(self, feed: Feed) -> DataFrame:
        """Read a feed's failed requests, with the installation ``name``, ``failure`` code and any response body."""
        return self._optional(
            f"{_FAILED_REQUESTS_DIR}/{feed.name}", FAILED_REQUEST_COLUMNS
        )

    def stream(
        self, source: TableSpec | Feed, bytes_per_batch: str | None = None
    ) -> DataFrame:
        """Stream a source's files as they land. The path is a glob, so the stream can start before any exist."""
        columns = (
            RESPONSE_COLUMNS if isinstance(source, Feed) else capture_columns(source)
        )
        reader = self.spark.readStream.schema(columns_to_ddl(columns)).option(
            "recursiveFileLookup", True
        )
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        return reader.parquet(f"{self.path(source)}*")

    def land_captures(self, spec: TableSpec, df: DataFrame) -> None:
        apply_capture_schema(df, spec).write.mode("append").parquet(self.path(spec))

    def land_responses(self, feed: Feed, responses: DataFrame) -> None:
        """Append responses, partitioned by cursor month and rebalanced to avoid small files."""
        df = responses.select(
            *RESPONSE_COLUMNS,
            truncate_to_month("requested_since").alias("cursor_month"),
        )
        df.hint("rebalance", "cursor_month").write.mode("append").partitionBy(
            "cursor_month"
        ).parquet(self.path(feed))

    def log_failed_requests(self, feed: Feed, failed_df: DataFrame) -> None:
        path = f"{self.location}/{_FAILED_REQUESTS_DIR}/{feed.name}"
        failed_df.select(*FAILED_REQUEST_COLUMNS).write.mode("append").parquet(path)

    def land_status_edits(self, edits: DataFrame) -> None:
        edits.select(*STATUS_EDIT_COLUMNS).write.mode("append").parquet(
            f"{self.location}/{_STATUS_EDITS_PATH}"
        )

    def _optional(self, name: str, columns: dict[str, str]) -> DataFrame:
        if not Folder(self.spark, self.location).exists(name):
            return inline_rows(self.spark, columns)
        return self.spark.read.schema(columns_to_ddl(columns)).parquet(
            f"{self.location}/{name}"
        )

    def _visible(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        return (
            df.where(F.col(timestamp_column) < timestamp_ntz_lit(self.landed_before))
            if self.landed_before
            else df
        )
