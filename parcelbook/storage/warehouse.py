"""A warehouse with staging and core table layers under one root location."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import CORE_TABLES, STAGING_TABLES, TableSpec
from parcelbook.operators.combine import inline_rows, union_all
from parcelbook.session import run_concurrently
from parcelbook.storage.files import VersionedDocument
from parcelbook.storage.scratch import scratch_path
from parcelbook.storage.table import Table

_DESCRIBE_COLUMNS = {
    "layer": "string",
    "table_name": "string",
    "ordinal": "int",
    "column_name": "string",
    "is_key": "boolean",
    "is_version": "boolean",
}


class NotStaged(RuntimeError):
    """Raised when a load starts before its upstream staging loads have finished."""


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    location: str
    staging_layer: str = "stg"
    core_layer: str = "dwh"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space for replays and dry runs."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def layer_of(self, spec: TableSpec) -> str:
        return self.staging_layer if spec in STAGING_TABLES else self.core_layer

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, f"{self.location}/{self.layer_of(spec)}/{spec.name}", spec
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create_tables(self) -> None:
        """Create any staging and core tables that do not exist yet."""
        run_concurrently(
            self.spark,
            [self.table(spec).create for spec in (*STAGING_TABLES, *CORE_TABLES)],
        )

    def progress(self, job: str) -> VersionedDocument:
        """Return the document that persists a job's cursor or other state between runs."""
        return VersionedDocument(
            self.spark, f"{self.location}/{self.staging_layer}/_progress/{job}"
        )

    @contextmanager
    def staging(self, source: str, load_time: datetime | None = None) -> Iterator[None]:
        """Mark a source's staging load as unfinished until the block succeeds."""
        status_doc = self.progress(f"staged_{source.lower()}")
        status_doc.write({"load_time": load_time, "finished": False})
        yield
        status_doc.write({"load_time": load_time, "finished": True})

    def require_staged(self, sources: Iterable[str]) -> None:
        """Raise ``NotStaged`` unless the latest staging load of each source has finished."""
        pending_sources = [
            name
            for name in sources
            if not self.progress(f"staged_{name.lower()}").read().get("finished")
        ]
        if pending_sources:
            raise NotStaged(
                f"staging has not finished for {', '.join(pending_sources)}"
            )

    def describe(self) -> DataFrame:
        """Return one row per column of each stored table, with the table's row count."""
        columns, table_dfs = [], []
        for spec in (*STAGING_TABLES, *CORE_TABLES):
            table = self.table(spec)
            manifest = table.manifests.read()
            columns += [
                (
                    self.layer_of(spec),
                    spec.name,
                    ordinal,
                    name,
                    name in manifest["key"],
                    name == manifest["version"],
                )
                for ordinal, name in enumerate(manifest.get("columns", ()), start=1)
            ]
            table_dfs.append(table.read().select(F.lit(spec.name).alias("table_name")))
        counts_df = (
            union_all(table_dfs)
            .groupBy("table_name")
            .agg(F.count("*").alias("row_count"))
        )
        metadata_df = inline_rows(self.spark, _DESCRIBE_COLUMNS, columns).join(
            counts_df, "table_name", "left"
        )
        return metadata_df.select(
            *_DESCRIBE_COLUMNS, F.coalesce("row_count", F.lit(0)).alias("row_count")
        )
