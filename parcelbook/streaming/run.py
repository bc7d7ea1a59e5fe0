"""Shared setup for streaming jobs: sources, table and checkpoint locations, and triggers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelbook.catalog import TableSpec
from parcelbook.operators.combine import union_all
from parcelbook.sources.feeds import Feed
from parcelbook.sources.landing import Landing, capture_columns
from parcelbook.storage.scratch import materialize, scratch_scope
from parcelbook.storage.table import Table

Records = dict[TableSpec, DataFrame]


@dataclass(frozen=True)
class StreamRun:
    """A run of a streaming job. ``location`` is unique to the job; reusing it resumes from the checkpoint.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the job processes the available
    data and returns. ``bytes_per_batch``, such as ``"500g"``, splits a backlog into smaller batches
    for jobs that accept out-of-order rows.
    """

    landing: Landing
    location: str
    every: str | None = None
    bytes_per_batch: str | None = None

    def source(self, source: TableSpec | Feed) -> DataFrame:
        return self.landing.stream(source, self.bytes_per_batch)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.landing.spark, f"{self.location}/{spec.name}", spec)

    def run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.location}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
        query.awaitTermination()

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> None:
        """Call ``process_batch`` on each micro-batch. It must be idempotent, as Spark replays the last batch on restart."""

        def process_in_scratch_scope(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(self.landing.spark):
                process_batch(batch_df)

        self.run(stream_df.writeStream.foreachBatch(process_in_scratch_scope))

    def for_each_delivery(
        self, sources: Sequence[TableSpec], process_batch: Callable[[Records], object]
    ) -> None:
        """Run ``for_each_batch`` over several marketplace sources, splitting each batch by source."""

        def process_by_source(batch_df: DataFrame) -> None:
            materialized_df = materialize(batch_df)
            source = F.col("source")
            process_batch(
                {
                    spec: materialized_df.where(source == spec.name).select(
                        *capture_columns(spec)
                    )
                    for spec in sources
                }
            )

        tagged_dfs = [
            self.source(spec).withColumn("source", F.lit(spec.name)) for spec in sources
        ]
        self.for_each_batch(union_all(tagged_dfs), process_by_source)
