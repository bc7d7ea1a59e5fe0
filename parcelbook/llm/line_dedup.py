"""Remove lines shared by many documents, using an LSM-style index of line hashes.

A run is a Parquet table of line hashes and their document counts, bucketed and sorted by hash.
Each batch is sort-merge anti-joined against the hashes already frequent in an existing run, and the
remainder is written as a new level-0 run. A full level is compacted into one run at the next level.
All runs use the same bucketing, so only the incoming batch is shuffled, never the existing runs.
Everything is a DataFrame operation.

Lines are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed
and A-Z lowercased. Null or empty text counts as one empty line. A document is a distinct (ID, text)
pair, either of which may be null: duplicate rows are counted once, and all of them are cleaned.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import columns_to_ddl
from parcelbook.llm.columns import (
    ascii_lower,
    hash128,
    unique_column_name,
    with_struct_fields,
)
from parcelbook.operators.combine import inline_rows, union_all
from parcelbook.storage.files import Folder, VersionedDocument
from parcelbook.storage.scratch import materialize, scratch_path

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["high", "low"]
_RUN_COLUMNS = {"high": "bigint", "low": "bigint", "documents": "bigint"}


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    n_batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines whose key has at least ``min_length`` code points and occurs in ``min_documents`` or more documents.

    The corpus is added to a new index in ``n_batches`` batches, which bounds the size of each shuffle
    without affecting the result. The output schema is the same as for ``LineIndex.clean``.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark,
        scratch_path(spark, "line-index"),
        min_documents,
        min_length,
        doc_id=doc_id,
        text=text,
    )
    lines_df = index.lines(docs).withColumn(
        "batch", F.pmod("document.low", F.lit(n_batches))
    )
    path = scratch_path(spark, "lines")
    lines_df.write.partitionBy("batch").parquet(path)
    lines_df = spark.read.schema(lines_df.schema).parquet(path)
    for batch_id in range(n_batches):
        index.add(lines_df.where(F.col("batch") == batch_id), batch_id)
    return index.clean(docs, lines_df)


@dataclass(frozen=True)
class LineIndex:
    """Single-writer line frequency index stored at ``location``. A level is compacted at ``fan_in`` runs."""

    spark: SparkSession
    location: str
    min_documents: int = 10
    min_length: int = 1
    fan_in: int = 4
    doc_id: str = "doc_id"
    text: str = "text"

    def ingest(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of new documents and return it with the currently frequent lines removed."""
        lines_df = materialize(self.lines(docs))
        self.add(lines_df, batch_id)
        return self.clean(docs, lines_df)

    def lines(self, docs: DataFrame) -> DataFrame:
        """Return the ``document``, ``position`` and hash of each line whose key meets ``min_length``."""
        lines_df = docs.select(
            self._document().alias("document"), self._split().alias("lines")
        )
        lines_df = lines_df.select(
            "document", F.posexplode("lines").alias("position", "line")
        )
        stripped = F.btrim("line", F.lit(_WHITE_SPACE))
        keyed_df = lines_df.where(F.length(stripped) >= self.min_length).withColumn(
            "key", ascii_lower(stripped)
        )
        return keyed_df.withColumn("hash", hash128("key")).select(
            "document", "position", "hash.*"
        )

    def add(self, lines_df: DataFrame, batch_id: int) -> None:
        """Add a batch's line counts. Batch IDs must increase; retries of an already committed batch are skipped."""
        version, state = self._state()
        if batch_id <= state["last_batch"]:
            return
        n_buckets = state["buckets"]
        levels = state["levels"]

        counts_df = (
            lines_df.select("document", *_HASH_COLUMNS)
            .distinct()
            .groupBy(_HASH_COLUMNS)
            .agg(F.count("*").alias("documents"))
        )
        counts_df = counts_df.repartition(n_buckets, *_HASH_COLUMNS)
        for run_df in self._read_runs(sum(levels, []), n_buckets):
            frequent_df = run_df.where(F.col("documents") >= self.min_documents)
            counts_df = counts_df.join(
                frequent_df.hint("merge"), _HASH_COLUMNS, "left_anti"
            )

        new_run = self._write_run(counts_df, n_buckets)
        for level in levels:
            level.append(new_run)
            if len(level) < self.fan_in:
                break
            new_run = self._write_run(
                self._merged(level, n_buckets).repartition(n_buckets, *_HASH_COLUMNS),
                n_buckets,
            )
            level.clear()
        else:
            levels.append([new_run])
        self._journal().write(state | {"last_batch": batch_id}, after=version)

    def levels(self) -> list[list[str]]:
        """Return the directory names of the active runs by level. Other runs under ``location`` are no longer read."""
        return self._state()[1]["levels"]

    def frequent(self) -> DataFrame:
        """Return the hashes of keys that occur in at least ``min_documents`` of the indexed documents."""
        state = self._state()[1]
        totals_df = self._merged(sum(state["levels"], []), state["buckets"])
        return totals_df.where(F.col("documents") >= self.min_documents).select(
            _HASH_COLUMNS
        )

    def clean(self, docs: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Remove frequent lines from each text and add ``n_lines`` (the original count) and ``n_dropped``.

        A text with all its lines removed becomes empty, and null text stays null. Only the positions to
        drop are aggregated per document, so each text is shuffled once, as a single value.
        """
        frequent_lines_df = lines_df.join(
            materialize(self.frequent()), _HASH_COLUMNS, "left_semi"
        )
        drops_df = frequent_lines_df.groupBy("document").agg(
            F.sort_array(F.collect_set("position")).alias("positions")
        )
        temp_name = unique_column_name(docs, "cuts")
        drops_df = materialize(drops_df.select(F.struct("*").alias(temp_name)))
        drop_positions = F.coalesce(F.col(temp_name)["positions"], F.array())

        def build_mask_segment(position: Column, idx: Column) -> Column:
            n_retained = (
                position - F.coalesce(F.get(drop_positions, idx - 1), F.lit(-1)) - 1
            )
            return F.array_append(F.array_repeat(F.lit(False), n_retained), True)

        drop_mask = F.flatten(F.transform(drop_positions, build_mask_segment))
        retained_lines = F.zip_with(
            self._split(),
            drop_mask,
            lambda line, drop: F.when(~drop.eqNullSafe(True), line),
        )
        line_stats = F.struct(
            F.size(self._split()).cast("bigint").alias("n_lines"),
            F.size(drop_positions).cast("bigint").alias("n_dropped"),
        )
        joined_df = with_struct_fields(
            docs.join(
                drops_df, self._document() == F.col(temp_name)["document"], "left"
            ),
            line_stats,
        )
        cleaned_text = F.when(
            F.size(drop_positions) > 0, F.array_join(retained_lines, "\n")
        ).otherwise(F.col(self.text))
        return joined_df.withColumn(self.text, cleaned_text).drop(temp_name)

    def _document(self) -> Column:
        return hash128(self.doc_id, self.text)

    def _split(self) -> Column:
        return F.split(F.coalesce(self.text, F.lit("")), "\n")

    def _journal(self) -> VersionedDocument:
        return VersionedDocument(self.spark, f"{self.location}/state")

    def _state(self) -> tuple[int, dict]:
        version, state = self._journal().latest()
        thresholds = {
            "min_documents": self.min_documents,
            "min_length": self.min_length,
        }
        if state and state["rule"] != thresholds:
            raise ValueError(
                f"the index at {self.location} was counted for {state['rule']}"
            )
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return version, state or {
            "rule": thresholds,
            "buckets": n_buckets,
            "last_batch": -1,
            "levels": [],
        }

    def _merged(self, run_names: list[str], n_buckets: int) -> DataFrame:
        run_dfs = self._read_runs(run_names, n_buckets) or [
            inline_rows(self.spark, _RUN_COLUMNS)
        ]
        # Spark 4.1 unions identically bucketed tables without a shuffle, but only aligns buckets in row-based
        # execution. Without this filter the union would be columnar and each run would be summed separately.
        run_dfs = [run_df.where("documents > 0") for run_df in run_dfs]
        return (
            union_all(run_dfs)
            .groupBy(_HASH_COLUMNS)
            .agg(F.sum("documents").alias("documents"))
        )

    # Spark only reads bucketing metadata from the catalog, so a run is registered as an external table
    # just long enough to write or open it. Dropping an external table leaves its files in place.
    def _write_run(self, counts_df: DataFrame, n_buckets: int) -> str:
        name = f"run_{uuid.uuid4().hex}"
        writer = counts_df.write.bucketBy(n_buckets, _HASH_COLUMNS).sortBy(
            _HASH_COLUMNS
        )
        writer.saveAsTable(name, format="parquet", path=self._run_path(name))
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _read_runs(self, run_names: list[str], n_buckets: int) -> list[DataFrame]:
        bucket_spec = (
            f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {n_buckets} BUCKETS"
        )
        run_dfs = []
        for name in run_names:
            path = self._run_path(name).replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({columns_to_ddl(_RUN_COLUMNS)}) USING parquet {bucket_spec} LOCATION '{path}'"
            )
            run_dfs.append(self.spark.table(name))
            self.spark.sql(f"DROP TABLE {name}")
        return run_dfs

    def _run_path(self, name: str) -> str:
        return Folder(self.spark, f"{self.location}/{name}").qualified
