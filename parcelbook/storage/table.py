"""Keyed tables stored as plain Parquet, with atomic commits.

Spark cannot overwrite files that it is reading, and readers must never see a partial load. Every
write therefore goes to a new directory and is committed by publishing a small manifest that lists the
table's current data files or month partitions (``pieces``). A run that fails before the commit leaves
the table unchanged. A single writer per table is assumed::

    _manifests/0000000007.json
    data/write=<random>/rejected=false/part-....parquet     valid rows, optionally partitioned by month
    data/write=<random>/rejected=true/part-....parquet      quarantined rows from the same batch

Upserts partition by month if the spec declares it. Otherwise each file holds a sorted key range,
so a batch of recent keys reads and rewrites only a few files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.catalog import TableSpec, columns_to_ddl
from parcelbook.functions.time import truncate_to_month
from parcelbook.operators.combine import inline_rows, build_range_filter, union_all
from parcelbook.operators.conform import (
    REJECTION_COLUMN,
    REJECTION_FIELDS,
    SchemaMismatchError,
    rename_by_position,
    fill_blank_keys,
    mark_rejections,
)
from parcelbook.operators.latest import (
    INCOMING_COLUMN,
    build_merge_candidates,
    get_latest_by_key,
    merge_latest,
)
from parcelbook.session import run_concurrently
from parcelbook.storage.files import Folder, VersionedDocument, OwnedFolder
from parcelbook.storage.scratch import COMPRESSION, materialize_keys, materialize

_ACCEPTED = "rejected=false"
_REJECTED = "rejected=true"

# Above this ratio of stored to incoming rows, a partition's unchanged rows are copied without a shuffle.
_STORED_TO_INCOMING_RATIO = 8

# Month partitions are compacted after an initial load if their files average fewer rows than this.
_SMALL_FILE_ROWS = 1_000


class RejectedRows(ValueError):
    """Raised when a strict load contains rows that would otherwise be quarantined."""


class Table:
    """A manifest-backed Parquet table. Write methods return whether any rows were written."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = str(path)
        self.spec = spec
        self.data_path = f"{self.path}/data"
        self.manifests = VersionedDocument(spark, f"{self.path}/_manifests")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        txn = Transaction(self)
        if txn.is_first:
            txn.publish()

    def has_files(self) -> bool:
        return bool(self.manifests.read().get("pieces"))

    def read(self, *, with_month: bool = False) -> DataFrame:
        """Read the table. ``with_month`` includes the month partition column, for partition pruning."""
        partition_cols = self.spec.month_folders[:1] if with_month else ()
        return self.scan().select(*self.spec.columns, *partition_cols)

    def read_with_location(self) -> DataFrame:
        """Read the table with each row's ``file`` path and 1-based ``row_no`` within that file."""
        data_paths = self.manifests.read().get("pieces", ())
        file, row_no = (
            ("_metadata.file_path", "_metadata.row_index + 1")
            if data_paths
            else ("''", "0L")
        )
        return self.scan(data_paths).select(
            *self.spec.columns,
            F.expr(file).alias("file"),
            F.expr(row_no).alias("row_no"),
        )

    def scan(self, data_paths: Iterable[str] | None = None) -> DataFrame:
        """Scan the given paths, relative to the data directory. Defaults to those in the current manifest."""
        if data_paths is None:
            data_paths = self.manifests.read().get("pieces", ())
        columns = dict(self.spec.columns)
        if self.spec.month_folders:
            columns[self.spec.month_folders[0]] = "date"
        full_paths = [f"{self.data_path}/{path}" for path in sorted(data_paths)]
        if not full_paths:
            return inline_rows(self.spark, columns)
        return (
            self.spark.read.schema(columns_to_ddl(columns))
            .option("basePath", self.data_path)
            .parquet(*full_paths)
        )

    def quarantined(self) -> DataFrame:
        """Return each rejected record as JSON with its rejection reason, deduplicated across loads."""
        paths = [
            f"{self.data_path}/{folder}"
            for folder in self.manifests.read().get("quarantine", ())
        ]
        if not paths:
            return inline_rows(self.spark, REJECTION_FIELDS)
        reader = self.spark.read.schema(
            f"{REJECTION_COLUMN} struct<{columns_to_ddl(REJECTION_FIELDS)}>"
        )
        return (
            reader.parquet(*paths, recursiveFileLookup=True)
            .select(f"{REJECTION_COLUMN}.*")
            .distinct()
        )

    def superseded_paths(self) -> list[str]:
        """List data paths not in the current manifest, for a retention job to delete between loads."""
        existing_paths = Folder(self.spark, self.data_path).glob(
            f"write=*/{_rewrite_unit_pattern(self.spec)}"
        )
        unreferenced_paths = existing_paths.difference(
            self.manifests.read().get("pieces", ())
        )
        return [f"{self.data_path}/{path}" for path in sorted(unreferenced_paths)]

    @contextmanager
    def change(self, strict: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits, or rolls back if it raises."""
        txn = Transaction(self, strict)
        try:
            yield txn
        except BaseException:
            txn.abandon()
            raise
        txn.commit()

    def append(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        *,
        strict: bool = False,
    ) -> bool:
        """Append rows without checking keys. Columns are matched by name, or by position to ``columns``."""
        with self.change(strict) as txn:
            return txn.append(
                df if columns is None else rename_by_position(df, columns)
            )

    def upsert(
        self, df: DataFrame, *, strict: bool = False, unique: bool = False
    ) -> bool:
        """Merge a batch by key and version; see ``Transaction.upsert``."""
        with self.change(strict) as txn:
            return txn.upsert(df, unique=unique)

    def insert_missing(self, df: DataFrame, among: Column | None = None) -> bool:
        """Insert rows with new keys, leaving existing rows unchanged. ``df`` must have one row per key.

        ``among`` optionally limits the lookup to the existing rows that could have those keys.
        """
        with self.change() as txn:
            existing_df = txn.rows() if among is None else txn.rows().where(among)
            return txn.append(df.join(existing_df, list(self.spec.key), "left_anti"))

    def replace(self, df: DataFrame) -> bool:
        """Overwrite the table with ``df``."""
        with self.change() as txn:
            return txn.replace(df)

    def compact(self, num_files: int | None = None) -> None:
        """Deduplicate the table by key and rewrite it as sorted, range-partitioned files."""
        with self.change() as txn:
            txn.compact(num_files)


class Transaction:
    """Pending writes to a table, invisible to readers until committed."""

    def __init__(self, table: Table, strict: bool = False):
        self._table = table
        self._spec = table.spec
        self._strict = strict
        self._number, self._before = table.manifests.latest()
        if self._before and list(self._before["columns"].items()) != list(
            self._spec.columns.items()
        ):
            raise SchemaMismatchError(
                f"{table.path} holds the columns {self._before['columns']}"
            )
        self.pieces: set[str] = set(self._before.get("pieces", ()))
        self._quarantine: list[str] = list(self._before.get("quarantine", []))
        self._folders: list[OwnedFolder] = []

    @property
    def is_first(self) -> bool:
        return self._number == 0

    def rows(self, data_paths: Iterable[str] | None = None) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes, or only ``data_paths`` if given."""
        return self._table.scan(
            self.pieces if data_paths is None else data_paths
        ).select(*self._spec.columns)

    def append(self, df: DataFrame) -> bool:
        added_paths = self._write_batch(
            self._gather_months(mark_rejections(df, self._spec))
        )
        self.pieces.update(added_paths)
        return bool(added_paths)

    def replace(self, df: DataFrame) -> bool:
        self.pieces = set()
        return self.append(df)

    def upsert(
        self,
        df: DataFrame,
        *,
        unique: bool = False,
        in_ranges: bool = False,
        withdraw: DataFrame | None = None,
        months: Iterable[date] | None = None,
        outline: DataFrame | None = None,
    ) -> bool:
        """Merge a batch, rewriting only the affected files or month partitions.

        The highest version of each key is kept, and incoming rows take precedence on a tie.

        ``unique`` declares that the batch has one row per key, and ``in_ranges`` that it is also
        range-partitioned by key. Each saves a shuffle for tables without month partitions.

        Existing rows are deleted only if they match a row of ``withdraw`` on all its columns.
        ``months`` declares that only these month partitions contain rows to replace or delete.

        ``outline`` speeds up the initial load of a month-partitioned table. It should be cheaper to compute
        than the batch and must contain all the batch's values of the ``together`` and date columns.
        """
        spec = self._spec
        use_initial_load = (
            bool(self._month_folder) and outline is not None and not self.pieces
        )
        batch_df = mark_rejections(
            fill_blank_keys(df, spec, only_incomplete=use_initial_load), spec
        )
        if not (unique or self._month_folder):
            batch_df = get_latest_by_key(
                batch_df, [*spec.key, REJECTION_COLUMN], spec.precedence
            )
        if use_initial_load:
            affected_paths = set()
            added_paths = self._fill_months(batch_df, outline)
        elif self._month_folder:
            affected_paths, added_paths = self._merge_months(
                materialize(batch_df, self._new_folder()), withdraw, months
            )
        elif self.pieces:
            affected_paths, added_paths = self._merge_files(
                self._write_batch(batch_df), withdraw
            )
        else:
            # No merge follows, so range-partition here. Rejected rows may all lack a key; the rejection hash avoids skew.
            partitioned_df = (
                batch_df
                if unique and in_ranges
                else batch_df.repartitionByRange(
                    *spec.key, F.xxhash64(REJECTION_COLUMN)
                )
            )
            affected_paths = set()
            added_paths = self._write_batch(partitioned_df, spec.key)
        self.pieces = (self.pieces - affected_paths) | added_paths
        return bool(added_paths or affected_paths)

    def compact(self, num_files: int | None) -> None:
        if not self.pieces:
            return
        spec = self._spec
        sort_cols = [*self._month_folder, *spec.key]
        latest_df = self._with_month(
            get_latest_by_key(self.rows(), spec.key, spec.precedence)
        )
        partitioned_df = (
            latest_df.repartitionByRange(num_files, *sort_cols)
            if num_files
            else latest_df.repartitionByRange(*sort_cols)
        )
        self.pieces = self._rewrite(partitioned_df.sortWithinPartitions(*sort_cols))

    def commit(self) -> None:
        """Publish a new manifest if anything changed, then delete intermediate directories."""
        if any(
            paths != self._before.get(name, []) for name, paths in self._content.items()
        ):
            self.publish()
        referenced_folders = {
            path.split("/")[0] for path in (*self.pieces, *self._quarantine)
        }
        for folder in self._folders:
            if folder.name not in referenced_folders:
                folder.discard()

    def publish(self) -> None:
        spec = self._spec
        metadata = {
            "columns": dict(spec.columns),
            "key": spec.key,
            "version": spec.version,
        }
        self._table.manifests.write(metadata | self._content, after=self._number)

    def abandon(self) -> None:
        for folder in self._folders:
            folder.discard()

    @property
    def _content(self) -> dict[str, list[str]]:
        return {"pieces": sorted(self.pieces), "quarantine": self._quarantine}

    @property
    def _month_folder(self) -> tuple[str, ...]:
        return self._spec.month_folders[:1] if self._spec.month_folders else ()

    def _with_month(self, df: DataFrame) -> DataFrame:
        if not self._spec.month_folders:
            return df
        month_col, date_col = self._spec.month_folders
        return df.withColumn(month_col, truncate_to_month(date_col))

    def _gather_months(self, df: DataFrame) -> DataFrame:
        """Rebalance by month to avoid small files; Spark splits oversized partitions."""
        return (
            self._with_month(df).hint("rebalance", *self._month_folder)
            if self._month_folder
            else df
        )

    def _new_folder(self) -> OwnedFolder:
        self._folders.append(
            OwnedFolder(self._table.spark, self._table.data_path, "write=")
        )
        return self._folders[-1]

    def _pieces_in(self, folder: OwnedFolder) -> set[str]:
        return {
            f"{folder.name}/{path}"
            for path in folder.glob(_rewrite_unit_pattern(self._spec))
        }

    def _write_batch(
        self, batch_df: DataFrame, sort_cols: Sequence[str] = ()
    ) -> set[str]:
        """Write accepted and rejected rows in one pass. No directory is created for an empty partition."""
        folder = self._new_folder()
        flagged_df = batch_df.withColumn(
            "rejected", F.col(REJECTION_COLUMN).isNotNull()
        )
        partition_cols = ["rejected", *self._month_folder]
        writer = flagged_df.sortWithinPartitions(
            *partition_cols, *sort_cols
        ).write.partitionBy(*partition_cols)
        writer.parquet(folder.path, compression=COMPRESSION)
        if folder.exists(_REJECTED):
            if self._strict:
                reason, record = self._table.spark.read.parquet(
                    f"{folder.path}/{_REJECTED}"
                ).first()[REJECTION_COLUMN]
                raise RejectedRows(
                    f"{self._spec.name} rejects rows, for example ({reason}) {record:.300}"
                )
            self._quarantine.append(f"{folder.name}/{_REJECTED}")
        return self._pieces_in(folder)

    def _rewrite(self, df: DataFrame) -> set[str]:
        folder = self._new_folder()
        df.write.partitionBy(*self._month_folder).parquet(
            f"{folder.path}/{_ACCEPTED}", compression=COMPRESSION
        )
        return self._pieces_in(folder)

    def _merge_files(
        self, added_paths: set[str], withdraw: DataFrame | None
    ) -> tuple[set[str], set[str]]:
        """Merge a written batch. Return the affected files and the new files that replace them and the batch."""
        if not added_paths and withdraw is None:
            return set(), added_paths
        incoming_df = self.rows(added_paths)
        key_cols = list(self._spec.key)
        existing_df = self._table.scan(self.pieces).withColumn(
            "_piece", F.col("_metadata.file_name")
        )
        matched_dfs = [
            existing_df.where(build_range_filter(incoming_df, key_cols)).join(
                incoming_df, key_cols, "left_semi"
            )
        ]
        if withdraw is not None:
            matched_dfs.append(
                existing_df.join(withdraw, withdraw.columns, "left_semi")
            )
        affected_paths = self._pieces_named(
            {
                name
                for (name,) in union_all(matched_dfs)
                .select("_piece")
                .distinct()
                .collect()
            }
        )
        return affected_paths, self._rewrite(
            merge_latest(self.rows(affected_paths), incoming_df, self._spec, withdraw)
        )

    def _fill_months(self, batch_df: DataFrame, outline: DataFrame) -> set[str]:
        """Write an initial batch with a single shuffle and return the new partition paths.

        ``together`` groups that span several months are shuffled separately from the single-month groups.
        Rows with a blank key are co-located by their key parts and get their key after the shuffle, because
        hashes do not compress. If the output still has duplicate keys, it goes through the regular merge.
        """
        spec, [month_col] = self._spec, self._month_folder
        group_hash = F.xxhash64(*spec.together).alias("_group")
        group_spans_df = (
            self._with_month(outline)
            .groupBy(group_hash)
            .agg((F.min(month_col) < F.max(month_col)).alias("_straddles"))
        )
        multi_month_df = materialize_keys(
            group_spans_df.where("_straddles"), self._new_folder()
        )
        df = (
            self._with_month(batch_df)
            .select("*", group_hash)
            .join(multi_month_df, "_group", "left")
        )
        df = df.withColumn(
            "_home", F.when(F.isnull("_straddles"), F.col(month_col))
        ).drop("_group", "_straddles")
        sort_cols = [*spec.together, *spec.key]
        shuffle_cols = list(
            dict.fromkeys(
                ["_home", *spec.together, *spec.key_parts, *spec.key, REJECTION_COLUMN]
            )
        )
        latest_df = get_latest_by_key(
            df.drop(month_col).repartitionByRange(*shuffle_cols),
            shuffle_cols,
            spec.precedence,
        )
        added_paths = self._write_batch(
            self._with_month(fill_blank_keys(latest_df.drop("_home"), spec)), sort_cols
        )
        written_df = self.rows(added_paths)
        if not written_df.groupBy(self._key_hash).count().where("count > 1").isEmpty():
            return self._merge_months(mark_rejections(written_df, spec), None, None)[1]
        num_files = len(written_df.inputFiles())
        if (
            num_files > len(added_paths)
            and written_df.count() < num_files * _SMALL_FILE_ROWS
        ):
            return self._rewrite(self._gather_months(written_df))
        return added_paths

    def _merge_months(
        self,
        batch_df: DataFrame,
        withdraw: DataFrame | None,
        months: Iterable[date] | None,
    ) -> tuple[set[str], set[str]]:
        """Merge a materialized batch. Return the affected month partitions and their replacements.

        A single shuffle partitions by month and deduplicates by key. It also clusters rows by the
        ``together`` columns to improve compression. The few keys whose rows it would not co-locate are
        deduplicated separately first, as are all keys of a batch that is small relative to its partitions.
        Partitions affected only by such keys are copied without a shuffle.
        """
        spec = self._spec
        accepted_df = batch_df.where(F.isnull(REJECTION_COLUMN))
        batch_counts = self._month_sizes(accepted_df)
        if not batch_counts and withdraw is None:
            return set(), self._write_batch(self._gather_months(batch_df))
        overlapping_paths = self._pieces_named(set(batch_counts))
        requested_paths = self._pieces_named(
            {f"{self._month_folder[0]}={month}" for month in months or ()}
        )
        other_paths = (
            self.pieces if months is None else requested_paths
        ) - overlapping_paths

        if (
            overlapping_paths
            and sum(batch_counts.values()) * _STORED_TO_INCOMING_RATIO
            < self.rows(overlapping_paths).count()
        ):
            shuffled_paths, key_hashes_df = set(), accepted_df.select(self._key_hash)
        else:
            shuffled_paths, key_hashes_df = overlapping_paths, self._scattered_keys(
                union_all([accepted_df, self.rows(overlapping_paths)]), other_paths
            )
        if withdraw is not None:
            deleted_df = self.rows(
                (overlapping_paths - shuffled_paths) | other_paths
            ).join(withdraw, withdraw.columns, "left_semi")
            key_hashes_df = key_hashes_df.union(deleted_df.select(self._key_hash))
        key_hashes_df = materialize_keys(key_hashes_df.distinct(), self._new_folder())

        def filter_by_hash(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return (
                df.select("*", self._key_hash)
                .join(key_hashes_df, "_key_hash", how)
                .drop("_key_hash")
            )

        exclude_by_hash = partial(filter_by_hash, how="left_anti")
        matched_counts = (
            self._month_sizes(filter_by_hash(self.rows(other_paths)))
            if other_paths
            else ()
        )
        affected_paths = overlapping_paths | self._pieces_named(set(matched_counts))
        sort_cols = [*spec.together, *spec.key]
        precedence = [*spec.precedence, INCOMING_COLUMN]
        candidates_df = build_merge_candidates(
            filter_by_hash(self.rows(affected_paths)),
            filter_by_hash(batch_df),
            withdraw,
        )
        deduplicated_df = get_latest_by_key(
            candidates_df, [*spec.key, REJECTION_COLUMN], precedence
        )
        combined_df = self._with_month(
            build_merge_candidates(
                exclude_by_hash(self.rows(shuffled_paths)),
                exclude_by_hash(batch_df),
                withdraw,
            ).unionByName(deduplicated_df)
        )
        shuffle_cols = [*self._month_folder, *sort_cols, REJECTION_COLUMN]
        merged_df = get_latest_by_key(
            combined_df.repartitionByRange(*shuffle_cols), shuffle_cols, precedence
        ).drop(INCOMING_COLUMN)
        unchanged_df = self._with_month(
            exclude_by_hash(self.rows(affected_paths - shuffled_paths))
        )
        return affected_paths, self._write_batch(
            union_all([merged_df, unchanged_df]), sort_cols
        )

    @property
    def _key_hash(self) -> Column:
        """A hash narrower than the key. Collisions only affect routing; deduplication uses the full key."""
        return F.xxhash64(*self._spec.key).alias("_key_hash")

    def _scattered_keys(self, df: DataFrame, other_paths: set[str]) -> DataFrame:
        """Return hashes of the keys in ``df`` that span months or ``together`` groups, including in ``other_paths``."""
        combined_df = union_all(
            [df.withColumn("_wanted", F.lit(True)), self.rows(other_paths)]
        )
        group_hash = F.xxhash64(*self._month_folder, *self._spec.together)
        spans_groups = F.bool_or("_wanted") & (F.min(group_hash) < F.max(group_hash))
        keys_df = (
            self._with_month(combined_df)
            .groupBy(self._key_hash)
            .agg(spans_groups.alias("_scattered"))
        )
        return keys_df.where("_scattered").drop("_scattered")

    def _month_sizes(self, df: DataFrame) -> dict[str, int]:
        """Return the row count per month, keyed by partition directory name."""
        [month_col] = self._month_folder
        counts_df = (
            self._with_month(df)
            .groupBy(month_col)
            .count()
            .select(F.col(month_col).cast("string"), "count")
        )
        return {
            f"{month_col}={value or '__HIVE_DEFAULT_PARTITION__'}": row_count
            for value, row_count in counts_df.collect()
        }

    def _pieces_named(self, names: set[str]) -> set[str]:
        return {path for path in self.pieces if _base_name(path) in names}


def upsert_tables(
    batches: Mapping[Table, DataFrame], *, strict: bool = False, **options: Any
) -> None:
    """Upsert several tables concurrently, passing ``options`` to ``Transaction.upsert``.

    No table is committed unless all writes succeed.
    """
    with ExitStack() as stack:
        upserts = [
            partial(stack.enter_context(table.change(strict)).upsert, df, **options)
            for table, df in batches.items()
        ]
        run_concurrently(next(iter(batches)).spark, upserts)


def _rewrite_unit_pattern(spec: TableSpec) -> str:
    """Return the glob for the units an upsert rewrites: month partitions if declared, otherwise files."""
    return (
        f"{_ACCEPTED}/{spec.month_folders[0]}=*"
        if spec.month_folders
        else f"{_ACCEPTED}/*.parquet"
    )


def _base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]
