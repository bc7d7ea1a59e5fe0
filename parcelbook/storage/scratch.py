"""Scratch space for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.storage.files import OwnedFolder

# Keys and order numbers consist of digits, which Parquet's default codec compresses poorly.
COMPRESSION = "zstd"

# Roughly the number of 64-bit keys that fit within Spark's default broadcast join threshold.
MAX_BROADCAST_KEYS = 1_000_000

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelbook-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` (or, without one, the application) exits."""
    scope = _scope.get()
    folder = OwnedFolder(
        spark, scope.path if scope else _get_checkpoint_dir(spark), "parcelbook-"
    )
    if not scope:
        folder.discard_on_exit()
    return f"{folder.path}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit. Long-running streams need this for every micro-batch."""
    folder = OwnedFolder(spark, _get_checkpoint_dir(spark), "parcelbook-")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(df: DataFrame, folder: OwnedFolder | None = None) -> DataFrame:
    """Write ``df`` to scratch space or a new ``folder`` and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives downstream joins accurate size statistics.
    """
    path = folder.path if folder else scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_keys(keys: DataFrame, folder: OwnedFolder | None = None) -> DataFrame:
    """Materialize 64-bit join keys for filtering or flagging rows. Small key sets are broadcast to avoid a shuffle."""
    keys = materialize(keys, folder)
    key_count = keys.count()
    if not key_count:
        return keys.limit(0)
    return F.broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys
