"""Running Python on the executors, over Arrow batches of bounded size."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelbook.storage.files import Folder
from parcelbook.storage.scratch import scratch_path

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    Workers then import the operators' modules, whose caches last from one task to the next. A library
    that is itself loaded from an archive has been submitted with the application and needs nothing.
    """
    context = spark.sparkContext
    package = Path(__file__).parent.parent
    if context.applicationId in _shipped_app_ids or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    # Outside any scratch scope, since an executor that joins later fetches the archive too.
    folder = Folder(spark, Context().run(scratch_path, spark, "code"))
    folder.publish("parcelbook-workers.zip", content.getvalue())
    context.addPyFile(f"{folder.uri}/parcelbook-workers.zip")
    _shipped_app_ids.add(context.applicationId)


def iter_slices(values: pa.Array | pa.RecordBatch, size: int) -> Iterator[slice]:
    """Ranges of rows that hold about ``size`` bytes each; one empty range if there are no rows."""
    step = max(1, math.floor(len(values) * size / max(values.nbytes, 1)))
    return (slice(start, start + step) for start in range(0, max(len(values), 1), step))


def make_batch_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    returns: str,
    slice_bytes: int = 1 << 18,
) -> Callable[..., Column]:
    """A column function that hands ``function`` its arguments in slices of about ``slice_bytes`` of the first."""
    ship_library(spark)

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = [
            function(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0], slice_bytes)
        ]
        return pa.concat_arrays(parts)

    in_slices.__name__ = function.__name__
    return F.arrow_udf(in_slices, returns)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, without a copy, and the offset at which each starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of ``joined_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts, and the last one ends, in ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]
