"""Small helpers shared by the text operators: word patterns and byte views of Arrow columns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ferry.session import checkpoint_root, scratch_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that later steps neither recompute nor depend on executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it again, for results whose columns are read apart."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists that cover about ``size`` bytes each, so that long texts need little memory."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a text column without copying; a null row is empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return at.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def byte_pieces(offsets: np.ndarray, data: np.ndarray, width: int, size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All runs of ``width`` bytes that lie inside one row, piece by piece.

    Yields ``(rows, starts)``: the row of each run and the position in ``data`` where it
    begins.  Every run comes once, however long its row is.
    """
    for low in range(int(offsets[0]), int(offsets[-1]), size):
        high = min(low + size, int(offsets[-1]))
        first = int(np.searchsorted(offsets, low, "right")) - 1
        last = int(np.searchsorted(offsets, high, "left"))
        ends = np.maximum(offsets[first + 1 : last + 1] - (width - 1), offsets[first:last])
        rows = np.repeat(np.arange(first, last), np.diff(np.clip(offsets[first : last + 1], low, high)))
        starts = np.arange(low, high)
        inside = starts < ends[rows - first]
        yield rows[inside], starts[inside]
