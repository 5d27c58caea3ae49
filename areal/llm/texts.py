"""Python functions over whole texts, streamed through tasks in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType


def map_texts(records: DataFrame, keep: dict[str, Column], text: Column, fields: StructType, start: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """The columns of `keep`, and for each row the values that a function makes of its text.

    `start` runs once for each task and returns the function, which gets the text's UTF-8 bytes
    (none for null) and returns one value for each of `fields`.
    """
    rows = records.select(*[c.alias(name) for name, c in keep.items()], F.coalesce(text.cast("binary"), F.lit(b"")).alias("__text"))
    schema = StructType([*rows.schema.fields[:-1], *[StructField(f.name, f.dataType) for f in fields]])
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = start()
        for batch in batches:
            made = [of_text(x.as_py()) for x in batch.column(batch.num_columns - 1)]
            columns = list(zip(*made, strict=True)) if made else [()] * len(types)
            new = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=schema.names)

    return rows.mapInArrow(run, schema)


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of each window of consecutive words; equal within one text only."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    return rolling(ids, length)


def rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hashes (modulo 2**64) of all windows over numbered words."""
    count = len(ids) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + count]
    return hashes


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of `total` words lie in a window of `length` words that begins at one of `starts`."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, total), -1)
    return np.cumsum(edges[:-1]) > 0
