"""Small helpers for tables that pass between Spark and numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPARK_NAMES = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def spark_schema(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {SPARK_NAMES[field.type]}" for field in schema)


def ranges(sorted_keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each distinct key with the range of its places."""
    starts = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]) if len(sorted_keys) else np.zeros(0, np.int64)
    return zip(sorted_keys[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(sorted_keys)])


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``size`` bytes, or one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        for _, start, end in ranges(ends // size):
            yield batch.slice(start, end - start)
