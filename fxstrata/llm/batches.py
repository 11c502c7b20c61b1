"""Helpers for processing Arrow batches in small blocks with zero-copy access."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_SIZE = 2 * 2**20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: StructType | str,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to blocks of whole rows with about `BLOCK_SIZE` bytes or elements in `column`.

    The JVM and the Python worker each buffer one batch, 64 MB by default. Unless the session
    sets that limit explicitly, it is lowered to two blocks.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES, conf.get(_BATCH_BYTES, str(2 * BLOCK_SIZE)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches, column):
            yield from func(block).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_func(values).to_numpy())[:-1]
        split_indices = np.flatnonzero(np.diff(row_offsets // BLOCK_SIZE)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing `data` at `offsets`. Inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by slicing `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
