"""Executor-side helpers for limiting Arrow batch sizes and converting lists to and from NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing needs dozens of bytes of memory per character, so limit the batch size.
TEXT_BATCH_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each total under ``target_size``, excluding the last item."""
    bins = sizes_to_offsets(sizes)[:-1] // target_size
    boundaries = np.append(np.flatnonzero(np.diff(bins, prepend=-1)), len(sizes))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def slice_texts(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the ``text`` column of each to about ``target_bytes``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_texts(batch["text"], target_bytes)
        )
    # Python workers are reused and would otherwise retain this memory through all later stages.
    pa.default_memory_pool().release_unused()


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at ``offsets``, given in elements, not bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows into tables of complete groups. Input must be sorted by the integer ``key``.

    Unlike a grouped map, this lets one call handle thousands of small groups.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start or (
            pending and len(keys) and pending[-1][key][-1].as_py() != keys[0]
        ):
            yield pa.Table.from_batches(
                [*pending, batch[:last_group_start]]
            ).combine_chunks()
            pending = []
        if len(keys):
            pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
