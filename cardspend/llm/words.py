"""Dictionary coding of whole texts: every distinct chunk of a block of
documents is looked at once, whatever its number of occurrences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.Table]:
    """Regroup a task's record batches into tables of about ``limit`` bytes of text.

    A row is never split, so one text longer than the limit is a block of its own.
    """
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = int(np.searchsorted(ends, before + limit - size, side="right"))
            if stop == start and not held:
                stop = start + 1
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
                start = stop
            if start < batch.num_rows or size >= limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def coded(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Lists of strings as (number of items of each row, code of each item, distinct items)."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    items = lists.flatten().dictionary_encode()
    return counts, items.indices.to_numpy(zero_copy_only=False), items.dictionary.to_numpy(zero_copy_only=False).tolist()


def gather(offsets: np.ndarray, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[offsets[c]:offsets[c + 1]]`` over all codes; also the length of each part."""
    sizes = np.diff(offsets)[codes]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    at = np.arange(total) + np.repeat(offsets[:-1][codes] - (ends - sizes), sizes)
    return values[at], sizes


def starts(sizes: np.ndarray) -> np.ndarray:
    """Offsets of consecutive parts with the given sizes: one more entry than parts."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed; their lowest bytes come first, then the next ones, since most numbers are small."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
