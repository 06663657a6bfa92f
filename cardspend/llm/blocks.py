"""Rows that ask blocks of other rows, when neither side fits into one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pieces(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Each batch cut where the key changes, as (key, rows)."""
    for batch in batches:
        if batch.num_rows:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in key]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield tuple(c[start] for c in columns), batch.slice(start, stop - start)


def ask(held: DataFrame, asking: DataFrame, key: list[str], load: Callable[[pa.Table], Any],
        answer: Callable[[Any, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """What the rows ``asking`` get from the block of ``held`` rows with an equal key.

    ``load`` turns the rows of one block into whatever ``answer`` needs, and
    ``answer`` is called with that and some of the asking rows. A task holds one
    block at a time, while any number of asking rows pass by. Rows that meet
    no block get no answer. Both sides may lack columns of the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, made, at = [], None, None
        for (*now, asks), piece in pieces(batches, [*key, "asks"]):
            if now != at:
                rows, made, at = [], None, now
            if not asks:
                rows.append(piece)
            elif rows or made is not None:
                if made is None:
                    made, rows = load(pa.Table.from_batches(rows)), []
                yield answer(made, piece)

    both = held.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartition(*key).sortWithinPartitions(*key, "asks").mapInArrow(run, schema)


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter lists end in zeros."""
    flat, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    width = sizes.max(initial=0)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype=flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out
