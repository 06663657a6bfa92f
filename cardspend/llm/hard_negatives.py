"""Hard negatives: rows of another label that score almost as high as a positive.

Vectors become integers, so that all scores are exact. The scores of some anchors
and a block of candidates are one matrix product, computed by Strassen's
recursion: seven products of half the size instead of eight. Each block gives its
best rows, and the best of all blocks are the best of all rows. A first pass over
the blocks finds the positives of each anchor, a second the negatives within a
window below each positive's score.

* Rows with a null label or vector, or with null or non-finite components, take no part.
* Shorter vectors count as if they ended in zeros.
* Integer sums wrap around at 64 bits, so a score is exact if it fits into them.
* Ids must be unique. Other columns are left out; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardspend.llm.blocks import ask, matrix
from cardspend.llm.storage import stored

BLOCK_ROWS = 4_096  # candidates of a block, about
TILE_ROWS = 512     # anchors multiplied with a block at a time
SMALL = 16          # a side from which on products are computed directly

POSITIVES = 5
NEGATIVES = 3
WINDOW = 50, 95     # of a positive's score, in hundredths

LOWEST = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's recursion; odd sides are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALL:
        return np.einsum("ik,jk->ij", a, np.ascontiguousarray(b.T))
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest allowed scores of each row, the first of equal ones."""
    left, rows, found = np.where(allowed, scores, LOWEST), np.arange(len(scores)), []
    for _ in range(k):
        at = left.argmax(1)
        some = left[rows, at] > LOWEST
        found.append((rows[some], at[some]))
        left[rows, at] = LOWEST
    return tuple(np.concatenate(x) for x in zip(*found))


def _load(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.combine_chunks().sort_by("vec_id")
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"].chunk(0))


def _answer(block: tuple, rows: pa.RecordBatch, find) -> pa.RecordBatch:
    """What ``find`` gets from the scores of each tile: columns by name."""
    ids, labels, vectors = block
    found = []
    for start in range(0, rows.num_rows, TILE_ROWS):
        tile = rows.slice(start, TILE_ROWS)
        anchors = matrix(tile.column("vector"))
        width = max(anchors.shape[1], vectors.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, vectors))
        found.append(find(multiply(a, b.T), ids, labels, tile))
    return pa.RecordBatch.from_pydict({name: np.concatenate([f[name] for f in found]) for name in found[0]})


def _positives(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, tile: pa.RecordBatch, k: int) -> dict:
    anchors = tile.column("anchor_id").to_numpy()
    alike = (tile.column("label").to_numpy()[:, None] == labels) & (anchors[:, None] != ids)
    row, column = _best(scores, alike, k)
    return {"anchor_id": anchors[row], "positive_id": ids[column], "positive_score": scores[row, column]}


def _negatives(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, tile: pa.RecordBatch, k: int, window: tuple) -> dict:
    anchors, other = tile.column("anchor_id").to_numpy(), tile.column("label").to_numpy()[:, None] != labels
    positives = tile.column("positives")
    owner, positives = np.repeat(np.arange(len(anchors)), positives.value_lengths().to_numpy()), positives.flatten()
    positive_ids, goals = (positives.field(f).to_numpy() for f in ("positive_id", "positive_score"))
    least, most = window
    found = []
    for nth in range(np.bincount(owner).max()):  # the first positive of each anchor, then the second ...
        some = np.flatnonzero(np.arange(len(owner)) - np.searchsorted(owner, owner) == nth)
        # bounds by the hundred and the rest, since a hundredfold score may not fit into 64 bits
        whole, rest = np.divmod(goals[some], 100)
        low, high = whole * least - (-rest * least // 100), whole * most + rest * most // 100
        at = scores[owner[some]]
        row, column = _best(at, other[owner[some]] & (at >= low[:, None]) & (at <= high[:, None]), k)
        found.append((anchors[owner[some]][row], positive_ids[some][row], goals[some][row], ids[column], at[row, column]))
    names = "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"
    return dict(zip(names, map(np.concatenate, zip(*found))))


def mine(embeddings: DataFrame, anchors: Column, scale: int = 256, positives: int = POSITIVES,
         negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the hard negatives of
    the rows for which ``anchors`` holds.

    ``embeddings`` has vec_id, embedding and label. Components are multiplied by
    ``scale`` and rounded down; a score is the inner product with the anchor. An anchor's
    positives are the best rows of its label; the negatives of each are the best rows
    of other labels within ``window``. Ties go to the smaller id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(embeddings.where(F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("long").alias("label"), anchors.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")), "integer-vectors")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "label", "vector")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asking = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    def best(found: DataFrame, group: list[str], kind: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint"
    found = ask(held, asking.select("*", every), ["block"], _load, partial(_answer, find=partial(_positives, k=positives)), schema)
    pairs = stored(best(found, ["anchor_id"], "positive", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    found = ask(held, asking.join(pairs, "anchor_id").select("*", every), ["block"], _load,
                partial(_answer, find=partial(_negatives, k=negatives, window=window)),
                f"{schema}, negative_id bigint, negative_score bigint")
    return best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
