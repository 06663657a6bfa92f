"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

The distinct vectors are dealt at random into shards, and each shard gets a
graph. Its nodes are in random order; level 0 links all of them and every higher
level the first sixteenth of the one below. A level is a flat array with a fixed
number of neighbours for each node. A search enters at the top, follows links to
ever nearer nodes, and goes down; many searches walk side by side. Each
shard gives its best, and these are merged.

* Vectors that are null, empty or zero, or hold null or non-finite components, take no part.
* Vectors are compared only with those of equal length.
* Equal vectors are one node, which keeps the smallest ids, as many as a search can return.
* Rows repeated with one id count once. Other columns are left out; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardspend.llm.blocks import ask, matrix
from cardspend.llm.storage import stored

LINKS = 16   # neighbours of a node on each level, and nodes of a level for one of the next
BEAM = 64    # nearest nodes that a walk keeps while the graph is built
WIDE_BEAM = 128  # and while it is searched, at least
STEP = 512   # walks side by side
# A shard has one of so many parts of all vectors, within these bounds: larger shards make searches cheaper.
SHARDS = 64
SHARD_ROWS = 4_096, 262_144


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between rows of each pair of matrices."""
    far = (x ** 2).sum(-1)[..., :, None] + (y ** 2).sum(-1)[..., None, :] - 2 * x @ np.swapaxes(y, -1, -2)
    return np.maximum(far, 0)


def _sorted(far: np.ndarray, *others: np.ndarray, keep: int) -> tuple:
    """The ``keep`` smallest of each row, in order, and the same places of other arrays."""
    order = np.argsort(far, axis=1, kind="stable")[:, :keep]
    return tuple(np.take_along_axis(x, order, 1) for x in (far, *others))


class Graph:
    """Links between the rows of a matrix, whose order must be random."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, sizes = vectors, [len(vectors)]
        while sizes[-1] > LINKS:
            sizes.append(-(-sizes[-1] // LINKS))
        self.top = sizes.pop()  # nodes at which every walk starts
        self.levels = [np.full((size, LINKS), -1, dtype=np.int32) for size in sizes]
        start = 0
        while start < len(vectors) and self.levels:
            # a step has at most as many nodes as are linked already, and all of them reach up to the same level
            stop = min([start + min(max(start, self.top), STEP), *(size for size in (self.top, *sizes) if size > start)])
            self._add(start, stop)
            start = stop

    def _walk(self, level: int, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances and numbers of the nearest nodes that links lead to, nearest first; -1 where there are none."""
        links, rows = self.levels[level], np.arange(len(queries))
        squares = (queries ** 2).sum(1)

        def far(at, nodes, new):
            x = self.vectors[nodes]
            found = (x ** 2).sum(2) - 2 * (x @ queries[at][:, :, None])[:, :, 0] + squares[at][:, None]
            return np.where(new, np.maximum(found, 0), np.inf)

        seen = np.zeros((len(queries), len(links) + 1), dtype=bool)
        seen[:, -1] = True  # for the number -1
        new = ~seen[rows[:, None], starts]
        seen[rows[:, None], starts] = True
        pad = ((0, 0), (0, max(0, beam - starts.shape[1])))
        best, nodes = _sorted(np.pad(far(rows, starts, new), pad, constant_values=np.inf),
                              np.pad(starts, pad, constant_values=-1), keep=beam)
        done = np.isinf(best)
        while True:
            next_ = np.where(done, np.inf, best).argmin(1)
            at = np.flatnonzero(~done[rows, next_])
            if not len(at):
                return best, np.where(np.isinf(best), -1, nodes)
            done[at, next_[at]] = True
            near = links[nodes[at, next_[at]]]
            new = ~seen[at[:, None], near]
            seen[at[:, None], near] = True
            found = far(at, near, new)
            best[at], nodes[at], done[at] = _sorted(np.concatenate([best[at], found], 1), np.concatenate([nodes[at], near], 1),
                                                    np.concatenate([done[at], np.isinf(found)], 1), keep=beam)

    def _spread(self, far: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Neighbours out of candidates that are sorted by distance: first those nearer to the node than to
        any neighbour before them, so that links lead in all directions, then the nearest of the rest."""
        x = self.vectors[nodes]
        apart = _distances(x, x)
        chosen = np.zeros(nodes.shape, dtype=bool)
        for i in range(nodes.shape[1]):
            hidden = (chosen & (apart[:, i] < far[:, i, None])).any(1)
            chosen[:, i] = ~hidden & np.isfinite(far[:, i]) & (chosen.sum(1) < LINKS)
        order = np.argsort(np.where(np.isinf(far), 2, 1 - chosen), axis=1, kind="stable")[:, :LINKS]
        out = np.take_along_axis(np.where(np.isinf(far), -1, nodes), order, 1)
        return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1)

    def _add(self, start: int, stop: int) -> None:
        new, ids = self.vectors[start:stop], np.arange(start, stop)
        mates = _distances(new, new)
        np.fill_diagonal(mates, np.inf)
        mates, mate_ids = _sorted(mates, np.tile(ids, (len(ids), 1)), keep=LINKS)
        starts = np.tile(np.arange(min(start, self.top)), (len(ids), 1))
        for level in reversed(range(len(self.levels))):
            linked = start < len(self.levels[level])
            far, near = self._walk(level, new, starts, BEAM if linked else LINKS) if start else (mates[:, :0], mate_ids[:, :0])
            starts = near[:, :LINKS]
            if linked:
                chosen = self._spread(*_sorted(np.concatenate([far, mates], 1), np.concatenate([near, mate_ids], 1), keep=BEAM))
                self.levels[level][start:stop] = chosen
                self._link_back(level, np.repeat(ids, LINKS), chosen.ravel())

    def _link_back(self, level: int, sources: np.ndarray, targets: np.ndarray) -> None:
        """Offer each target its source as a neighbour."""
        links = self.levels[level]
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        far = ((self.vectors[sources] - self.vectors[targets]) ** 2).sum(1)
        order = np.lexsort((far, targets))
        sources, targets = sources[order], targets[order]
        firsts = np.flatnonzero(np.diff(targets, prepend=-1))
        place = np.arange(len(targets)) - np.repeat(firsts, np.diff(firsts, append=len(targets)))
        offers = np.full((len(firsts), LINKS), -1)
        row = np.cumsum(np.diff(targets, prepend=-1) != 0) - 1
        offers[row[place < LINKS], place[place < LINKS]] = sources[place < LINKS]
        for i in range(0, len(firsts), STEP):
            at, some = targets[firsts[i:i + STEP]], offers[i:i + STEP]
            old = links[at]
            some = np.where((some[:, :, None] == old[:, None, :]).any(2), -1, some)
            both = np.concatenate([old, some], 1)
            far = np.where(both < 0, np.inf, ((self.vectors[both] - self.vectors[at][:, None]) ** 2).sum(2))
            links[at] = self._spread(*_sorted(far, both, keep=2 * LINKS))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances and numbers of about the k nearest nodes of each query; -1 where there are fewer."""
        step = int(np.clip(2 ** 23 // len(self.vectors), 16, STEP))
        out = []
        for i in range(0, len(queries), step):
            some = queries[i:i + step]
            near = np.tile(np.arange(self.top), (len(some), 1))
            for level in reversed(range(len(self.levels))):
                _, near = self._walk(level, some, near[:, :LINKS], LINKS if level else max(WIDE_BEAM, 2 * k))
            far = np.sqrt(((self.vectors[near] - some[:, None]) ** 2).sum(2))
            out.append(_sorted(np.where(near < 0, np.inf, far), near, keep=k))
        far, near = map(np.concatenate, zip(*out))
        return far, np.where(np.isinf(far), -1, near)


def _vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that can be compared."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", vector.alias("vector")).where(finite & F.exists("vector", lambda x: x != 0))


def search(embeddings: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k rows nearest to each row for which ``queries`` holds.

    ``embeddings`` has vec_id and embedding. The score is the Euclidean distance
    in double precision; ties go to the smaller vec_id. A row doesn't find its own id.
    """
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = _vectors(embeddings).withColumn("place", smallest).where(F.col("place") <= k + 1) \
        .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("width", F.size("vector"))
    distinct = stored(distinct, "distinct-vectors")
    least, most = SHARD_ROWS
    share = F.least(F.greatest(F.ceil(F.col("count") / SHARDS), F.lit(least)), F.lit(most))
    shards = stored(distinct.groupBy("width").count().select("width", F.ceil(F.col("count") / share).cast("int").alias("shards")), "shards")
    held = distinct.join(shards, "width").select(
        "width", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int").alias("shard"), "vector", "ids")
    asking = _vectors(embeddings.where(queries)).withColumn("width", F.size("vector")).join(shards, "width").select(
        "width", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "vector", F.col("vec_id").alias("query_id"))

    def load(rows: pa.Table) -> tuple[Graph, pa.Array]:
        rows = rows.combine_chunks()
        order = np.random.default_rng(len(rows)).permutation(len(rows))
        return Graph(matrix(rows["vector"].chunk(0))[order]), rows["ids"].chunk(0).take(pa.array(order))

    def answer(shard: tuple[Graph, pa.Array], rows: pa.RecordBatch) -> pa.RecordBatch:
        graph, ids = shard
        far, near = graph.search(matrix(rows.column("vector")), k + 1)
        asked = np.repeat(rows.column("query_id").to_numpy(), near.shape[1])[near.ravel() >= 0]
        far, near = far[near >= 0], near[near >= 0]
        ids = ids.take(pa.array(near))
        sizes, vec_ids = ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
        asked, far = np.repeat(asked, sizes), np.repeat(far, sizes)
        other = asked != vec_ids
        return pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (asked, vec_ids, far)], ["query_id", "vec_id", "score"])

    found = ask(held, asking, ["width", "shard"], load, answer, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
