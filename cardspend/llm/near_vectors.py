"""Near-duplicate embeddings by product quantisation.

Coarse centres divide the unit vectors into inverted lists; what is left after
subtracting a centre is cut into subspaces and each part coded by its nearest of
up to 256 codewords. A vector visits the lists nearest to it. There, table
lookups estimate its cosine to every member; the member's stored coding error
bounds the estimate, so no pair above the threshold is lost within a list. The
pairs left are ranked again by exact cosine in double precision.

Equal vectors are one node that knows how many they are, so a crowd of copies is
compared once. Lists are compared in blocks of bounded size, and a block returns
counts and a spanning forest of its links, never all pairs.

* Vectors that are null, empty or zero, or hold null or non-finite components,
  link with nothing.
* Vectors link with others of their length only. Each length that occurs more than
  once has its own centres and lists.
* Repeated rows link with each other; ids may repeat. Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.llm.graph import components
from cardspend.llm.near_texts import roots
from cardspend.llm.storage import stored

THRESHOLD = 0.9
# Centres and codewords are fitted on at most this many vectors, drawn by hash.
SAMPLE = 8000
LISTS_PER_ROOT = 1.0  # lists for each unit of the square root of the number of vectors
MAX_LISTS = 4096
PROBES = 8
SUBSPACES = 8
CODEWORDS = 64
SIDE_ROWS = 1000


def _nearest(x: np.ndarray, centres: np.ndarray, k: int = 1) -> np.ndarray:
    """The k nearest centres of each row, nearest first."""
    far = (centres ** 2).sum(1) - 2 * x @ centres.T
    if k == 1:
        return far.argmin(1)[:, None]
    some = np.argpartition(far, k - 1, axis=1)[:, :k]
    return np.take_along_axis(some, np.argsort(np.take_along_axis(far, some, 1), axis=1, kind="stable"), 1)


def k_means(x: np.ndarray, k: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of Lloyd's algorithm, started from distinct rows."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]].copy()
    for _ in range(rounds):
        at = _nearest(x, centres)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, at, x)
        filled = np.bincount(at, minlength=len(centres))
        centres[filled > 0] = sums[filled > 0] / filled[filled > 0, None]
    return centres


def fit(sample: np.ndarray, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """Coarse centres, and codewords by subspace, of unit vectors."""
    centres = k_means(sample, lists)
    left = sample - centres[_nearest(sample, centres)[:, 0]]
    parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
    width = max(map(len, parts))
    books = np.zeros((len(parts), CODEWORDS, width))
    for m, columns in enumerate(parts):
        words = k_means(left[:, columns], CODEWORDS)
        books[m, :len(words), :len(columns)] = words
        books[m, len(words):, :len(columns)] = words[0]
    return centres, books


def _split(x: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Rows cut into subspaces: (row, subspace, component), padded with zeros."""
    out = np.zeros((len(x), len(books), books.shape[2]))
    for m, columns in enumerate(np.array_split(np.arange(x.shape[1]), len(books))):
        out[:, m, :len(columns)] = x[:, columns]
    return out


def _unit(batch: pa.RecordBatch, width: int) -> np.ndarray:
    x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), dtype=np.float64).reshape(-1, width)
    return x / np.linalg.norm(x, axis=1)[:, None]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of doubles, with a digest of these; null for those that can't be compared."""
    for batch in batches:
        vectors = []
        for value in batch.column("embedding"):
            x = np.array(value.as_py() or [], dtype=np.float64)
            largest = np.abs(x).max() if len(x) else 0
            # scaling first keeps the norm of huge and tiny components finite
            vectors.append((x / largest).tobytes() if np.isfinite(largest) and largest > 0 and np.isfinite(x).all() else None)
        digests = [None if v is None else xxhash.xxh3_128_digest(v) for v in vectors]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(digests, pa.binary()), pa.array(vectors, pa.binary())],
                                         ["vec_id", "digest", "vector"])


def _compared(batches: Iterator[pa.RecordBatch], centres: np.ndarray, books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links between visitors and members of each run of rows with equal (list, i, j)."""
    width = centres.shape[1]

    def judged(rows: list[dict]) -> list[tuple[int, int, int]]:
        member = np.array([r["member"] for r in rows])
        if not member.any() or member.all():
            return []
        x = np.frombuffer(b"".join(r["vector"] for r in rows), dtype=np.float64).reshape(-1, width)
        x = x / np.linalg.norm(x, axis=1)[:, None]
        ids, copies = np.array([r["uid"] for r in rows]), np.array([r["copies"] for r in rows])
        visitors, members = np.flatnonzero(~member), np.flatnonzero(member)
        centre = centres[rows[0]["list"]]
        codes = np.frombuffer(b"".join(rows[i]["code"] for i in members), dtype=np.uint8).reshape(len(members), -1)
        error = np.array([rows[i]["error"] for i in members])
        tables = np.einsum("vmd,mkd->mkv", _split(x[visitors], books), books)
        cosine = np.broadcast_to(x[visitors] @ centre, (len(members), len(visitors))).copy()
        for m in range(len(books)):
            cosine += tables[m][codes[:, m]]
        b, a = np.nonzero(cosine + error[:, None] >= THRESHOLD - 1e-6)
        exact = np.concatenate([np.einsum("pd,pd->p", x[visitors[a[s:s + 50000]]], x[members[b[s:s + 50000]]])
                                for s in range(0, len(a), 50000)] or [np.zeros(0)])
        found = (exact >= THRESHOLD) & (ids[visitors[a]] != ids[members[b]])
        a, b = a[found], b[found]
        # a pair whose member also visits the visitor's own list is met there again, the other way round
        own = np.array([rows[i]["home"] for i in visitors])
        visits = np.array([rows[i]["probes"] for i in members])
        once = ~(visits[b] == own[a][:, None]).any(1)
        counts = np.bincount(visitors[a], copies[members[b]], len(rows)) \
            + np.bincount(members[b[once]], copies[visitors[a[once]]], len(rows))
        # one vector may stand on both sides
        _, same = np.unique(ids, return_inverse=True)
        linked = np.zeros((same.max() + 1,) * 2, dtype=bool)
        linked[same[visitors[a]], same[members[b]]] = linked[same[members[b]], same[visitors[a]]] = True
        unique = np.unique(ids)
        totals = np.bincount(same, weights=counts, minlength=len(unique)).astype(int)
        return [(int(unique[i]), int(unique[root]), int(totals[i]))
                for i, root in enumerate(roots(linked)) if totals[i] or root != i]

    def out(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n_links"])

    held, key = [], None
    for batch in batches:
        for row in batch.to_pylist():
            now = (row["list"], row["i"], row["j"])
            if now != key and held:
                yield out(judged(held))
                held = []
            key = now
            held.append(row)
    yield out(judged(held) if held else [])


def _links(usable: DataFrame, width: int, count: int) -> DataFrame:
    """(a, b, n_links) of ``count`` distinct vectors of ``width`` bytes: counts and a spanning forest of their links."""
    drawn = usable.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    sample = _unit(drawn, width // 8)
    lists = int(min(MAX_LISTS, len(sample), max(1, LISTS_PER_ROOT * count ** 0.5)))
    centres, books = fit(sample, lists)
    probes = min(PROBES, len(centres))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(batch, centres.shape[1])
                near = _nearest(x, centres, probes)
                left = _split(x - centres[near[:, 0]], books)
                code = np.stack([_nearest(left[:, m], books[m])[:, 0] for m in range(len(books))], axis=1)
                error = np.sqrt(((left - books[np.arange(len(books)), code]) ** 2).sum((1, 2)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("uid"), batch.column("copies"), batch.column("vector"), pa.array(near[:, 0], pa.int32()),
                    pa.array(near.tolist(), pa.list_(pa.int32())), pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary()),
                    pa.array(error)], ["uid", "copies", "vector", "home", "probes", "code", "error"])

    index = stored(usable.select("uid", "copies", "vector").mapInArrow(
        coded, "uid bigint, copies bigint, vector binary, home int, probes array<int>, code binary, error double"), "index")
    visits = index.withColumn("list", F.explode("probes"))
    sides = index.groupBy(F.col("home").alias("list")).agg(F.ceil(F.count("*") / SIDE_ROWS).cast("int").alias("members")) \
        .join(visits.groupBy("list").agg(F.ceil(F.count("*") / SIDE_ROWS).cast("int").alias("visitors")), "list")
    sides = F.broadcast(sides)  # at most MAX_LISTS rows
    part = lambda n: F.pmod(F.xxhash64("uid"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["list", "i", "j", "member", "uid", "copies", "vector", "home", "probes", "code", "error"]
    members = index.withColumn("list", F.col("home")).join(sides, "list").withColumn("member", F.lit(True)) \
        .withColumn("i", part("members")).withColumn("j", every("visitors")).select(columns)
    visitors = visits.join(sides, "list").withColumn("member", F.lit(False)) \
        .withColumn("j", part("visitors")).withColumn("i", every("members")).select(columns)
    return stored(members.unionAll(visitors).repartition("list", "i", "j").sortWithinPartitions("list", "i", "j")
                   .mapInArrow(lambda b: _compared(b, centres, books), "a bigint, b bigint, n_links bigint"), "links")


def classes(embeddings: DataFrame) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per vector (vec_id, embedding)."""
    spark = embeddings.sparkSession
    vectors = stored(embeddings.select("vec_id", "embedding").mapInArrow(
        _usable, "vec_id bigint, digest binary, vector binary"), "vectors")
    nodes = stored(vectors.where("vector is not null").groupBy("digest", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")).withColumn("uid", F.monotonically_increasing_id()), "distinct")
    widths = nodes.groupBy(F.length("vector").alias("bytes")).count().where("count > 1").collect()
    links = reduce(DataFrame.unionAll, [_links(nodes.where(F.length("vector") == w["bytes"]), w["bytes"], w["count"]) for w in widths],
                   spark.createDataFrame([], "a bigint, b bigint, n_links bigint"))
    counts = links.groupBy(F.col("a").alias("uid")).agg(F.sum("n_links").alias("n_links"))
    found = nodes.select("uid", "digest", "copies", "first").join(counts, "uid", "left") \
        .join(components(links).withColumnRenamed("node", "uid"), "uid", "left") \
        .withColumn("component", F.coalesce("component", "uid"))
    smallest = found.groupBy("component").agg(F.min("first").alias("component_id"))
    classed = found.join(smallest, "component").select(
        "digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = vectors.where("digest is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return vectors.select("vec_id", "digest").join(classed, "digest").select("vec_id", "n_links", "component_id").unionAll(alone) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
