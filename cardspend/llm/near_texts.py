"""Near-duplicate texts: a Jaccard join over five-word shingles by chosen paths.

1. Each text becomes a set of shingle hashes. Equal sets are one node, so exact
   copies cost nothing more. A node carries min-hashes and a 128-bit sketch.
2. Nodes are split recursively: each path samples one or two of the min-hashed
   shingles, and nodes that share them go on together. Small buckets are compared
   pairwise by sketch. In a large one, nodes are compared with one pivot, and
   those much like it leave the bucket, so a crowd of copies never makes all
   pairs. ``RUNS`` independent trees bring the recall at the threshold above 99 %.
3. Sketches only have to find groups that hold every true pair. Within a group,
   exact similarities of all pairs are computed in blocks of bounded size.

The result has one row per document: its class (the smallest document id that
links lead to) and its number of links, copies included.

* Texts of fewer than five words are one shingle. Texts without words, and null,
  link with nothing. A null id counts as larger than any other.
* Repeated rows link with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.llm import words
from cardspend.llm.graph import components
from cardspend.llm.storage import stored

SHINGLE = 5
THRESHOLD = 0.8
RUNS = 10
LEVELS = 3
SKETCH = 128
BLOCK_BYTES = 4 << 20
SMALL = 12
# Sketched similarities have a standard error of 0.05 at the threshold and 0.09 at 0.
GROUPED = 0.4
LEAVES = 0.7
# Rows and bytes of one side of an exact comparison.
SIDE_ROWS = 1200
SIDE_BYTES = 16 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """Sorted distinct 32-bit shingle hashes of each text."""
    flat = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[\t-\r]", " ")
    counts, codes, chunks = words.coded(pc.split_pattern(flat, " "))
    hashes = np.array([xxhash.xxh3_64_intdigest(c) for c in chunks], dtype=np.uint64)
    blank = np.array([not c for c in chunks], dtype=bool)
    if blank.any():
        row, filled = np.repeat(np.arange(len(counts)), counts), ~blank[codes]
        codes, counts = codes[filled], np.bincount(row[filled], minlength=len(counts))
    line = hashes[codes]
    rolled = line.copy()
    for k in range(1, min(SHINGLE, len(line))):
        rolled[:len(line) - k] = rolled[:len(line) - k] * _ODD + line[k:]
    rolled = (_mix(rolled) >> np.uint64(32)).astype(np.uint32)
    sets = []
    for start, n in zip(words.starts(counts), counts):
        if n >= SHINGLE:
            sets.append(np.unique(rolled[start:start + n - SHINGLE + 1]))
        else:  # the rolled hash would reach into the next text
            sets.append(np.array([xxhash.xxh32_intdigest(line[start:start + n].tobytes())] if n else [], dtype=np.uint32))
    return sets


def _paths(minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, its keys by level) of every path: a path goes on by 1.25 sampled coordinates on average."""
    row = np.tile(np.arange(len(minima)), RUNS)
    key = _mix(np.repeat(np.arange(1, RUNS + 1, dtype=np.uint64), len(minima)) * _ODD)
    keys = np.empty((len(row), 0), dtype=np.uint64)
    for _ in range(LEVELS):
        forks = np.flatnonzero(_mix(key + np.uint64(1)) % np.uint64(4) == 0)
        at = np.concatenate([np.arange(len(row)), forks])
        draw = _mix(key[at] + np.concatenate([np.full(len(row), 2), np.full(len(forks), 3)]).astype(np.uint64))
        coordinate = (draw % np.uint64(SKETCH)).astype(np.int64)
        row = row[at]
        key = _mix(draw ^ (minima[row, coordinate].astype(np.uint64) * _ODD))
        keys = np.column_stack([keys[at], key])
    return row, keys


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    draw = np.random.default_rng(7)
    factors = draw.integers(1 << 31, size=(SKETCH, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(1 << 32, size=(SKETCH, 1), dtype=np.uint32)
    for table in words.blocks(batches, "text", BLOCK_BYTES):
        sets = shingle_sets(table.column("text"))
        minima = np.zeros((len(sets), SKETCH), dtype=np.uint32)
        for i, shingles in enumerate(sets):
            for start in range(0, len(shingles), 4096):
                part = (shingles[start:start + 4096] * factors + shifts).min(axis=1)
                minima[i] = np.minimum(minima[i], part) if start else part
        bits = np.packbits((_mix(minima.astype(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
        row, keys = _paths(minima)
        order = np.argsort(row, kind="stable")
        path_starts = np.searchsorted(row[order], np.arange(len(sets) + 1))
        paths = pa.ListArray.from_arrays(pa.array(path_starts, pa.int32()), pa.ListArray.from_arrays(
            pa.array(np.arange(len(row) + 1) * LEVELS, pa.int32()), pa.array(keys[order].view(np.int64).ravel())))
        yield from pa.table({
            "doc_id": table.column("doc_id"), "text_hash": table.column("text_hash"),
            "node": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            "low": bits[:, 0], "high": bits[:, 1], "paths": paths,
            "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
        }).combine_chunks().to_batches()


def _alike(a: str, b: str) -> Column:
    """Similarity estimated from the share of equal sketch bits."""
    differing = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high"))
    return 1 - 2 * differing / SKETCH


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join every pair of nodes at the threshold, and some below it, into groups."""
    rows = nodes.select(F.struct("node", "low", "high").alias("x"), F.explode("paths").alias("path"))
    links = []
    for level in range(LEVELS):
        rows = rows.withColumn("key", F.get("path", F.lit(level)))
        stats = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("x").alias("pivot")).where("n > 1")
        rows = stored(rows.join(stats, "key").withColumn("alike", _alike("x", "pivot")), "paths")
        near_pivot = rows.where((F.col("alike") >= GROUPED) & (F.col("x.node") != F.col("pivot.node")))
        links.append(near_pivot.select(F.col("x.node").alias("a"), F.col("pivot.node").alias("b")).distinct())
        rest = rows.where(F.col("alike") < LEAVES)
        small = rest.where(F.col("n") <= SMALL).select("key", "x").distinct()
        pairs = small.join(small.select("key", F.col("x").alias("y")), "key").where("x.node < y.node")
        links.append(pairs.where(_alike("x", "y") >= GROUPED).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
        rows = rest.where(F.col("n") > SMALL).select("key", "x", "path")
    crowded = rows.select(F.col("key").alias("grp"), "x.*").distinct()
    links.append(in_cells(crowded, F.ceil(F.count("*") / SIDE_ROWS), _sketched).select("a", "b"))
    found = links[0]
    for more in links[1:]:
        found = found.unionAll(more)
    return found.distinct()


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets share."""
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(tokens, return_inverse=True, return_counts=True)
    common = times > 1
    new_code = np.cumsum(common) - 1
    keep = common[code]
    code, owner = new_code[code[keep]], owner[keep]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        lo, hi = np.searchsorted(code, [start, start + width])
        part = np.zeros((len(sets), min(width, int(common.sum()) - start)), dtype=np.float32)
        part[owner[lo:hi], code[lo:hi] - start] = 1
        shared += part @ part.T
    return shared


def roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row that links lead to, for each row of a symmetric matrix."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _spanning(rows: list[dict], linked: np.ndarray) -> Iterator[tuple[bytes, bytes, int]]:
    """For each linked row: its node, the smallest one that links lead to, and its number of links."""
    side = np.array([r["side"] for r in rows])
    if rows[0]["i"] != rows[0]["j"]:
        linked = linked & (side[:, None] != side[None, :])
    np.fill_diagonal(linked, False)
    counts = linked @ np.array([r.get("copies", 1) for r in rows])
    for row, root, n in zip(rows, roots(linked), counts):
        if n:
            yield row["node"], rows[root]["node"], int(n)


def _sketched(rows: list[dict]) -> Iterator[tuple[bytes, bytes, int]]:
    """Links between rows whose sketches are alike."""
    differing = sum(np.bitwise_count(half[:, None] ^ half[None, :]).astype(np.int16)
                    for half in (np.array([r[name] for r in rows], dtype=np.int64).view(np.uint64) for name in ("low", "high")))
    return _spanning(rows, 1 - 2 * differing / SKETCH >= GROUPED)


def _exact(rows: list[dict]) -> Iterator[tuple[bytes, bytes, int]]:
    """Links between rows whose shingles have the threshold's similarity."""
    sets = [np.frombuffer(r["shingles"], dtype=np.uint32) for r in rows]
    size, shared = np.array([len(s) for s in sets]), _shared(sets)
    return _spanning(rows, shared >= THRESHOLD * (size[:, None] + size[None, :] - shared) - 1e-6)


def in_cells(members: DataFrame, sides: Column, judge: Callable[[list[dict]], Iterator[tuple]]) -> DataFrame:
    """(a, b, n_links) from judging all pairs within each ``grp``, in cells of bounded size.

    A group is dealt into ``sides``, an aggregate of its rows, and a cell holds two of them.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int64()))],
                                              ["a", "b", "n_links"])

        held, key, found = [], None, []
        for batch in batches:
            for row in batch.to_pylist():
                now = (row["grp"], row["i"], row["j"])
                if now != key and held:
                    found.extend(judge(held))
                    held = []
                    if len(found) > 10000:
                        yield out(found)
                        found = []
                key = now
                held.append(row)
        if held:
            found.extend(judge(held))
        yield out(found)

    sizes = members.groupBy("grp").agg(sides.cast("int").alias("sides"))
    cells = members.join(sizes, "grp").withColumn("side", F.pmod(F.xxhash64("node"), F.col("sides")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))) \
        .withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")}).drop("sides", "other")
    return cells.repartition("grp", "i", "j").sortWithinPartitions("grp", "i", "j") \
        .mapInArrow(judged, "a binary, b binary, n_links bigint")


def classes(documents: DataFrame) -> DataFrame:
    """One row (doc_id, text_hash, class_id, n_links, kept) per document (doc_id, text).

    ``kept`` marks one text of each class, the one with the smallest id.
    """
    texts = stored(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _signed, "doc_id bigint, text_hash bigint, node binary, low bigint, high bigint, "
                 "paths array<array<bigint>>, shingles binary"), "shingles")
    with_words = texts.where("node is not null")
    copies = with_words.groupBy("node").agg(F.count("*").alias("copies"))
    signed = with_words.select("node", "low", "high", "paths").dropDuplicates(["node"])
    groups = components(candidate_links(signed))
    sets = with_words.select("node", "shingles").join(groups.select("node"), "node", "left_semi") \
        .dropDuplicates(["node"]).join(copies, "node")
    links = stored(in_cells(
        sets.join(groups.withColumnRenamed("component", "grp"), "node"),
        F.greatest(F.ceil(F.count("*") / SIDE_ROWS), F.ceil(F.sum(F.length("shingles")) / SIDE_BYTES)), _exact), "links")
    counted = links.groupBy("a").agg(F.sum("n_links").alias("n_links")).withColumnRenamed("a", "node")
    per_node = copies.join(counted, "node", "left").join(components(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("class"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = texts.select("doc_id", "text_hash", "node").join(per_node, "node", "left")
    alone = rows.where("class is null").select(
        "doc_id", "text_hash", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("kept"))
    # nulls sort last in the chosen document
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    chosen = rows.where("class is not null").groupBy("class").agg(F.min(first).alias("first"))
    return rows.where("class is not null").join(chosen, "class").select(
        "doc_id", "text_hash", F.col("first.doc_id").alias("class_id"), "n_links",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"),
    ).unionAll(alone)


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents without near copies: one of each class stays, with all its columns."""
    kept = classes(documents).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    hashed = documents.withColumn("_text", F.xxhash64("text"))
    return hashed.join(kept, hashed["doc_id"].eqNullSafe(kept["_id"]) & (hashed["_text"] == kept["_hash"]), "left_semi") \
        .dropDuplicates(["doc_id", "_text"]).drop("_text")
