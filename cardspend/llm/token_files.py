"""Token ids as compressed files, by range asymmetric numeral systems (rANS).

All files share one table of token frequencies, counted over the whole corpus and
scaled to a power of two. Documents are stored in ascending id order in blocks that
decode independently. Within a block the ids are dealt over interleaved coder
states, which numpy steps together. Every so often the states are kept as a
checkpoint, from which decoding can start, and each block has a checksum.

A file is a Parquet table with one row per block, so that Spark's commit protocol
guards it on any store and each task reads its own blocks.

* A null or empty text holds only the end id. Null document ids come first.
* Repeated rows are stored one after another. Other columns are left out.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardspend.llm import words
from cardspend.llm.storage import stored

LANES = 1024
SCALE_BITS = 20
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 256
BLOCK_BYTES = 4 << 20  # of text whose distinct words are encoded together
WORDS_KNOWN = 200_000  # whose ids a task keeps for its later blocks

# Steps before the merges that only lower letters and part words, digits and marks.
PLAIN_STEPS = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]})
# Such steps part these chunks into marks, a word and marks. Apostrophes can belong to either.
_MARKS = r"([!-&(-/:-@\[-`{-~]*)"
_MARKED_WORD = re.compile(f"{_MARKS}([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+){_MARKS}")
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2 ** SCALE_BITS``, at least 1 for each id that occurs."""
    total = 1 << SCALE_BITS
    frequency = np.where(counts > 0, np.maximum(1, counts * (total / max(1, counts.sum()))).astype(np.int64), 0)
    while (excess := int(frequency.sum()) - total) and counts.any():
        largest = int(frequency.argmax())
        frequency[largest] -= min(excess, frequency[largest] // 2) if excess > 0 else excess
    return frequency


def encode_block(ids: np.ndarray, frequency: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(payload, coder states, payload word) of every checkpoint, the first at the block's start."""
    steps = -(-len(ids) // LANES)
    padded = np.concatenate([ids, np.full(steps * LANES - len(ids), frequency.argmax())]).reshape(steps, LANES)
    f, low = frequency.astype(np.uint64), (np.cumsum(frequency) - frequency).astype(np.uint64)
    state, emitted, checkpoints, n = np.full(LANES, _LOW), [], [], 0
    for step in range(steps - 1, -1, -1):
        share = f[padded[step]]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        emitted.append(state[full].astype(np.uint32))
        n += len(emitted[-1])
        state[full] >>= _WORD
        whole, rest = np.divmod(state, share)
        state = (whole << _SCALE) + rest + low[padded[step]]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((state.copy(), n))
    payload = np.concatenate(emitted[::-1]) if emitted else np.zeros(0, np.uint32)
    return (payload.tobytes(), b"".join(s.tobytes() for s, _ in checkpoints[::-1]),
            np.array([len(payload) - at for _, at in checkpoints[::-1]], dtype=np.int64).tobytes())


def decode_block(payload: bytes, states: bytes, at: bytes, n: int, frequency: np.ndarray,
                 symbols: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """Ids of a block from a checkpoint on. ``symbols`` is ``np.repeat(ids, frequency)``."""
    f, low = frequency.astype(np.uint64), (np.cumsum(frequency) - frequency).astype(np.uint64)
    stream = np.frombuffer(payload, dtype=np.uint32)
    state = np.frombuffer(states, dtype=np.uint64).reshape(-1, LANES)[checkpoint].copy() if n else np.zeros(0, np.uint64)
    position = int(np.frombuffer(at, dtype=np.int64)[checkpoint]) if n else 0
    steps = -(-n // LANES)
    out = np.empty((steps - checkpoint * CHECKPOINT_STEPS, LANES), dtype=np.int32)
    for step in range(len(out)):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        out[step] = found = symbols[slot]
        state = f[found] * (state >> _SCALE) + slot - low[found]
        empty = np.flatnonzero(state < _LOW)
        state[empty] = state[empty] << _WORD | stream[position:position + len(empty)]
        position += len(empty)
    return out.ravel()[:n - checkpoint * CHECKPOINT_STEPS * LANES]


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, ids) of chunks without white space, which no token crosses.

    Chunks are encoded together, set apart by a control character that none of them has,
    or one by one if they have them all.
    """
    mark = next((m for m in map(chr, range(1, 9)) if not any(m in c for c in chunks)
                 and len(tokenizer.encode(m, add_special_tokens=False).ids) == 1), None)
    step = 2000
    if mark is None:
        single = [np.array(e.ids, dtype=np.int32) for i in range(0, len(chunks), step)
                  for e in tokenizer.encode_batch(chunks[i:i + step], add_special_tokens=False)]
        return np.cumsum([0, *map(len, single)]), np.concatenate(single)
    mark_id = tokenizer.encode(mark, add_special_tokens=False).ids[0]
    texts = ["".join(f"{c} {mark} " for c in chunks[i:i + step]) for i in range(0, len(chunks), step)]
    ids = np.concatenate([np.array(tokenizer.encode(t, add_special_tokens=False).ids, dtype=np.int32) for t in texts]
                         or [np.zeros(0, np.int32)])
    marks = np.flatnonzero(ids == mark_id)
    if len(marks) != len(chunks):
        raise ValueError("the tokenizer joins tokens over white space")
    return np.concatenate([[0], marks - np.arange(len(marks))]), np.delete(ids, marks)


def is_plain(tokenizer_json: str) -> bool:
    """Whether words can go to the merges directly, without the tokenizer's steps before them."""
    steps = json.loads(tokenizer_json)
    return (steps["normalizer"], steps["pre_tokenizer"]) == PLAIN_STEPS


def _encode_words(tokenizer: Tokenizer, chunks: list[str], known: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What ``_encode_chunks`` returns, for a plain tokenizer: each distinct word is merged once, whatever its case and marks.

    ``known`` has the ids of words and marks, and gets more.
    """
    def ids(piece: str) -> bytes:
        if (found := known.get(piece)) is None:
            # the merges take each byte as a character
            symbols = piece if piece.isascii() else tokenizer.pre_tokenizer.pre_tokenize_str(piece)[0][0]
            found = array("i", [token.id for token in tokenizer.model.tokenize(symbols)]).tobytes()
            if len(known) < WORDS_KNOWN:  # common words come early
                known[piece] = found
        return found

    encoded, others = [], []
    for i, chunk in enumerate(chunks):
        if match := _MARKED_WORD.fullmatch(chunk):
            before, word, after = match.groups()
            found = ids(word.lower())
            if before or after:
                found = (before and ids(before) or b"") + found + (after and ids(after) or b"")
            encoded.append(found)
        else:
            others.append(i)
            encoded.append(b"")
    if others:
        offsets, values = _encode_chunks(tokenizer, [chunks[i] for i in others])
        for i, start, stop in zip(others, offsets, offsets[1:]):
            encoded[i] = values[start:stop].tobytes()
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    return words.starts(sizes), np.frombuffer(b"".join(encoded), np.int32)


def tokenize(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Blocks (part, before, doc_ids, lengths, n, ids) of texts: their packed ids, each text's with the end id.

    ``before`` counts the ids before the block in its partition.
    """
    plain = is_plain(tokenizer_json)

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        part, before, known = TaskContext.get().partitionId(), 0, {}
        for table in words.blocks(batches, "text", BLOCK_BYTES):
            flat = pc.replace_substring_regex(pc.fill_null(table.column("text").cast(pa.large_string()), ""), r"[\t-\r]", " ")
            counts, codes, chunks = words.coded(pc.split_pattern(flat, " "))
            offsets, values = _encode_words(tokenizer, chunks, known) if plain else _encode_chunks(tokenizer, chunks)
            ids, sizes = words.gather(offsets, values, codes)
            ends = words.starts(sizes)[words.starts(counts)]
            ids = np.insert(ids, ends[1:], end_id)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before]), pa.array([table.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(ends) + 1], pa.list_(pa.int64())), pa.array([len(ids)]), pa.array([words.pack(ids)], pa.binary())],
                ["part", "before", "doc_ids", "lengths", "n", "ids"])
            before += len(ids)

    return documents.select("doc_id", "text").mapInArrow(
        tokenized, "part int, before bigint, doc_ids array<bigint>, lengths array<bigint>, n bigint, ids binary")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            more = np.bincount(words.unpack(ids.as_py()))
            longer, shorter = (more, counts) if len(more) > len(counts) else (counts, more)
            counts = longer.copy()
            counts[:len(shorter)] += shorter
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["id", "n"])


def write(documents: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode the texts of (doc_id, text) and write them in id order to a new folder."""
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    tokens = stored(tokenize(ordered, tokenizer_json, end_id), "tokens")
    # one row per id of the vocabulary, and one per partition
    counts = tokens.select("ids").mapInArrow(_counted, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    totals = tokens.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").toPandas()
    histogram = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    histogram[counts["id"]] = counts["n"]
    frequency = scaled(histogram)
    first = dict(zip(totals["part"].tolist(), words.starts(totals["n"].to_numpy()).tolist()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[tuple]) -> pa.RecordBatch:
            ids = np.concatenate([r[2] for r in rows])
            payload, states, at = encode_block(ids, frequency)
            columns = [[rows[0][1]], [[r[0] for r in rows]], [[r[1] for r in rows]], [[len(r[2]) for r in rows]], [len(ids)],
                       [zlib.crc32(ids.astype("<u4").tobytes())], [payload], [states], [at]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(),
                pa.binary(), pa.binary(), pa.binary()))], BLOCK_COLUMNS)

        held, size = [], 0
        for batch in batches:
            for row in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                ids, ends = words.unpack(row["ids"]), words.starts(np.array(row["lengths"]))
                for doc_id, start, stop in zip(row["doc_ids"], ends.tolist(), ends[1:].tolist()):
                    held.append((doc_id, first[row["part"]] + row["before"] + start, ids[start:stop]))
                    size += stop - start
                    if size >= BLOCK_TOKENS:
                        yield block(held)
                        held, size = [], 0
        if held:
            yield block(held)

    # a stored table is read back in any order
    in_order = tokens.repartitionByRange(partitions, "part", "before").sortWithinPartitions("part", "before")
    in_order.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(frequency.tolist(),)], "frequency array<bigint>").write.parquet(f"{path}/frequencies")


BLOCK_COLUMNS = ["first", "doc_ids", "starts", "lengths", "n_tokens", "crc32", "payload", "states", "state_at"]
BLOCK_SCHEMA = ("first bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>, n_tokens bigint, "
                "crc32 bigint, payload binary, states binary, state_at binary")


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document; a block whose checksum differs fails the read."""
    table = spark.read.parquet(f"{path}/frequencies").first()
    frequency = np.array(table["frequency"], dtype=np.int64)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.repeat(np.arange(len(frequency), dtype=np.int32), frequency)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["payload"], row["states"], row["state_at"], row["n_tokens"], frequency, symbols)
                if zlib.crc32(ids.astype("<u4").tobytes()) != row["crc32"]:
                    raise ValueError(f"the block of tokens from {row['first']} on is damaged")
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["starts"], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(words.starts(np.array(row["lengths"])), pa.int32()), pa.array(ids))],
                    ["doc_id", "start", "ids"])

    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").mapInArrow(
        decoded, "doc_id bigint, start bigint, ids array<int>")
