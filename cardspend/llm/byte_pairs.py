"""Byte-level BPE: texts to token ids and back.

Each task dictionary-codes its documents in blocks and stores them. The distinct
words of all blocks are then shuffled by hash, so that a word is encoded once for
the whole corpus, not once for each block: Spark's higher-order functions fold the
ranked merges over the byte arrays of these words, looking ranks up in a literal
table. The ids go back to the blocks that asked for them. Decoding concatenates
the byte strings of the ids.

* A null or empty text gives an empty list of ids.
* Repeated rows stay; each is encoded by itself.
* Other columns pass through unchanged, whatever their names; the text column
  is replaced by ``token_ids``.
"""

from __future__ import annotations

import base64
import functools
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.llm import words
from cardspend.llm.storage import stored

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text bytes that share one list of distinct words.
BLOCK_BYTES = 6 << 20

# Parts with this many distinct words are folded together. A part whose lists have
# more bytes than the second number is cut, and some of its words are folded again.
WORDS_FOLDED = 1 << 14
LISTS_BYTES = 16 << 20

SEPARATOR = b"\xff"  # between words; never part of UTF-8
DOCUMENTS = -1  # the part of a block that holds its documents

# The fold takes time quadratic in a word's length, so longer ones (an endless
# run of letters, say) go to the tokenizer library's linear merge instead.
LONGEST_FOLDED = 200

_POSITION_BITS = 8
_ID_BITS = 20
_NO_MERGE = 1 << (_ID_BITS + _POSITION_BITS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks (also their ids) from a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merges(ranks: dict[bytes, int]) -> np.ndarray:
    """Rows (left id, right id, merged id): the two tokens that each longer token is merged from."""
    rows = []
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            if ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                raise ValueError(f"token {rank} can't be merged from two tokens of lower rank")
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            rows.append((ranks[parts[0]], ranks[parts[1]], rank))
    return np.array(rows, dtype=np.int64).reshape(-1, 3)


def rank_table(rules: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A sparse (left, right) -> merged table with its rows laid over each other.

    ``cells[shift[left] + right]`` holds ``left << ID_BITS | merged`` if the pair
    merges, and the cell of another left id, or of none, otherwise.
    """
    cells = np.full(4 * size, -1, dtype=np.int64)
    shift = np.zeros(size, dtype=np.int64)
    order = np.argsort(rules[:, 0], kind="stable")
    lefts, begins = np.unique(rules[order, 0], return_index=True)
    draw = np.random.default_rng(0)
    for left, at in sorted(zip(lefts, np.split(order, begins[1:])), key=lambda row: -len(row[1])):
        offset = 0
        while (cells[offset + rules[at, 1]] >= 0).any():
            offset = int(draw.integers(3 * size))
        shift[left] = offset
        cells[offset + rules[at, 1]] = left << _ID_BITS | rules[at, 2]
    cells[cells < 0] = size << _ID_BITS
    return cells, shift


def _literal(numbers: np.ndarray) -> Column:
    return F.from_json(F.lit(str(numbers.tolist())), T.ArrayType(T.LongType()))


def fold_merges(word: Column, cells: Column, shift: Column) -> Column:
    """Ids of one word, given the ids of its bytes: merge the pair of lowest rank until none is left."""
    def merged(parts: Column, _: Column) -> Column:
        # lowest merged id of all neighbours, with its position in the low bits
        pairs = F.transform(parts, lambda left, i: F.shiftleft(
            F.get(cells, F.get(shift, left) + F.get(parts, i + 1)).bitwiseXOR(F.shiftleft(left, _ID_BITS)),
            _POSITION_BITS).bitwiseOR(i))
        apply = F.transform(F.array(F.array_min(pairs)), lambda best: F.when(
            best.between(0, _NO_MERGE - 1),
            F.concat(F.slice(parts, F.lit(1), best.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")),
                     F.array(F.shiftright(best, _POSITION_BITS)),
                     F.slice(parts, best.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int") + 3, F.size(parts)))
        ).otherwise(parts))
        return F.get(apply, F.lit(0))
    return F.when(F.size(word) < 2, word).otherwise(F.aggregate(F.sequence(F.lit(2), F.size(word)), word, merged))


def _chunks(texts: pa.ChunkedArray) -> pa.Array:
    """Texts cut before each space that another character than white space follows.

    No match of the split pattern crosses such a place, so chunks are split apart
    from each other with the same result.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "").combine_chunks()
    mark = next(m for m in map(chr, [0, *range(0xE000, 0xF8FF)]) if not pc.any(pc.match_substring(texts, m)).as_py())
    marked = pc.replace_substring(texts, " ", f"{mark} ")
    odd = pc.match_substring_regex(texts, r" ([\s\pZ\x{85}\x00-\x1f]|$)").to_numpy(zero_copy_only=False)
    if odd.any():
        cut = re.compile(r"(?= [^\s\x00-\x1f])")
        marked = pc.replace_with_mask(marked, pa.array(odd), pa.array(
            [cut.sub(mark, texts[i].as_py()) for i in np.flatnonzero(odd)], pa.large_string()))
    return pc.split_pattern(marked, mark)


def _word_codes(texts: pa.ChunkedArray, pattern: regex.Pattern) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code of each word, number of words of each text, distinct words)."""
    per_text, chunk_codes, chunks = words.coded(_chunks(texts))
    known: dict[str, int] = {}
    parts, sizes = array("i"), array("i")
    for chunk in chunks:
        found = pattern.findall(chunk)
        parts.extend([known.setdefault(w, len(known)) for w in found])
        sizes.append(len(found))
    del chunks
    encoded = np.array([w.encode() for w in known], dtype=object)
    del known  # the arrays below are large, too
    codes, chunk_sizes = words.gather(words.starts(np.array(sizes)), np.array(parts, dtype=np.int32), chunk_codes)
    return codes, np.diff(words.starts(chunk_sizes)[words.starts(per_text)]), encoded


def _split(batches: Iterator[pa.RecordBatch], text: str, n_parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: a row with the documents and word codes of each, then its distinct words in parts by hash."""
    pattern = regex.compile(SPLIT_PATTERN)
    for table in words.blocks(batches, text, BLOCK_BYTES):
        codes, counts, encoded = _word_codes(table.column(text), pattern)
        part = np.array([zlib.crc32(w) for w in encoded], dtype=np.int64) % n_parts
        order = np.argsort(part, kind="stable")
        used, begins = np.unique(part[order], return_index=True)
        lists = [SEPARATOR.join(group) for group in np.split(encoded[order], begins[1:])] if len(used) else []
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, (rest := table.drop_columns([text])).schema) as out:
            out.write_table(rest)
        nothing = [None] * len(used)
        yield pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().hex] * (len(used) + 1)),
            pa.array([DOCUMENTS, *used], pa.int32()),
            pa.array([None, *lists], pa.binary()),
            pa.array([sink.getvalue().to_pybytes(), *nothing], pa.binary()),
            *[pa.array([words.pack(numbers), *nothing], pa.binary()) for numbers in (codes, counts, part)],
        ], ["block", "part", "words", "rows", "codes", "counts", "parts"])
    pa.default_memory_pool().release_unused()  # this worker may wait beside those of later stages


def _distinct(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Distinct words of many lists, as ids of their bytes, and each list as codes of these."""
    first_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    @functools.cache
    def library() -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def row(known: dict[bytes, int], lists: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
        long_ids = {i: library().encode_ordinary(w.decode()) for i, w in enumerate(known) if len(w) > LONGEST_FOLDED}
        folded = [b"" if i in long_ids else w for i, w in enumerate(known)]
        offsets = words.starts(np.array([len(w) for w in folded]))
        symbols = first_ids[np.frombuffer(b"".join(folded), dtype=np.uint8)]
        block, part, codes = zip(*lists)
        return pa.RecordBatch.from_arrays([
            pa.array([block], pa.list_(pa.string())), pa.array([part], pa.list_(pa.int32())),
            pa.array([codes], pa.list_(pa.binary())),
            pa.ListArray.from_arrays(pa.array([0, len(folded)], pa.int32()),
                                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(symbols, pa.int64()))),
            pa.array([list(long_ids)], pa.list_(pa.int64())),
            pa.array([list(long_ids.values())], pa.list_(pa.list_(pa.int64()))),
        ], ["block", "part", "codes", "words", "long_at", "long_ids"])

    known, lists, size = {}, [], 0
    for batch in batches:
        for block, part, joined in zip(*(batch.column(name).to_pylist() for name in ("block", "part", "words"))):
            # words of another part are other words, so none is folded again after a cut between parts
            if len(known) >= WORDS_FOLDED and part != lists[-1][1] or size >= LISTS_BYTES:
                yield row(known, lists)
                known, lists, size = {}, [], 0
            codes = np.array([known.setdefault(w, len(known)) for w in joined.split(SEPARATOR)], dtype=np.int32)
            lists.append((block, part, words.pack(codes)))
            size += len(joined)
    if lists:
        yield row(known, lists)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of the words of each list, and how many each word has."""
    for batch in batches:
        for i in range(batch.num_rows):
            block, part, lists, pieces, long_at, long_ids = (column[i] for column in batch.columns)
            values = pieces.values.flatten().to_numpy().astype(np.int32)
            offsets = words.starts(pc.list_value_length(pieces.values).to_numpy(zero_copy_only=False))
            if len(long_at):
                ids = np.split(values, offsets[1:-1])
                for at, found in zip(long_at.as_py(), long_ids.as_py()):
                    ids[at] = np.array(found, dtype=np.int32)
                values, offsets = np.concatenate(ids), words.starts(np.array([len(x) for x in ids]))
            found = [words.gather(offsets, values, words.unpack(codes)) for codes in lists.as_py()]
            yield pa.RecordBatch.from_arrays(
                [block.values, part.values, *[pa.array([words.pack(x[k]) for x in found], pa.binary()) for k in (0, 1)]],
                ["block", "part", "ids", "sizes"])


def _join(batches: Iterator[pa.RecordBatch], rows_out: int = 512) -> Iterator[pa.RecordBatch]:
    """The documents of each block with the ids of their words one after another."""
    def finished(block: dict, answers: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        with pa.ipc.open_stream(pa.py_buffer(block["rows"])) as source:
            documents = source.read_all().combine_chunks()
        order = np.argsort(words.unpack(block["parts"]), kind="stable")
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        codes, begins = place[words.unpack(block["codes"])], words.starts(words.unpack(block["counts"]))
        none = np.zeros(0, dtype=np.int32)
        values, sizes = (np.concatenate([none, *[a[k] for a in answers]]) for k in (0, 1))
        offsets = words.starts(sizes)
        for start in range(0, len(documents), rows_out):
            part = documents.slice(start, rows_out)
            bounds = begins[start:start + len(part) + 1]
            ids, n_ids = words.gather(offsets, values, codes[bounds[0]:bounds[-1]])
            ends = words.starts(n_ids)[bounds - bounds[0]]
            yield from part.append_column("token_ids", pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))).combine_chunks().to_batches()

    block, answers = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            if row["part"] != DOCUMENTS:
                answers.append((words.unpack(row["ids"]), words.unpack(row["sizes"])))
                continue
            if block:
                yield from finished(block, answers)
            block, answers = row, []
    if block:
        yield from finished(block, answers)


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Replace the text column by ``token_ids``, the ids of the whole text, without special tokens."""
    cells, shift = rank_table(merges(ranks), len(ranks))
    n_parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(documents.mapInArrow(
        lambda batches: _split(batches, text, n_parts),
        "block string, part int, words binary, rows binary, codes binary, counts binary, parts binary"), "text-blocks")

    lists = blocks.where(F.col("part") != DOCUMENTS).select("block", "part", "words").repartition("part").sortWithinPartitions("part")
    folded = lists.mapInArrow(
        lambda batches: _distinct(batches, ranks),
        "block array<string>, part array<int>, codes array<binary>, words array<array<bigint>>, "
        "long_at array<bigint>, long_ids array<array<bigint>>"
    ).withColumn("words", F.transform("words", lambda w: fold_merges(w, _literal(cells), _literal(shift))))
    answers = folded.mapInArrow(_answer, "block string, part int, ids binary, sizes binary")

    kept = [field for field in documents.schema if field.name != text]
    # a fixed number of partitions, since merged ones would hold many blocks in memory
    return blocks.where(F.col("part") == DOCUMENTS).drop("words").unionByName(answers, allowMissingColumns=True) \
        .repartition(n_parts, "block").sortWithinPartitions("block", "part") \
        .mapInArrow(_join, T.StructType([*kept, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decoder(ranks: dict[bytes, int]):
    """A column function from token ids to the bytes that they stand for; null for null."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        table = pa.array(pieces, pa.large_binary())
        # the taken pieces lie one after another in one buffer
        found = [table.take(row.values).buffers()[2] if row.is_valid else None for row in ids]
        return pa.array([None if data is None else data.to_pybytes() for data in found], pa.binary())

    return decode
