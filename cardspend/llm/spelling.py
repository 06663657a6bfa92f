"""Spelling variants: words that differ from a far more frequent one by a single letter.

Two words one letter apart share their first half or their second half. Words
are therefore dealt into blocks by each half, and every block gets an FM-index:
the words between delimiters, sorted by what follows each letter. A search matches
the shared half exactly, then goes on over the other half and allows one error
there, each step narrowing an interval of suffix ranks. One kind of block reads
words forwards and the other backwards, so that the error always comes last.

* Null and short words are left out, and so are those that occur too seldom.
* Words are compared by code point; nothing is folded or normalised.
* An empty table gives an empty result. Columns other than ``word`` are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.llm.blocks import ask
from cardspend.llm.storage import stored

MIN_LENGTH = 5
MIN_COUNT = 3
RATIO = 2  # a form occurs at least this many times as often as its variants
# Words of a block, about; and words sharing a half beyond which these are split among blocks.
BLOCK_WORDS = 50_000
CROWD_WORDS = 20_000
DELIMITER = "\0"

# What turns a word into the one looked for, and by how much that is longer.
CHANGES = {"deleted": -1, "replaced": 0, "inserted": 1}


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


class Index:
    """FM-index of distinct words, searched from their ends."""

    def __init__(self, words: list[str]):
        text = _code_points(DELIMITER + DELIMITER.join(words) + DELIMITER)
        self.letters, self.text = np.unique(text, return_inverse=True)
        self.size = len(text)
        order = self._rotations()
        # the steps from a letter to the suffixes that start with it are found by binary search
        self.last = self.text[order - 1]
        self.steps = np.sort(self.last * self.size + np.arange(self.size))
        delimiters = np.cumsum(self.text == 0)
        self.word_of = delimiters[order[:len(words) + 1]] - 1
        self.starts = np.flatnonzero(self.text == 0) + 1

    def _rotations(self) -> np.ndarray:
        """Starts of the sorted rotations of the text, by doubling the length compared."""
        bits = int(len(self.letters)).bit_length()
        length = max(1, 62 // bits)
        key = np.zeros(self.size, dtype=np.int64)
        for i in range(length):
            key = (key << bits) | np.roll(self.text, -i)
        while True:
            _, rank = np.unique(key, return_inverse=True)
            if rank.max() == self.size - 1:
                order = np.empty(self.size, dtype=np.int64)
                order[rank] = np.arange(self.size)
                return order
            key = rank * self.size + np.roll(rank, -length)
            length *= 2

    def codes(self, words: list[str], length: int) -> np.ndarray:
        """Words of equal length as rows of letter numbers; unknown letters match nothing."""
        points = _code_points("".join(words)).reshape(len(words), length)
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[at] == points, at, len(self.letters))

    def _before(self, state: tuple, letters: np.ndarray) -> tuple:
        """Intervals of the suffixes that have a letter before those of ``state``."""
        who, low, high = state
        low, high = (np.searchsorted(self.steps, letters * self.size + x) for x in (low, high))
        some = low < high
        return who[some], low[some], high[some]

    def _any_before(self, state: tuple, but: np.ndarray | None = None) -> tuple:
        """The same for every letter that occurs there, except each word's own in ``but``."""
        who, low, high = state
        few = high - low <= len(self.letters)
        sizes = (high - low)[few]
        at = np.repeat(np.flatnonzero(few), sizes)
        rows = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[at]
        many = np.flatnonzero(~few)
        every = np.arange(len(self.letters))
        pairs = np.unique(np.concatenate([at * len(every) + self.last[rows], (many[:, None] * len(every) + every).ravel()]))
        at, letters = pairs // len(every), pairs % len(every)
        keep = letters > 0 if but is None else (letters > 0) & (letters != but[who[at]])
        at, letters = at[keep], letters[keep]
        return self._before((who[at], low[at], high[at]), letters)

    def search(self, words: np.ndarray, change: str, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, number of an indexed word) that share their last ``exact`` letters and
        differ by one ``change`` before these."""
        width = words.shape[1]
        who = np.arange(len(words))
        right = who, np.zeros(len(words), dtype=np.int64), np.full(len(words), len(self.word_of))
        for i in range(width - 1, width - 1 - exact, -1):
            right = self._before(right, words[right[0], i])
        wrong = tuple(x[:0] for x in right)
        join = lambda a, b: tuple(map(np.concatenate, zip(a, b)))
        for i in range(width - 1 - exact, -1, -1):
            if change == "inserted":
                wrong = join(wrong, self._any_before(right))
            wrong = self._before(wrong, words[wrong[0], i])
            if change == "replaced":
                wrong = join(wrong, self._any_before(right, words[:, i]))
            elif change == "deleted":
                wrong = join(wrong, right)
            right = self._before(right, words[right[0], i])
        if change == "inserted":
            wrong = join(wrong, self._any_before(right))
        who, low, _ = self._before(wrong, np.zeros(len(wrong[0]), dtype=np.int64))
        found = np.unique(who * len(self.starts) + self.word_of[low])  # one word may be reached by several errors
        return found // len(self.starts), found % len(self.starts)


def _load(rows: pa.Table) -> tuple[Index, np.ndarray, np.ndarray]:
    """Index of a block, its words in code-point order and their numbers of occurrences."""
    rows = rows.combine_chunks().sort_by("word")
    words = rows["word"].to_pylist()
    forwards = rows["forwards"][0].as_py()
    return Index(words if forwards else [w[::-1] for w in words]), np.array(words, dtype=object), rows["n"].to_numpy()


def _answer(block: tuple, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Number of near words and the most frequent one, of each asking word that has any."""
    index, held, counts = block
    forwards = rows.column("forwards")[0].as_py()
    words = np.array(rows.column("word").to_pylist(), dtype=object)
    changes = np.array(rows.column("change").to_pylist(), dtype=object)
    lengths = np.array([len(w) for w in words])
    out = []
    for change, shift in CHANGES.items():
        for length in np.unique(lengths[changes == change]):
            some = words[(changes == change) & (lengths == length)]
            codes = index.codes([w if forwards else w[::-1] for w in some], length)
            first = (length + shift) // 2
            who, near = index.search(codes, change, length + shift - first if forwards else first)
            if forwards:  # pairs that share the first half are found by the blocks that read backwards
                letters = np.arange(first)
                apart = (codes[who[:, None], letters] != index.text[index.starts[near][:, None] + letters]).any(1)
                who, near = who[apart], near[apart]
            order = np.lexsort((near, -counts[near], who))
            who, near = who[order], near[order]
            firsts = np.flatnonzero(np.diff(who, prepend=-1))
            out.append((some[who[firsts]], np.diff(firsts, append=len(who)), held[near[firsts]], counts[near[firsts]]))
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                      ["word", "n_near", "form", "form_n"])


def _near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of words that have near ones, in up to six parts for each word."""
    def dealt(words: DataFrame, target) -> DataFrame:
        """Rows of the words for both kinds of block, by half of a word of length ``target``."""
        return words.withColumn("target", target.cast("int")).withColumn("side", F.explode(F.array(
            F.struct(F.lit(True).alias("forwards"), F.expr("right(word, int(target - target div 2))").alias("half")),
            F.struct(F.lit(False).alias("forwards"), F.expr("left(word, int(target div 2))").alias("half"))))) \
            .select(*words.columns, "target", "side.*")

    length = F.char_length("word")
    key = ["forwards", "target", "half"]
    held = dealt(counts, length)
    shifts = F.explode(F.create_map(*[F.lit(x) for pair in CHANGES.items() for x in pair])).alias("change", "shift")
    asking = dealt(counts.select("word", shifts).where(length + F.col("shift") >= MIN_LENGTH), length + F.col("shift"))
    blocks = F.lit(max(1, math.ceil(2 * counts.count() / BLOCK_WORDS)))
    crowds = stored(held.groupBy(*key).count().where(F.col("count") > CROWD_WORDS)
                    .select(*key, F.least(F.ceil(F.col("count") / CROWD_WORDS), blocks).cast("int").alias("parts")), "crowds")
    parts = F.coalesce("parts", F.lit(1))
    block = F.pmod(F.xxhash64("target", "half") + F.col("part"), blocks).cast("int")  # each part in a block of its own
    held = held.join(crowds, key, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    asking = asking.join(crowds, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return ask(held.select("forwards", block.alias("block"), "word", "n"),
               asking.select("forwards", block.alias("block"), "word", "change"),
               ["forwards", "block"], _load, _answer, "word string, n_near bigint, form string, form_n bigint")


def variants(words: DataFrame) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) for each frequent distinct word of ``words``.

    ``n`` counts its rows and ``n_near`` the frequent words one letter apart. The
    form is the most frequent of these, ties by code point, if it occurs often
    enough; the root is where the forms of forms end.
    """
    counts = stored(words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= MIN_COUNT), "words")
    near = _near_words(counts).select("word", F.lit(0).cast("long").alias("n"), "n_near",
                                      F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")).alias("best"))
    both = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<n:bigint,word:string>").alias("best")) \
        .unionAll(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    has_form = -F.col("best.n") >= RATIO * F.col("n")
    found = stored(both.select("word", "n", "n_near", F.when(has_form, F.col("best.word")).alias("form"),
                               F.when(has_form, -F.col("best.n")).alias("form_n")), "forms")
    # each form is at least RATIO times as frequent, so chains are short; their known part doubles each time
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
