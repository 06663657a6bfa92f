"""Spelling variants against a plain comparison of all words."""

import itertools
import random
import zlib

import pytest
from pyspark.sql import functions as F

from cardspend.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    around = {w: [v for v in words if near(v, w)] for w in words}
    forms = {}
    for w, n in words.items():
        best = min(around[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
    found = {}
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, n, len(around[w]), words.get(forms[w]))
    return found


@pytest.mark.parametrize("blocks, crowd", [(50_000, 20_000), (40, 5)])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, blocks, crowd):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", blocks)
    monkeypatch.setattr(spelling, "CROWD_WORDS", crowd)
    draw = random.Random(5)
    # made-up words of few letters, so that many are near each other and letters repeat
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(4, 8))) for _ in range(250)] + ["aaaaa", "aaaaaa", "x" * 300, "x" * 299]
    counts = {w: 2 + zlib.crc32(w.encode()) % 40 for w in words}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    found = spelling.variants(spark.createDataFrame(rows, "word string, n int")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain(counts)
    assert len(found) == len(plain(counts))


def test_chains_end_at_the_most_frequent_word(spark):
    chain = ["abcde", "abcdf", "abcgf", "abhgf", "aihgf", "jihgf"]  # each is near the next one only
    rows = list(itertools.chain.from_iterable([(w,)] * (3 * 2 ** i) for i, w in enumerate(chain)))
    found = spelling.variants(spark.createDataFrame(rows, "word string"))
    assert {r.root for r in found.collect()} == {chain[-1]}
    assert found.where(F.col("form").isNull()).count() == 1


def test_no_words_give_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([("ab",)], "word string")).count() == 0
