"""Toxicity scores from confirmed toxic examples and unlabelled text.

Trains a linear classifier with numpy under the non-negative
positive-unlabelled risk: the loss of unlabelled texts as negatives, less the
part that the share of toxic texts among them explains, never below zero.
Features are the distinct words of the whole text, hashed.

* A null or empty text has no words; its score follows from the intercept.
* Repeated rows get equal scores. Other columns pass through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.llm import words

BUCKETS = 1 << 18
BLOCK_BYTES = 16 << 20
# The classifier is fitted on at most this many texts of each kind, drawn by hash.
MAX_EXAMPLES = 4000
# Words weigh in if their share of toxic texts is this many standard errors from that of others.
MIN_DEVIATIONS = 5
EPOCHS = 300
STEP = 3.0
DECAY = 1e-4


def _word_bucket(chunk: str) -> int:
    """Bucket of a chunk's letters in lower case; 0 for a chunk without letters."""
    word = "".join(filter(str.isalpha, chunk.lower()))
    return zlib.crc32(word.encode()) % (BUCKETS - 1) + 1 if word else 0


def features(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(offset of each text, buckets of its distinct words)."""
    flat = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[\t-\r]", " ")
    counts, codes, chunks = words.coded(pc.split_pattern(flat, " "))
    buckets = np.array([_word_bucket(c) for c in chunks], dtype=np.int64)[codes]
    row = np.repeat(np.arange(len(counts)), counts)
    pairs = np.unique(row * BUCKETS + buckets)
    pairs = pairs[pairs % BUCKETS > 0]
    return np.searchsorted(pairs, np.arange(len(counts) + 1) * BUCKETS), pairs % BUCKETS


def _sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0.0], np.cumsum(values)])
    return running[offsets[1:]] - running[offsets[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling(toxic: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Which buckets are in toxic texts and in others with clearly different frequency."""
    a = np.bincount(np.concatenate(toxic), minlength=BUCKETS) / len(toxic)
    b = np.bincount(np.concatenate(others), minlength=BUCKETS) / len(others)
    both = (a * len(toxic) + b * len(others)) / (len(toxic) + len(others))
    return np.abs(a - b) >= MIN_DEVIATIONS * np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(others)) + 1e-9)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Weights by bucket, the intercept in bucket 0, by descent on the non-negative risk."""
    told = telling(toxic, unlabelled)
    rows = [row[told[row]] for row in (*toxic, *unlabelled)]
    offsets = words.starts(np.array([len(r) for r in rows]))
    buckets, row = np.concatenate(rows).astype(np.int64), np.repeat(np.arange(len(rows)), np.diff(offsets))
    positive = np.arange(len(rows)) < len(toxic)
    model, speed = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(EPOCHS):
        margin = _sums(offsets, model[buckets]) + model[0]
        p, as_negative_loss = sigmoid(margin), np.logaddexp(0, margin)
        negative_risk = as_negative_loss[~positive].mean() - prior * as_negative_loss[positive].mean()
        # slopes of the logistic losses of counting a text as toxic, and as not
        as_positive = np.where(positive, -prior * (1 - p) / positive.sum(), 0)
        as_negative = np.where(positive, -prior * p / positive.sum(), p / (~positive).sum())
        pull = as_positive + as_negative if negative_risk >= 0 else -as_negative
        slope = np.bincount(buckets, weights=pull[row], minlength=BUCKETS) + DECAY * model
        slope[0] = pull.sum() / 10
        speed = 0.9 * speed - STEP * slope
        model += speed
    # the intercept then goes where the same risk, counted in wrong texts, is least
    margin = _sums(offsets, model[buckets])
    inside, outside = np.sort(margin[positive]), np.sort(margin[~positive])
    cuts = np.unique(margin)
    caught = 1 - np.searchsorted(inside, cuts) / len(inside)
    flagged = 1 - np.searchsorted(outside, cuts) / len(outside)
    best = int((prior * (1 - caught) + np.maximum(0, flagged - prior * caught)).argmin())
    model[0] = -(cuts[best] + cuts[max(0, best - 1)]) / 2
    return model


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in words.blocks(batches, "text", BLOCK_BYTES):
        offsets, buckets = features(table.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(buckets, pa.int32()))
        yield pa.RecordBatch.from_arrays([table.column("toxic").combine_chunks(), lists], ["toxic", "buckets"])


def train(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on (doc_id, text): label 1 in (doc_id, toxic) is confirmed toxic, all other texts count as unlabelled.

    The share of toxic texts among the latter is taken from the labelled rows.
    """
    labelled = documents.select("doc_id").join(
        labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "doc_id", "left")
    n = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    unlabelled, harmless, confirmed_rows = n.get(None, 0), n.get(0, 0), n.get(1, 0)
    prior = confirmed_rows / max(1, harmless + confirmed_rows) * unlabelled / max(1, unlabelled + harmless)
    confirmed, others = F.col("toxic") == 1, ~F.coalesce(F.col("toxic") == 1, F.lit(False))
    kinds = [labelled.where(kind).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
             for kind in (confirmed, others)]
    drawn = F.broadcast(kinds[0].unionAll(kinds[1]))  # at most twice MAX_EXAMPLES rows
    found: pd.DataFrame = documents.join(drawn, "doc_id").select("text", "toxic") \
        .mapInArrow(_hashed, "toxic int, buckets array<int>").toPandas()
    is_toxic = found["toxic"] == 1
    if not is_toxic.any() or is_toxic.all():
        model = np.zeros(BUCKETS)
        model[0] = 1.0 if is_toxic.any() else -1.0
        return model
    buckets = found["buckets"].map(lambda row: np.asarray(row, dtype=np.int64))
    return fit(list(buckets[is_toxic]), list(buckets[~is_toxic]), prior)


def score(documents: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the text column by ``score``, from 0 to 1, higher where toxicity is likelier."""
    weights = model.copy()
    weights[0] = 0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in words.blocks(batches, text, BLOCK_BYTES):
            offsets, buckets = features(table.column(text))
            scores = sigmoid(_sums(offsets, weights[buckets]) + model[0])
            yield from table.drop_columns([text]).append_column("_score", pa.array(scores)).combine_chunks().to_batches()

    kept = [field for field in documents.schema if field.name not in (text, "score")]
    documents = documents.drop(*({"score"} - {text}))
    return documents.mapInArrow(scored, T.StructType([*kept, T.StructField("_score", T.DoubleType())])) \
        .withColumnRenamed("_score", "score")
