"""Documents to training tokens: clean, de-duplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which ``run``
stores and reads back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.llm import byte_pairs, mixing, near_texts, personal_data, quality
from cardspend.llm.jobs import table, tokenizer_file
from cardspend.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are no prose, and documents that fail or lose too much by it."""
    return quality.judge(docs).where("kept").withColumn("text", F.col("clean_text")) \
        .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_texts.keep_one(docs).select(COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return personal_data.annotate(docs, redact=True) \
        .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mixing.mix(docs).select(COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("clean lines", clean_lines),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("mix sources", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
