"""Jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.llm import (byte_pairs, licences, mixing, near_texts, near_vectors, neighbour_graph, personal_data,
                           quality, token_files, toxicity, warc)
from cardspend.session import scratch_folder

END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@F.arrow_udf(T.StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """Hex SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in ids])


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4").tobytes()) for row in ids], pa.int64())


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and digest both."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          ids_sha256("token_ids").alias("ids_sha256"),
                          F.sha2(byte_pairs.decoder(ranks)("token_ids"), 256).alias("decoded_sha256"))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files, and digest what is read back."""
    path = scratch_folder(spark, "token-files")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        token_files.write(table(spark, folder, "documents"), path, f.read(), END_ID)
    return token_files.read(spark, path).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"),
                                                ids_crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data in every document."""
    found = personal_data.annotate(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its words and lines."""
    return quality.judge(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, for texts that share most of their five-word shingles."""
    return near_texts.classes(table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "kept")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixing.mix(table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return licences.scan(table(spark, folder, "documents"), licences.known_licences(spark))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, and measure and digest what is read back."""
    warc.register(spark)
    path = scratch_folder(spark, "warc")
    warc.records(table(spark, folder, "pages")).write.format("warc").mode("append").option("path", path).save()
    read = spark.read.format("warc").option("path", path).load()
    stored = F.col("payload").isNotNull()
    return read.select("page_id", F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                       F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                       "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and representative of every embedding."""
    return near_vectors.classes(table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier that never saw a fifth of the labels."""
    documents = table(spark, folder, "documents").select("doc_id", "text") \
        .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    model = toxicity.train(documents.where(~F.col("held_out")), table(spark, folder, "labels"))
    return toxicity.score(documents, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    return neighbour_graph.search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
