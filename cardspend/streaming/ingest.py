"""Live ingestion: the merged live log, the quarantine of bad messages, the
raw archive and the copy of the topic.

The live log merges each holder's valid purchases in the same second. It is
a streaming aggregation with a ten-minute watermark on event time, in
update mode: Spark keeps the running sum and the largest purchase of every
key still within the watermark in its checkpointed state store, and each
micro-batch hands the changed keys to ``foreachBatch``, which stores them
as a new version. A key updated in several micro-batches therefore
accumulates; a message more than ten minutes older than the latest event
time of earlier micro-batches is dropped by the watermark (it still reaches
the archive). Restarting from the checkpoint resumes without losing or
doubling messages, and a replayed batch overwrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardspend.operators.enrich import message_records
from cardspend.operators.live import LOG_KEYS, largest_purchase, live_rows
from cardspend.sources import store
from cardspend.functions.validity import is_valid_record, parsed_date
from cardspend.sources.messages import parse_messages
from cardspend.sources.records import parse_records
from cardspend.streaming.topic import trigger_args

LATENESS = "10 minutes"

LOG_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()), T.StructField("day_of_week", T.IntegerType()),
    T.StructField("transaction", T.DecimalType(28, 2)), T.StructField("trans_type", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.StringType()),
    T.StructField("date", T.DateType()),
])


def merged_log_stream(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregate of valid messages per (name, date, time)."""
    rows = live_rows(parse_messages(messages)).withWatermark("event_ts", lateness)
    # event_ts is a function of (date, time), so grouping by it as well keeps
    # the same groups while letting Spark drop late rows and evict old state.
    merged = rows.groupBy(*LOG_KEYS, "event_ts").agg(F.sum("amount").alias("transaction"),
                                                     F.min(largest_purchase()).alias("top"))
    return merged.select("name", "date", "time", F.col("top.day_of_week").alias("day_of_week"),
                         "transaction", F.col("top.trans_type").alias("trans_type"))


def upsert_log(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch of changed log keys as version ``batch_id``;
    an empty micro-batch writes nothing."""
    store.write_nonempty_version(batch.select(*[f.name for f in LOG_SCHEMA.fields]), batch_id, path, ("date",))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The live log: newest stored version of each (name, date, time)."""
    return store.read_latest(spark, path, LOG_SCHEMA, LOG_KEYS)


def start_live_log(messages: DataFrame, log_path: str, checkpoint: str,
                   trigger: str | None = "1 second", lateness: str = LATENESS) -> StreamingQuery:
    """Start the live log job; ``trigger="available_now"`` drains and stops."""
    return (merged_log_stream(messages, lateness).writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: upsert_log(df, batch_id, log_path))
            .option("checkpointLocation", checkpoint).trigger(**trigger_args(trigger)).start())


def start_quarantine(messages: DataFrame, path: str, checkpoint: str,
                     trigger: str | None = "1 second") -> StreamingQuery:
    """Append every message that fails validation, with its key, raw value and reason."""
    bad = message_records(messages).where(F.col("reason").isNotNull()).select("source", "ref", "raw", "reason")
    return (bad.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger_args(trigger)).start())


def start_archive(messages: DataFrame, path: str, checkpoint: str,
                  trigger: str | None = "1 second") -> StreamingQuery:
    """Land every message, unmerged, in folders by event date (null date when invalid)."""
    parsed = parse_records(messages, "value", ["partition", "offset", "timestamp", "value"], single_quotes=False)
    date = F.when(is_valid_record(), parsed_date(F.col("date")))
    out = parsed.select("partition", "offset", "timestamp", "value", date.alias("date"))
    return (out.writeStream.format("parquet").outputMode("append").partitionBy("date")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(trigger)).start())


def read_archive(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The archived messages with their event-date folder, optionally only
    event dates in [start, end]; the bound prunes the date folders."""
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


def start_topic_copy(messages: DataFrame, path: str, checkpoint: str,
                     trigger: str | None = "1 second") -> StreamingQuery:
    """Copy the subscribed messages to Parquet, exactly once across restarts."""
    return (messages.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger_args(trigger)).start())
