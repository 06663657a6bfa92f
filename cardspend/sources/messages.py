"""The live topic: messages, their parsed fields and broker-time fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions.calendar import iso_weekday, utc_date, utc_hyphen_time
from cardspend.functions.validity import is_valid_record
from cardspend.schema import LIVE_TOPIC
from cardspend.sources.records import parse_records
from cardspend.sources.tables import read_table


def split_topics(topics: str) -> list[str]:
    """Topic names from a comma-separated list; spaces around commas are ignored."""
    return [t.strip() for t in topics.split(",") if t.strip()]


def select_topics(messages: DataFrame, topics: str = LIVE_TOPIC) -> DataFrame:
    """Messages of the listed topics, value as text, key dropped."""
    return (messages.where(F.col("topic").isin(split_topics(topics)))
            .select("topic", "partition", "offset", "timestamp",
                    F.col("value").cast("string").alias("value")))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The delivered messages of a table folder, as a batch."""
    return read_table(spark, root, "txn_messages")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Wire fields of each message plus ``is_valid``; works on streams too.

    Keeps ``partition``, ``offset`` and, when present, ``timestamp``.
    """
    keep = [c for c in ("partition", "offset", "timestamp") if c in messages.columns]
    return parse_records(messages, "value", keep, single_quotes=False).withColumn("is_valid", is_valid_record())


def broker_time_fields(messages: DataFrame) -> DataFrame:
    """Date, hyphenated time and ISO weekday of each message's broker time (UTC)."""
    d = utc_date("timestamp")
    return messages.select("topic", "partition", "offset", d.alias("date"),
                           utc_hyphen_time("timestamp").alias("time"),
                           iso_weekday(d).alias("day_of_week"))
