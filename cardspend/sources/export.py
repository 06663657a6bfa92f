"""Exporting transactions as wire records and publishing them to a topic.

A topic is either a Kafka topic (needs the Kafka connector on the classpath)
or, where no broker exists, a folder of Parquet files holding messages with
the delivered-message columns, which ``streaming.topic`` can replay.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.schema import LIVE_TOPIC, TXN_MESSAGES


def wire_json(history: DataFrame) -> Column:
    """One JSON object with the six wire fields of an enriched history row;
    the amount is the cent value as a JSON number."""
    return F.to_json(F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("day_of_week"), F.col("time"),
        F.col("name"), F.col("trans_type"), F.col("amount").cast("double").alias("amount")))


def export_transactions(history: DataFrame, path: str) -> None:
    """Write one wire record per history row as line-delimited JSON text files
    into a new folder (an existing folder is an error, never replaced)."""
    history.select(wire_json(history).alias("value")).write.text(path)


@dataclass
class FileTopic:
    """A topic kept as a folder of Parquet message files."""
    path: str
    topic: str = LIVE_TOPIC

    def next_offset(self, spark: SparkSession) -> int:
        """One past the largest offset already in the folder (0 when empty)."""
        try:
            top = self.read(spark).agg(F.max("offset")).first()[0]
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return 0
            raise
        return 0 if top is None else top + 1

    def write(self, messages: DataFrame) -> None:
        """Append messages; each task is a partition and offsets keep increasing
        across publishes, so (partition, offset) identifies a message."""
        base = self.next_offset(messages.sparkSession)
        partition = F.spark_partition_id()
        row_in_partition = F.monotonically_increasing_id() - F.shiftleft(partition.cast("long"), 33)
        out = messages.select(
            F.lit(self.topic).alias("topic"), partition.alias("partition"),
            (F.lit(base) + row_in_partition).alias("offset"), F.current_timestamp().alias("timestamp"),
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
        out.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TXN_MESSAGES).parquet(self.path)


@dataclass
class KafkaTopic:
    """A Kafka topic; requires the spark-sql-kafka connector."""
    bootstrap_servers: str
    topic: str = LIVE_TOPIC

    def write(self, messages: DataFrame) -> None:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("topic", self.topic).save())


def publish_transactions(history: DataFrame, day: dt.date, topic) -> None:
    """Publish the history rows dated ``day`` as unkeyed JSON messages."""
    rows = history.where(F.col("date") == F.lit(day))
    topic.write(rows.select(F.lit(None).cast("string").alias("key"), wire_json(rows).alias("value")))
