"""Streaming jobs over a folder of tables: the topic is the folder's
``txn_messages`` table, drained with an available-now trigger into a new
folder under ``spark.checkpoint.dir``; each returns what the job stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardspend.operators import as_doubles
from cardspend.operators import summaries as A
from cardspend.plans.inputs import load_history
from cardspend.session import scratch_folder
from cardspend.sources import store
from cardspend.schema import TXN_LINES
from cardspend.streaming import ingest, live_views, purchases
from cardspend.streaming.topic import read_topic_stream

AS_OF = dt.date(2016, 6, 15)


def messages(spark: SparkSession, root: str, topics: str = "card-transactions") -> DataFrame:
    """The folder's messages as a stream."""
    # the pattern makes the file source take the table as one file and as a folder of files alike
    return read_topic_stream(spark, f"{root}/txn_messages.parque[t]", topics)


def run(query: StreamingQuery) -> None:
    """Wait until a query has drained its sources; raise what stopped it, if anything did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def live_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = out or scratch_folder(spark, "live-log")
    msgs = messages(spark, root)
    run(ingest.start_quarantine(msgs, f"{folder}/quarantine", f"{folder}/_checkpoints/quarantine",
                                 "available_now"))
    run(ingest.start_live_log(msgs, f"{folder}/log", f"{folder}/_checkpoints/log", "available_now"))
    return as_doubles(ingest.read_log(spark, f"{folder}/log"))


def archive_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = out or scratch_folder(spark, "archive")
    run(ingest.start_archive(messages(spark, root), f"{folder}/archive",
                              f"{folder}/_checkpoints/archive", "available_now"))
    return ingest.read_archive(spark, f"{folder}/archive")


def read_topic(spark: SparkSession, root: str, topics: str = "card-transactions",
               out: str | None = None) -> DataFrame:
    folder = out or scratch_folder(spark, "topic-copy")
    run(ingest.start_topic_copy(messages(spark, root, topics), f"{folder}/messages",
                                 f"{folder}/_checkpoints/messages", "available_now"))
    return spark.read.schema(messages(spark, root, topics).schema).parquet(f"{folder}/messages")


def live_spend_today_stream(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                            out: str | None = None) -> DataFrame:
    folder = out or scratch_folder(spark, "spend-today")
    run(live_views.start_spend_today(messages(spark, root), as_of, f"{folder}/spend_today",
                                      f"{folder}/_checkpoints/spend_today", "available_now"))
    return as_doubles(live_views.read_spend_today(spark, f"{folder}/spend_today"))


def live_budget_status_stream(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                              out: str | None = None) -> DataFrame:
    folder = out or scratch_folder(spark, "budget-status")
    history = load_history(spark, root).where(F.col("date") < F.lit(as_of))
    store.write_summary(A.monthly_summary(history), "monthly_summary", f"{folder}/summaries")
    monthly = store.read_summary(spark, "monthly_summary", f"{folder}/summaries")
    run(live_views.start_budget_status(messages(spark, root), monthly, as_of, f"{folder}/status",
                                        f"{folder}/_checkpoints/status", trigger="available_now"))
    return as_doubles(live_views.read_budget_status(spark, f"{folder}/status"))


def live_category_today_stream(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                               out: str | None = None) -> DataFrame:
    log = purchases.log_table(spark, out or scratch_folder(spark, "category-today"))
    run(purchases.start_log(messages(spark, root), log, "available_now"))
    today = purchases.log_rows(log.read(as_of, as_of + dt.timedelta(days=1)))
    return as_doubles(live_views.category_today(today, as_of))


def live_spend_by_day_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Spend, month to date and budget status of each holder and day, over the archive and the live topic."""
    table = purchases.spend_table(spark, out or scratch_folder(spark, "spend-by-day"))
    lines = spark.readStream.schema(TXN_LINES).parquet(f"{root}/txn_lines.parque[t]")
    run(purchases.start_spend_by_day(lines, messages(spark, root), table, "available_now"))
    return as_doubles(purchases.spend_by_day(table.read()))


def live_purchase_bursts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Many purchases by one holder in quick succession, over the live topic."""
    log = purchases.log_table(spark, out or scratch_folder(spark, "purchase-bursts"))
    run(purchases.start_log(messages(spark, root), log, "available_now"))
    return as_doubles(purchases.bursts(log.read()))
