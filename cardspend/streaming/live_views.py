"""Running live views: each holder's spend today, budget status and spend per
category today, kept current as messages arrive.

Spend today and budget status are streaming aggregates per holder of the
valid messages dated the report day (state: one running sum per holder
active that day). Each micro-batch's changed holders are stored as a new
version; budget status joins them, inside the micro-batch, with the stored
monthly summary. Category spend today is read from the merged live log,
whose merged seconds carry the category of their largest purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardspend.operators.common import month_of
from cardspend.operators.live import budget_status, live_rows, month_to_date
from cardspend.sources import store
from cardspend.sources.messages import parse_messages
from cardspend.streaming.topic import trigger_args

SPEND_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                             T.StructField("sum_today", T.DecimalType(28, 2))])
STATUS_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                              T.StructField("sum_today", T.DecimalType(28, 2)),
                              T.StructField("sum_this_month", T.DecimalType(28, 2)),
                              T.StructField("status", T.StringType())])


def spend_today_stream(messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Running sum of valid cent amounts dated ``as_of`` per holder."""
    rows = live_rows(parse_messages(messages)).where(F.col("date") == F.lit(as_of))
    return rows.groupBy("name").agg(F.sum("amount").alias("sum_today"))


def _store_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_nonempty_version(batch, batch_id, path)
    return write


def start_spend_today(messages: DataFrame, as_of: dt.date, path: str, checkpoint: str,
                      trigger: str | None = "1 second") -> StreamingQuery:
    return (spend_today_stream(messages, as_of).writeStream.outputMode("update")
            .foreachBatch(_store_batch(path)).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(trigger)).start())


def read_spend_today(spark: SparkSession, path: str) -> DataFrame:
    return store.read_latest(spark, path, SPEND_SCHEMA, ["name"])


def start_budget_status(messages: DataFrame, monthly: DataFrame, as_of: dt.date, path: str,
                        checkpoint: str, budget: float = 2000,
                        trigger: str | None = "1 second") -> StreamingQuery:
    """Keep the budget status of every holder with live spend today current.

    ``monthly`` is the stored monthly summary of history before ``as_of``.
    Its slice for ``as_of``'s month is read once and kept persisted for the
    life of the job; each micro-batch joins only its changed holders with it.
    """
    monthly = monthly.where(F.col("month") == month_of(as_of)).select("name", "month", "total_transaction").persist()

    def write(batch: DataFrame, batch_id: int) -> None:
        status = budget_status(month_to_date(monthly, batch, as_of), budget)
        store.write_nonempty_version(status.select(*[f.name for f in STATUS_SCHEMA.fields]), batch_id, path)
    return (spend_today_stream(messages, as_of).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(trigger)).start())


def read_budget_status(spark: SparkSession, path: str) -> DataFrame:
    return store.read_latest(spark, path, STATUS_SCHEMA, ["name"])


def category_today(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Spend per holder and category among merged log rows dated ``as_of``."""
    return (log.where(F.col("date") == F.lit(as_of)).groupBy("name", "trans_type")
            .agg(F.sum("transaction").alias("total_transaction")))
