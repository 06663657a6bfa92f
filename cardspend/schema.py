"""Schemas of the inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of a transaction as producers send it.
WIRE = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("trans_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])
WIRE_FIELDS = [f.name for f in WIRE.fields]

# History table of one row per purchase (bulk load), columns as sent.
CARD_TXN = WIRE

# Archived raw lines: one row per line of an hourly file.
TXN_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Messages of the live topic as delivered.
TXN_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

HOLDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("name_entered", T.StringType()),
])

# Cent amounts and their sums. Amounts are rounded once, then summed exactly.
CENTS = T.DecimalType(18, 2)

# Columns of the enriched history.
HISTORY_COLUMNS = ["source", "date", "month", "quarter", "day_of_week", "time",
                   "name", "trans_type", "amount", "event_ts"]

# Stored summaries: key columns and the period column each is partitioned by.
# A rewrite of a summary replaces whole periods, so the writer must be given
# complete periods.
SUMMARY_LAYOUT = {
    "daily_summary": (["name", "date"], "month"),
    "day_of_week_summary": (["name", "day_of_week", "date"], "month"),
    "monthly_summary": (["name", "month"], "month"),
    "monthly_summary_all_users": (["month"], "month"),
    "user_category_summary": (["name", "trans_type", "month"], "month"),
    "category_summary_all_users": (["month", "trans_type"], "month"),
    "quarterly_category_percentile": (["category", "quarter"], "quarter"),
}

SUMMARY_TABLES = list(SUMMARY_LAYOUT)

# Topic that carries real traffic; other topics (test traffic) are ignored.
LIVE_TOPIC = "card-transactions"
