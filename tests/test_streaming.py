"""Live ingestion over a folder topic: collisions across micro-batches, the
lateness allowance, restart from the checkpoint, archive and live views."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from cardspend.operators import as_doubles
from cardspend.schema import TXN_MESSAGES
from cardspend.streaming import ingest

DAY = "2016-06-15"
# (name, time, category, amount) per micro-batch; made up for the test
BATCHES = [
    [("u1", "12-00-00", "toy", 5.0), ("u1", "12-00-00", "gift", 7.0)],
    [("u1", "12-00-00", "toy", 3.0)],
    [("u2", "13-00-00", "toy", 1.0)],
    [("u2", "13-00-01", "toy", 1.0)],
    [("u1", "12-00-00", "toy", 100.0)],
]


def publish(spark, folder, batch_no, rows, topic="card-transactions"):
    msgs = []
    for i, (name, time, cat, amount) in enumerate(rows):
        value = json.dumps({"date": DAY, "day_of_week": 3, "time": time, "name": name,
                            "trans_type": cat, "amount": amount})
        hh, mm, ss = (int(x) for x in time.split("-"))
        ts = dt.datetime(2016, 6, 15, hh, mm, ss, tzinfo=dt.timezone.utc)
        msgs.append((topic, 0, batch_no * 10 + i, ts, None, value))
    before = set(glob.glob(f"{folder}/*.parquet"))
    spark.createDataFrame(msgs, TXN_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    # the file source takes files in modification-time order; keep publish order
    for path in set(glob.glob(f"{folder}/*.parquet")) - before:
        stamp = 1_000_000_000 + batch_no
        os.utime(path, (stamp, stamp))


def log_rows(spark, path):
    return {(r["name"], r["time"]): (r["transaction"], r["trans_type"])
            for r in as_doubles(ingest.read_log(spark, path)).collect()}


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_replayed_batch_overwrites_and_empty_batch_writes_nothing(spark, tmp_path):
    path = str(tmp_path / "log")
    schema = ingest.LOG_SCHEMA
    first = spark.createDataFrame([("u1", dt.date(2016, 6, 15), "12-00-00", 3, 5, "toy")],
                                  "name string, date date, time string, day_of_week int, transaction int, trans_type string") \
        .withColumn("transaction", F.col("transaction").cast("decimal(28,2)"))
    ingest.upsert_log(first, 0, path)
    ingest.upsert_log(first.withColumn("transaction", F.lit(12).cast("decimal(28,2)")), 0, path)
    ingest.upsert_log(first.limit(0), 1, path)
    rows = ingest.read_log(spark, path).collect()
    assert [(r["name"], float(r["transaction"])) for r in rows] == [("u1", 12.0)]
    assert not glob.glob(f"{path}/*/batch_id=1")
    assert [f.name for f in ingest.read_log(spark, path).schema.fields] == [f.name for f in schema.fields]
