"""The streaming jobs read the whole topic, however its table is stored."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardspend.plans import from_tables
from cardspend.plans.from_tables import history_since
from cardspend.schema import TXN_MESSAGES
from cardspend.streaming import jobs


def test_topic_in_several_files_is_read_whole(spark, data_root, tmp_folder):
    source = f"{data_root}/sf0.001"
    messages = spark.read.parquet(f"{source}/txn_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_folder}/txn_messages.parquet")
    one, three = jobs.read_topic(spark, source), jobs.read_topic(spark, tmp_folder)
    assert one.count() == three.count() > 0
    assert one.exceptAll(three).isEmpty()


def test_live_log_of_an_empty_topic_is_empty(spark, tmp_folder):
    spark.createDataFrame([], TXN_MESSAGES).write.parquet(f"{tmp_folder}/txn_messages.parquet")
    assert jobs.live_log_ingest(spark, tmp_folder).count() == 0


def test_refresh_reads_a_line_that_landed_months_early(spark, tmp_folder):
    spark.createDataFrame([], "date string, day_of_week int, time string, name string, trans_type string, amount double") \
        .write.parquet(f"{tmp_folder}/card_txn.parquet")
    # a made-up line that lies in a folder of March though it is dated June
    line = ("{'date': '2016-06-10', 'day_of_week': 5, 'time': '10-00-00', 'name': 'Test A0000001', "
            "'trans_type': 'travel', 'amount': 5.0}")
    spark.createDataFrame([("archive/card-transactions/2016/03/20/10/part-00-000.jsonl", 1, line)],
                          "path string, line_no bigint, line string").write.parquet(f"{tmp_folder}/txn_lines.parquet")
    read = history_since(spark, tmp_folder)(dt.date(2016, 6, 8))
    assert read.select(F.col("date").cast("string")).collect() == [("2016-06-10",)]


def test_a_rebuild_at_an_earlier_cutoff_equals_a_fresh_build(spark, data_root, tmp_path):
    source, again, fresh = f"{data_root}/sf0.001", str(tmp_path / "again"), str(tmp_path / "fresh")
    from_tables.build_summaries(spark, source, dt.date(2016, 6, 15), again)
    manifests = [sorted(from_tables.build_summaries(spark, source, dt.date(2016, 4, 1), out).collect()) for out in (again, fresh)]
    assert manifests[0] == manifests[1]
