"""Every input row is accounted for once: valid history, valid message, or quarantine."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cardspend.plans import from_tables
from cardspend.plans.inputs import load_history
from cardspend.sources.tables import read_table


def test_every_row_accounted_once(spark, data_root):
    for root in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        if not os.path.isdir(root):
            continue
        q = from_tables.quarantine_invalid_rows(spark, root)
        bad = {r["source"]: r["count"] for r in q.groupBy("source").count().collect()}
        good = {r["source"]: r["count"] for r in from_tables.enrich_transactions(spark, root)
                .groupBy("source").count().collect()}
        valid_msgs = from_tables.parse_messages(spark, root).where(F.col("is_valid")).count()
        live = read_table(spark, root, "txn_messages").where(F.col("topic") == "card-transactions").count()
        assert good.get("card_txn", 0) + bad.get("card_txn", 0) == read_table(spark, root, "card_txn").count()
        assert good.get("txn_lines", 0) + bad.get("txn_lines", 0) == read_table(spark, root, "txn_lines").count()
        assert valid_msgs + bad.get("txn_messages", 0) == live
        assert q.where(F.col("reason").isNull()).count() == 0
        refs = q.where(F.col("source") != "card_txn")
        assert refs.count() == refs.select("source", "ref").distinct().count()


def test_history_fails_on_invalid_rows_by_default(spark, data_root):
    with pytest.raises(Exception, match="invalid transaction record"):
        load_history(spark, f"{data_root}/sf0.01", on_invalid="fail").count()


def test_quarantine_is_stored_beside_the_valid_rows(spark, data_root, tmp_folder):
    root = f"{data_root}/sf0.01"
    rejected = from_tables.quarantine_invalid_rows(spark, root, f"{tmp_folder}/checked")
    stored = spark.read.parquet(f"{tmp_folder}/checked")
    assert {f for f in os.listdir(f"{tmp_folder}/checked") if "=" in f} == {"outcome=valid", "outcome=quarantine"}
    assert stored.where("outcome = 'quarantine'").count() == rejected.count()
    valid = stored.where("outcome = 'valid' and source <> 'txn_messages'").select("source", "date", "time", "name", "amount")
    expected = load_history(spark, root).select(*valid.columns)
    assert valid.exceptAll(expected).isEmpty() and expected.exceptAll(valid).isEmpty()


def test_checked_rows_are_written_without_sorting_them(spark, data_root, tmp_folder, monkeypatch):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(key), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **o: seen.append(spark.conf.get(key)) or write(self, *a, **o))
    from_tables.quarantine_invalid_rows(spark, f"{data_root}/sf0.001", f"{tmp_folder}/checked")
    assert seen == ["2"]  # an open file for each outcome
    assert spark.conf.get(key) == before
