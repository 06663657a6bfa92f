"""Closing a live day: its purchases move from the live log into the stored summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.operators import enrich as E
from cardspend.plans.batch import rewrite_months
from cardspend.sources import store
from cardspend.sources.history_store import read_history
from cardspend.streaming.ingest import read_archive
from cardspend.streaming.merging import MergingTable


def history_with_messages(spark: SparkSession, history: str, archive: DataFrame, cutoff: dt.date):
    """Reader of stored history and of archived messages dated before ``cutoff``, from a given day on.

    Once live days are closed, every refresh has to read history this way.
    """
    def since(day: dt.date) -> DataFrame:
        messages = archive.where((F.col("date") >= F.lit(day)) & (F.col("date") < F.lit(cutoff)))
        return read_history(spark, history, since=day, before=cutoff).unionByName(E.enrich(E.message_records(messages), "drop"))
    return since


def close_day(spark: SparkSession, day: dt.date, summaries: str, history: str, archive: str, log: MergingTable) -> None:
    """Fold the archived messages dated up to ``day`` into the summaries, then clear these days from the log.

    The summaries must cover history up to ``day``. They get the new cutoff, and
    the offsets read so far, in the same step as their new rows, so messages
    that arrive later for a closed day enter at the next closing, once. The
    log is cleared only after that; if the job breaks off before, closing the day
    again clears it. Closing a closed day changes nothing.
    """
    cutoff = day + dt.timedelta(days=1)
    state = store.read_state(spark, summaries)
    if state.cutoff != cutoff.isoformat():
        store.check_cutoff(spark, summaries, day)
        messages = read_archive(spark, archive)  # lists the files once: later ones belong to the next closing
        offsets = {str(r["partition"]): r["last"] for r in messages.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
        seen = F.lit(False)
        for partition, last in state.notes.get("offsets", {}).items():
            seen = seen | ((F.col("partition") == int(partition)) & (F.col("offset") <= last))
        fresh = messages.where((F.col("date") < F.lit(cutoff)) & ~(seen & (F.col("date") < F.lit(day))))
        months = {r[0] for r in fresh.select(F.trunc("date", "month")).distinct().collect()} | {day}
        # the archived day itself may have no messages, but history may have rows of it
        rewrite_months(spark, history_with_messages(spark, history, messages, cutoff), summaries, sorted(months), cutoff,
                       {"offsets": offsets})
    if store.read_state(spark, summaries).notes.get("log_cleared") != cutoff.isoformat():
        log.drop_before(cutoff)
        store.publish(spark, summaries, {}, notes={"log_cleared": cutoff.isoformat()})
