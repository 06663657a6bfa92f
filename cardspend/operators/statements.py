"""Monthly statements that late records have made wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.operators.common import add_months, zero_if_null
from cardspend.operators.enrich import typed
from cardspend.sources.history import archive_folder_date


def statement_corrections(records: DataFrame, as_of: dt.date) -> DataFrame:
    """Holders' months whose total has changed since the statement, with both totals and the number of late records.

    ``records`` are tagged records of the history table and of archived lines. A
    month's statement is issued as the next month begins, from what has arrived
    by then; an archived line arrives in the hour that its folder names. Only
    months that ended before ``as_of`` have a statement. A line in a folder of another
    form counts as late.
    """
    issued = F.add_months(F.trunc("date", "month"), 1)
    late = (F.col("source") == "txn_lines") & F.coalesce(archive_folder_date("ref") >= issued, F.lit(True))
    rows = typed(records.where(F.col("reason").isNull()), "ref").where(F.col("date") < F.lit(add_months(as_of, 0)))
    totals = rows.groupBy("name", "month").agg(
        zero_if_null(F.sum(F.when(~late, F.col("amount")))).cast("decimal(28,2)").alias("issued_total"),
        F.sum("amount").cast("decimal(28,2)").alias("corrected_total"),
        F.count_if(late).alias("late_records"))
    return totals.where(F.col("issued_total") != F.col("corrected_total"))
