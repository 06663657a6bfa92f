"""Records that were delivered or imported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.functions.amounts import cents
from cardspend.schema import WIRE_FIELDS


def overstated_spend(records: DataFrame) -> DataFrame:
    """Monthly total, copies and the spend these add, of each holder and month with a copied record.

    ``records`` are tagged records of any sources. Copies agree in all six fields
    as sent; the first of each set of equal records isn't counted as a copy.
    """
    sets = records.where(F.col("reason").isNull()).groupBy(*WIRE_FIELDS).agg(F.count("*").alias("n"))
    amount, copies = cents("amount"), F.col("n") - 1
    return sets.groupBy("name", F.substring("date", 1, 7).alias("month")).agg(
        F.sum(amount * F.col("n")).cast("decimal(28,2)").alias("total_transaction"), F.sum(copies).alias("copies"),
        F.sum(amount * copies).cast("decimal(28,2)").alias("overstated")).where(F.col("copies") > 0)
