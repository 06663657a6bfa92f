"""Small helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, keeping column order."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DecimalType):
            cols.append(F.col(field.name).cast("double").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def month_of(day: dt.date) -> str:
    return f"{day:%Y-%m}"




def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` away from ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)




def zero_if_null(col):
    return F.coalesce(col, F.lit(0).cast("decimal(28,2)"))
