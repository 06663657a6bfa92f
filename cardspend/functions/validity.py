"""The validity rule of a transaction record.

A record is valid when its date is a real calendar date written
``yyyy-MM-dd``, its time is ``HH-mm-ss`` between 00-00-00 and 23-59-59, its
weekday is 1-7 (kept as given, even when it disagrees with the date), and
name, category and a cent-representable amount are present. Zero and
negative amounts are valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardspend.functions.amounts import fits_cents

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3])-[0-5][0-9]-[0-5][0-9]$"


def parsed_date(date: Column) -> Column:
    """DateType value of a ``yyyy-MM-dd`` string, null unless it is a real date."""
    return F.when(date.rlike(DATE_PATTERN), date.try_cast("date"))


def _rules(c: dict[str, Column]) -> list[tuple[Column, str]]:
    return [
        (c["date"].isNull(), "missing date"),
        (parsed_date(c["date"]).isNull(), "bad date"),
        (c["time"].isNull(), "missing time"),
        (~c["time"].rlike(TIME_PATTERN), "bad time"),
        (c["day_of_week"].isNull(), "missing day_of_week"),
        (~c["day_of_week"].between(1, 7), "day_of_week outside 1-7"),
        (c["name"].isNull(), "missing name"),
        (c["trans_type"].isNull(), "missing trans_type"),
        (c["amount"].isNull(), "missing amount"),
        (~fits_cents(c["amount"]), "amount not representable in cents"),
    ]


def _fields(prefix: str | None) -> dict[str, Column]:
    names = ["date", "day_of_week", "time", "name", "trans_type", "amount"]
    return {n: F.col(f"{prefix}.{n}" if prefix else n) for n in names}


def invalid_reason(prefix: str | None = None) -> Column:
    """First failed check as short text, or null for a valid record."""
    expr = None
    for failed, reason in _rules(_fields(prefix)):
        expr = (F.when(failed, F.lit(reason)) if expr is None
                else expr.when(failed, F.lit(reason)))
    return expr


def is_valid_record(prefix: str | None = None) -> Column:
    """True when the record passes the validity rule, never null."""
    return invalid_reason(prefix).isNull()
