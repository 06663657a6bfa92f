"""Dollar amounts as exact cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardspend.schema import CENTS


def cents(amount: Column | str) -> Column:
    """Round a raw double amount to cents, half away from zero.

    The cast works on the shortest decimal text of the double, so 2.675
    becomes 2.68 and 1.005 becomes 1.01, as the original batch job rounded
    with ``%.2f``. NaN, infinities and amounts too large for cents give null.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.try_cast(CENTS)


def fits_cents(amount: Column) -> Column:
    """Whether ``cents`` of a double is not null; null for null. NaN compares as larger than any number."""
    return F.abs(amount) < 1e16


def to_double(value: Column | str) -> Column:
    """Cast an exact cent sum to double at the end of a computation."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("double")
