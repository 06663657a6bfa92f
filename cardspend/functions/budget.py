"""Budget bands of month-to-date spend."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names from lowest to highest spend.
BANDS = ("well_under", "on_track", "near_limit", "over_budget")
# Band edges as fractions of the budget: half and 85%.
DEFAULT_CUTS = (0.5, 0.85)


def budget_band(spend: Column | str, budget: float | Column = 2000,
                cuts: tuple[float, float] = DEFAULT_CUTS) -> Column:
    """Band spend against a budget with strict upper bounds.

    Below half the budget is ``well_under``, below 85% ``on_track``, below
    the budget ``near_limit``, otherwise ``over_budget``; exactly the budget
    is over. ``budget`` may be a number or a per-row column.
    """
    s = F.col(spend) if isinstance(spend, str) else spend
    b = budget if isinstance(budget, Column) else F.lit(float(budget))
    low, mid = cuts
    return (F.when(s < b * low, F.lit(BANDS[0]))
            .when(s < b * mid, F.lit(BANDS[1]))
            .when(s < b, F.lit(BANDS[2]))
            .otherwise(F.lit(BANDS[3])))
