"""Register history, live log and summaries as SQL views.

After ``register_views`` the data can be queried with ``spark.sql``, with
parameters bound by name rather than pasted into the text, for example::

    spark.sql("SELECT * FROM monthly_summary WHERE name = :name", args={"name": holder})
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardspend.plans.inputs import Summaries

VIEW_NAMES = {
    "daily": "daily_summary", "day_of_week": "day_of_week_summary", "monthly": "monthly_summary",
    "monthly_all": "monthly_summary_all_users", "user_category": "user_category_summary",
    "category_all": "category_summary_all_users", "percentiles": "quarterly_category_percentile",
}


def register_views(history: DataFrame | None = None, summaries: Summaries | None = None,
                   log: DataFrame | None = None) -> list[str]:
    """Create or replace temporary views ``history``, ``transaction_log`` and one
    per summary; returns the names registered."""
    names = []
    if history is not None:
        history.createOrReplaceTempView("history")
        names.append("history")
    if log is not None:
        log.createOrReplaceTempView("transaction_log")
        names.append("transaction_log")
    if summaries is not None:
        for attr, view in VIEW_NAMES.items():
            getattr(summaries, attr).createOrReplaceTempView(view)
            names.append(view)
    return names
