"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from cardspend.functions.amounts import cents, to_double
from cardspend.functions.calendar import (
    event_time, from_timestamps, iso_weekday, month_label, quarter_label, utc_date, utc_hyphen_time,
    weekday_name)
from cardspend.functions.budget import budget_band
from cardspend.functions.validity import invalid_reason, is_valid_record

__all__ = [
    "cents", "to_double", "event_time", "from_timestamps", "iso_weekday", "month_label", "quarter_label",
    "utc_date", "utc_hyphen_time", "weekday_name", "budget_band", "invalid_reason",
    "is_valid_record",
]
