"""Column -> Column functions: parsing, calendar keys, naming and measures.

All are built from Spark's native expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from waterbalance.functions.calendar import (
    calendar_month, calendar_year, epoch_seconds, half_month_days,
    half_month_key, half_month_start, month_abbr,
)
from waterbalance.functions.measures import (
    absolute_gap, deficit, round_half_away, shortest_decimal_text, to_inches,
    trend_label,
)
from waterbalance.functions.naming import (
    country_from_name, file_name, period_start_label, prefix_batch, snapshot_date,
)
from waterbalance.functions.parsing import (
    is_bad_date, is_bad_decimal, parse_decimal, parse_iso_date,
)

__all__ = [
    "absolute_gap", "calendar_month", "calendar_year", "country_from_name",
    "deficit", "epoch_seconds", "file_name", "half_month_days",
    "half_month_key", "half_month_start", "is_bad_date", "is_bad_decimal", "month_abbr",
    "parse_decimal", "parse_iso_date", "period_start_label", "prefix_batch",
    "round_half_away", "shortest_decimal_text", "snapshot_date", "to_inches",
    "trend_label",
]
