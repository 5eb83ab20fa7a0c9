"""Column expressions shared by the operators (all evaluated in the JVM)."""

from .clock import (epoch_ms_to_ts, floor_ts, index_to_ts, minute_index, utc_date, utc_day,
                    utc_day_compact)
from .endpoints import template_endpoint
from .jsonnum import integer_or_digits, lenient_integer

__all__ = [
    "epoch_ms_to_ts", "floor_ts", "index_to_ts", "minute_index", "utc_date", "utc_day",
    "utc_day_compact", "template_endpoint", "integer_or_digits", "lenient_integer",
]
