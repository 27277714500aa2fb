"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tidemark.functions.dates import (
    day_of, days_between, epoch_micros_ntz, epoch_micros_ltz, is_iso_datetime,
    month_label, parse_timestamp, utc_day,
)
from tidemark.functions.money import exact_sum, quotient_half_up, round_half_even, round_half_up
from tidemark.functions.text import (
    blank, digits_only, email_domain, email_key, is_address_shaped, is_upper_code,
)

__all__ = [
    "day_of", "days_between", "epoch_micros_ntz", "epoch_micros_ltz", "is_iso_datetime",
    "month_label", "parse_timestamp", "utc_day", "exact_sum", "quotient_half_up",
    "round_half_even", "round_half_up", "blank", "digits_only", "email_domain", "email_key",
    "is_address_shaped", "is_upper_code",
]
