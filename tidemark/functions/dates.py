"""Date and time expressions.

Raw dates arrive as text.  Only ISO text is read as a date:
``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` with an optional fraction, a ``T``
separator allowed and a trailing ``Z`` ignored.  Anything else - slashed
dates, words, ``''``, impossible days such as ``2023-02-30`` - becomes NULL.
Each value is parsed on its own, so the result never depends on row order.

Parsed values are zone-less timestamps (``timestamp_ntz``).  Arithmetic that
mixes them with zone-aware ingestion times is done on epoch microseconds,
reading the zone-less value as UTC, so no result depends on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?)?\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_datetime(text) -> Column:
    """True when ``text`` has the accepted ISO shape (the day may still be impossible)."""
    return _col(text).rlike(ISO_DATETIME)


def parse_timestamp(text) -> Column:
    """Parse ISO date text to ``timestamp_ntz``; anything else gives NULL."""
    text = _col(text)
    cleaned = F.regexp_replace(text, "Z$", "")
    return F.when(is_iso_datetime(text), cleaned.try_cast("timestamp_ntz"))


def month_label(ts) -> Column:
    """``YYYY-MM`` of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_of(ts) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def days_between(start, end) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (zone-less), truncated toward zero."""
    return F.date_part(F.lit("DAY"), _col(end) - _col(start)).cast("long")


def epoch_micros_ntz(ts) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC."""
    ts = _col(ts)
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)
    return F.unix_date(F.to_date(ts)).cast("long") * F.lit(MICROS_PER_DAY) + (seconds * 1_000_000).cast("long")


def epoch_micros_ltz(ts) -> Column:
    """Microseconds since the epoch of a zone-aware timestamp."""
    return F.unix_micros(_col(ts))


def utc_day(ts) -> Column:
    """UTC calendar date of a zone-aware timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_parse_sql(column: str) -> str:
    """The same parsing rule in DuckDB SQL, for reference queries."""
    return (f"(CASE WHEN regexp_full_match({column}, '{ISO_DATETIME[1:-2]}') "
            f"THEN TRY_CAST(regexp_replace({column}, 'Z$', '') AS TIMESTAMP) END)")
