"""Text expressions for contact fields and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c) -> Column:
    """NULL or exactly the empty string; white space is not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def digits_only(c) -> Column:
    """Keep the Unicode decimal digits of ``c`` in order; NULL stays NULL.

    Letters are dropped, not mapped to keypad digits, and a value with no
    digits becomes ``''``.
    """
    return F.regexp_replace(_col(c), r"\P{Nd}", "")


def trim_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def email_key(c) -> Column:
    """Comparison key of an email: trimmed and lower-cased; NULL stays NULL."""
    return F.lower(trim_unicode(c))


def email_domain(c) -> Column:
    """Text after the last ``@``, trimmed and lower-cased; NULL without ``@``
    or with nothing after it."""
    c = _col(c)
    domain = F.lower(trim_unicode(F.substring_index(c, "@", -1)))
    return F.when(c.contains("@") & (domain != F.lit("")), domain)


# One '@', something before it, a '.' inside the part after it, no white space.
ADDRESS_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def is_address_shaped(c) -> Column:
    """True when ``c`` looks like an email address."""
    return _col(c).rlike(ADDRESS_SHAPE)


def is_upper_code(c) -> Column:
    """Exactly three upper-case ASCII letters, as an ISO currency code."""
    return _col(c).rlike(r"^[A-Z]{3}\z")
