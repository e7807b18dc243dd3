"""Null-on-error parsing of the text fields of station files.

Station files are hand-edited in places: rain may read ``T`` (trace),
``2,5`` (decimal comma) or carry leading blanks, and dates may be compact
(``20010704``) or impossible (``2001-02-30``).  A malformed value becomes
null; the job never fails on it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterbalance.functions._util import as_column

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction.  No exponent, no thousands separator, no decimal comma.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_decimal(text) -> Column:
    """Text as a double, surrounding blanks ignored; null unless a plain decimal."""
    trimmed = F.trim(as_column(text))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_iso_date(text) -> Column:
    """Text as a date, surrounding blanks ignored; null unless a real YYYY-MM-DD day."""
    trimmed = F.trim(as_column(text))
    return F.when(trimmed.rlike(ISO_DATE_PATTERN), trimmed.try_cast("date"))


def is_bad_decimal(text) -> Column:
    """True for present text that is not a decimal number; a null is not bad."""
    column = as_column(text)
    return column.isNotNull() & parse_decimal(column).isNull()


def is_bad_date(text) -> Column:
    """True for present text that is not a real YYYY-MM-DD day; a null is not bad."""
    column = as_column(text)
    return column.isNotNull() & parse_iso_date(column).isNull()
