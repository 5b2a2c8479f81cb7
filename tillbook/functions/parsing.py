"""Strict parsing of numbers and timestamps from string columns.

A cast alone is too permissive (`12e2`, `+12`, a date without a time), so each value is first validated against
a regex. Leading and trailing spaces are trimmed; malformed values become null and never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import AMOUNT_TYPE

_IDENTIFIER_PATTERN = "[0-9]{1,18}"
_AMOUNT_PATTERN = r"-?[0-9]{1,15}(\.[0-9]{1,4})?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)


def parse_identifier(text: Column) -> Column:
    """Parse up to 18 ASCII digits as a long, allowing leading zeros."""
    return _parse(text, _IDENTIFIER_PATTERN, "long")


def parse_amount(text: Column) -> Column:
    """Parse a decimal with an optional minus sign, up to 15 integer digits and up to 4 decimal places."""
    return _parse(text, _AMOUNT_PATTERN, AMOUNT_TYPE)


def parse_moment(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp with up to 6 optional fractional-second digits."""
    return _parse(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))
