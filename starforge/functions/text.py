"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character above U+00FF, which a Latin-1 encoder cannot represent.
NON_LATIN1_PATTERN = "[^\\x{0000}-\\x{00FF}]"


def full_name(first: Column, last: Column) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def has_non_latin1(value: Column) -> Column:
    """True when the text holds a character Latin-1 cannot encode (NULL stays NULL)."""
    return value.rlike(NON_LATIN1_PATTERN)
