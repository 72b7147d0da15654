"""Reads of numbers stored as text in the entity tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional sign.
INT_TEXT_PATTERN = r"^[+-]?\d+\z"
# A plain decimal number: digits with an optional fraction, no grouping commas or exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c) -> Column:
    """Text read as a 32-bit integer after trimming outer spaces; null when it is not one."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast("int"))


def decimal_text(c) -> Column:
    """Text read as a plain decimal number after trimming; null for '10,000', empty or other text."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))
