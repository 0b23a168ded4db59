"""Reading numbers out of text columns.

Raw extracts hold numbers as text with sentinels (``NA``), blanks and junk
(``1O``, ``12.5.1``). A value counts as a number only when, after surrounding
white space, it is a plain decimal: optional sign, digits with an optional
fraction, optional exponent. Anything else becomes null instead of failing the
job. The pattern guard keeps forms that the JVM parser would also accept
(``1d``, ``NaN``, ``Infinity``, hex) out of the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, allowing white space around it.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A whole number with optional sign, allowing white space around it.
WHOLE_TEXT = r"^\s*[+-]?\d+\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Text to double; null for null, sentinels and text that is not a decimal number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_whole(c) -> Column:
    """Text to int; null unless a whole number within 32 bits."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_TEXT), c.try_cast("int"))
