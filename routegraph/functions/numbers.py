"""Parsing numbers that arrive as text.

Stop files carry every field as text, and many numeric cells do not parse
(``NA``, ``1.5 km``, ``28,61``).  A cell counts as a number only when,
trimmed of white space, it is a plain decimal: optional sign, digits with an
optional fraction (or a fraction alone) and an optional exponent.  Anything
else, including ``NaN`` and ``Infinity``, becomes null instead of raising,
so that validation can happen later on nulls alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routegraph.functions.names import WHITESPACE_CHARS

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SHORT_DECIMAL = r"\A[+-]?[0-9]{1,15}(\.[0-9]{0,15})?\z"
_MAX_DOUBLE = 1.7976931348623157e308


def trim_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def parse_decimal(text: Column | str) -> Column:
    """Plain decimal text to double; anything else (or an overflow) to null."""
    col = F.col(text) if isinstance(text, str) else text
    trimmed = trim_space(col)
    value = trimmed.try_cast("double")
    spaced = F.when(trimmed.rlike(PLAIN_DECIMAL) & (F.abs(value) <= F.lit(_MAX_DOUBLE)), value)
    # Most cells are short plain decimals, which can neither overflow nor need the slow trimming.
    return F.when(col.rlike(SHORT_DECIMAL), col.try_cast("double")).otherwise(spaced)
