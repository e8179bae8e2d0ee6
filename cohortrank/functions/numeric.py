"""String-to-number coercion that never fails a job.

Landed filings keep every field as text.  A value is a number only when the text,
with no surrounding blanks, is an optional sign, digits with an optional '.' and
fraction (or '.' and digits), and an optional exponent.  Everything else, such as
'1,5', '1d', 'NaN', 'Infinity', '0x1F', '-' or ' 12.5', becomes null.  A plain cast
would accept some of these ('1d', padded text, 'NaN') and, with ANSI mode, throw on
others, so the pattern guards a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional '.' and fraction or '.' and digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: str | Column) -> Column:
    """``c`` as a double when it is well-formed decimal text, else null.

    Works on string and numeric columns alike: numbers are compared through their
    text form, so NaN and infinities become null there too.  So
    does text beyond the range of a double.
    """
    text = _col(c).cast("string")
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), plus_zero(value))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def plus_zero(c: Column) -> Column:
    """Adds 0.0, which turns -0.0 into 0.0 and leaves every other value unchanged."""
    return c + F.lit(0.0)
