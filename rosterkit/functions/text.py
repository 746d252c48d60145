"""Text cleansing expressions.

All of them map null to null and run as JVM expressions inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, line feed, carriage
# return, form feed and vertical tab. The no-break space is not one of them.
ASCII_WHITESPACE = " \t\n\r\f\x0b"
NO_BREAK_SPACE = "\u00a0"

# Everything that is not an ASCII letter or digit.
NON_ALNUM = "[^a-zA-Z0-9]"


def column(c: str | Column) -> Column:
    """Return ``c`` as a Column; a name is quoted so spaces and dots are literal."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


def strip_non_alnum(c: str | Column) -> Column:
    """Delete every character but ASCII letters and digits; case is kept."""
    return F.regexp_replace(column(c), NON_ALNUM, "")


def strip_chars(c: str | Column, chars: str) -> Column:
    """Delete each character of ``chars`` wherever it stands."""
    return F.translate(column(c), chars, "")


def lower_trim(c: str | Column) -> Column:
    """Trim U+0020 spaces at both ends, then lower-case by Unicode rules."""
    return F.lower(F.trim(column(c)))


def remove_whitespace(c: str | Column) -> Column:
    """Delete all ASCII whitespace, inner whitespace included.

    ``translate`` deletes characters that have no replacement, by table
    lookup, which is cheaper than a regular expression.
    """
    return F.translate(column(c), ASCII_WHITESPACE, "")


def blank_to_null(c: str | Column) -> Column:
    """Turn the empty string into null, as a CSV round trip does."""
    c = column(c)
    return F.when(c != "", c)
