"""Money and count parsing.

Player files carry amounts as text such as ``€12M``, ``€7.5M``, ``€450K`` or
``€750``. The parsers turn them into ``decimal(20,2)`` euros. The number and
its suffix become one scientific-notation literal (``7.5E6``) that is cast to
the decimal type in a single step, so the result is rounded half up exactly
once and an amount too large for the type becomes null under ANSI mode too.
Most texts are amounts once their euro sign is gone. Only the others are searched
for characters to leave out, which takes longer than all the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from rosterkit.functions.text import NON_ALNUM, column, remove_whitespace

AMOUNT_TYPE = DecimalType(20, 2)

# Characters kept before reading an amount: ASCII letters, digits, '.' and '-'.
AMOUNT_NOISE = "[^a-zA-Z0-9.\\-]"

# An optional minus, digits, an optional fraction and at most one upper-case
# M or K suffix.
AMOUNT_SHAPE = "^(-?[0-9]+(?:[.][0-9]+)?)([MK]?)$"

# The legacy reading keeps letters and digits only: digits and an optional
# upper-case M or K suffix.
LEGACY_AMOUNT_SHAPE = "^([0-9]+)([MK]?)$"

# Suffix multipliers, written as decimal exponents.
SUFFIX_EXPONENTS = {"M": "E6", "K": "E3"}


def _scaled(c: Column, noise: str, shape: str) -> Column:
    def amount(text: Column) -> Column:
        # The shape allows one letter at most, at the end.
        for letter, exp in SUFFIX_EXPONENTS.items():
            text = F.replace(text, F.lit(letter), F.lit(exp))
        return text.try_cast(AMOUNT_TYPE)

    plain, cleared = F.translate(c, "€", ""), F.regexp_replace(c, noise, "")
    # "$" would also match before a line feed at the end.
    return F.when(plain.rlike(shape.replace("$", r"\z")), amount(plain)).when(cleared.rlike(shape), amount(cleared))


def parse_amount(c: str | Column) -> Column:
    """Read an amount with decimals, sign, thousands separators and M/K suffix.

    ``€7.5M`` is 7500000.00, ``-€3K`` is -3000.00 and ``€1,200K`` is
    1200000.00. Lower-case suffixes, ``n/a``, ``€M`` and empty text are null.
    """
    return _scaled(column(c), AMOUNT_NOISE, AMOUNT_SHAPE)


def parse_legacy_amount(c: str | Column) -> Column:
    """Read an amount after deleting everything but ASCII letters and digits.

    This legacy reading drops points and signs, so ``€95.5M`` is 955000000
    and ``-€3K`` is 3000; it reproduces figures of reports made that way.
    """
    return _scaled(column(c), NON_ALNUM, LEGACY_AMOUNT_SHAPE)


def parse_whole_number(c: str | Column) -> Column:
    """Read ASCII digits, whitespace ignored, as an int; anything else is null."""
    text = remove_whitespace(c)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast(IntegerType()))
