"""Continent codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.functions.text import column, strip_chars

# Codes that the reports count as one continent, and the name they get.
AMERICAS = ("SA", "NA")
AMERICA = "America"


def strip_apostrophes(c: str | Column) -> Column:
    """Delete the stray apostrophes of the lookup's codes: ``EU'`` is ``EU``."""
    return strip_chars(c, "'")


def combine_americas(c: str | Column) -> Column:
    """Map the codes SA and NA, case-sensitively, to America; keep the rest."""
    c = column(c)
    return F.when(c.isin(*AMERICAS), F.lit(AMERICA)).otherwise(c)
