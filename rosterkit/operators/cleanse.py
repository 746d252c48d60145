"""Cleansing operators for player tables.

Each operator rewrites whole columns with native expressions in one
projection, so Catalyst collapses a chain of them into a single pass with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterkit.functions.amounts import parse_amount, parse_legacy_amount, parse_whole_number
from rosterkit.functions.codes import strip_apostrophes
from rosterkit.functions import text as tx
from rosterkit.functions.text import column

# Columns of a raw player row, in file order.
PLAYER_COLUMNS = ("name", "age", "nationality", "score", "club", "value", "salary")
# The seven columns that identify a player: six player values and the continent.
PLAYER_KEYS = ("name", "age", "nationality", "score", "club", "value", "continent")
# Free-text columns that are lower-cased and compacted.
TEXT_COLUMNS = ("name", "nationality", "club")
# Money columns.
AMOUNT_COLUMNS = ("value", "salary")
# Whole-number columns.
COUNT_COLUMNS = ("age", "score")
# Columns a player row must have to be kept.
REQUIRED_COLUMNS = ("name", "nationality")


def _rewrite(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({c: fn(column(c)) for c in cols})


def strip_non_alnum(df: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Keep only ASCII letters and digits in ``cols``; empty text stays empty."""
    return _rewrite(df, cols, tx.strip_non_alnum)


def strip_chars(df: DataFrame, cols: Sequence[str] = ("continent",), chars: str = "'") -> DataFrame:
    """Delete every character of ``chars`` from ``cols``."""
    return _rewrite(df, cols, lambda c: tx.strip_chars(c, chars))


def lower_trim(df: DataFrame, cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim spaces at both ends of ``cols`` and lower-case them."""
    return _rewrite(df, cols, tx.lower_trim)


def remove_whitespace(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Delete all ASCII whitespace from ``cols``, by default every text column."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return _rewrite(df, cols, tx.remove_whitespace)


def normalize_amounts(df: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Replace money text in ``cols`` by ``decimal(20,2)`` euro amounts."""
    return _rewrite(df, cols, parse_amount)


def legacy_amounts(df: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Replace money text by amounts read the legacy way (letters and digits only)."""
    return _rewrite(df, cols, parse_legacy_amount)


def require_not_null(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every column of ``cols`` is non-null; empty text passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & column(c).isNotNull()
    return df.filter(cond)


def recode_values(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, Sequence[str]],
    output: str | None = None,
) -> DataFrame:
    """Map the values listed in ``mapping`` to their label; others pass through.

    ``mapping`` is ``{label: [value, ...]}``; matching is exact. The result goes
    to ``output`` (a new column) or replaces ``col``.
    """
    c = column(col)
    out = c
    for label, values in mapping.items():
        out = F.when(c.isin(*values), F.lit(label)).otherwise(out)
    return df.withColumn(output or col, out)


def clean_table(
    df: DataFrame,
    *,
    text: Sequence[str] = TEXT_COLUMNS,
    amounts: Sequence[str] = AMOUNT_COLUMNS,
    counts: Sequence[str] = COUNT_COLUMNS,
    required: Sequence[str] = REQUIRED_COLUMNS,
    continent: str | None = "continent",
    amount_reader: Callable[[Column], Column] = parse_amount,
) -> DataFrame:
    """Clean player rows in one pass.

    Rows missing a ``required`` value are dropped. Text columns are trimmed,
    lower-cased and stripped of all ASCII whitespace; the continent loses its
    apostrophes and whitespace; amounts are parsed by ``amount_reader``; counts
    become ints (``27.0`` and ``n/a`` are null). Any other text column loses
    its ASCII whitespace. A ``continent`` absent from ``df`` is skipped.
    """
    rules: dict[str, Column] = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            rules[f.name] = tx.remove_whitespace(column(f.name))
    for c in text:
        rules[c] = tx.remove_whitespace(tx.lower_trim(column(c)))
    if continent is not None and continent in df.columns:
        rules[continent] = tx.remove_whitespace(strip_apostrophes(column(continent)))
    for c in amounts:
        rules[c] = amount_reader(column(c))
    for c in counts:
        rules[c] = parse_whole_number(column(c))
    return require_not_null(df, required).withColumns(rules)


def comparable_players(df: DataFrame) -> DataFrame:
    """Player rows cleaned so that spellings of one player in different files agree.

    Like :func:`clean_table`, but every row is kept, and name, nationality and
    club lose their no-break spaces too.
    """
    return clean_table(strip_chars(df, TEXT_COLUMNS, tx.NO_BREAK_SPACE), required=())


def drop_repeats(df: DataFrame) -> DataFrame:
    """Each distinct row once; null equals null and text is compared exactly.

    The aggregation combines copies on the map side, so a row repeated
    millions of times sends one row per task through the shuffle.
    """
    return df.distinct()


def amount_parse_failures(
    df: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS, field: str = "field"
) -> DataFrame:
    """One row per row and amount column whose text is present but unreadable.

    ``field`` names the column; the row itself is returned raw. One scan, no
    shuffle: each row emits its failing column names and is exploded.
    """
    failing = F.array(
        *[F.when(column(c).isNotNull() & parse_amount(column(c)).isNull(), F.lit(c)) for c in cols]
    )
    return (
        df.select(*[column(c) for c in df.columns], F.explode(failing).alias(field))
        .filter(F.col(field).isNotNull())
    )
