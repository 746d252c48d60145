"""Column expressions used by the table operators."""

from rosterkit.functions.amounts import (
    parse_amount,
    parse_legacy_amount,
    parse_whole_number,
)
from rosterkit.functions.codes import combine_americas, strip_apostrophes
from rosterkit.functions.text import (
    blank_to_null,
    column,
    lower_trim,
    remove_whitespace,
    strip_chars,
    strip_non_alnum,
)

__all__ = [
    "blank_to_null",
    "column",
    "combine_americas",
    "lower_trim",
    "parse_amount",
    "parse_legacy_amount",
    "parse_whole_number",
    "remove_whitespace",
    "strip_apostrophes",
    "strip_chars",
    "strip_non_alnum",
]
