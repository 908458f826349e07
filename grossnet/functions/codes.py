"""Parsing of customer codes stored as text.

Two rate tables store the customer code as text; some values carry stray white
space and some are placeholders such as ``N/A``.  A code is usable when, once
trimmed, it is an optional minus sign and digits that fit the target integer
type; anything else matches no customer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from codes: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"
DIGITS = "0123456789"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_space(text) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_c(text), F.lit(WHITE_SPACE))


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optional minus sign followed by one or more digits.

    Deleting the digits must leave nothing, or a lone minus sign at the front.
    """
    rest = F.translate(text, DIGITS, "")
    signed = (rest == F.lit("-")) & text.startswith("-") & (F.length(text) > 1)
    return (F.length(text) > 0) & ((rest == F.lit("")) | signed)


def parse_int_code(text, to_type: str = "int") -> Column:
    """Trimmed text read as an integer of ``to_type``; null when it is not one
    (not an optional minus sign and digits, or outside the type's range)."""
    trimmed = trim_space(text)
    return F.when(is_integer_text(trimmed), trimmed.try_cast(to_type))
