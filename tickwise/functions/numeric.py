"""Strict number parsing and null-safe arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, surrounded by optional white space: optional sign,
# digits with an optional fraction (or a point followed by digits), then an
# optional exponent.  NaN, Infinity, hex and trailing letters do not match.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Characters a plain decimal number may contain, white space included.
DECIMAL_CHARS = r"^[\s0-9.eE+-]+$"


def parse_decimal(text: Column | str) -> Column:
    """Text to double; NULL unless the trimmed text is a plain decimal number (``DECIMAL_TEXT``).

    Spark's cast alone accepts ``NaN``, ``Infinity``, hex and a trailing
    ``d`` or ``f``; all of them need a letter other than ``e``.  So a cheap
    character-class gate followed by ``try_cast`` accepts exactly the
    decimal rule, with one simple match per value instead of a full parse.
    Most numbers need no match: what the cast accepts is plain if it starts
    and ends with a digit and isn't hex.
    A number too large for a double is NULL, not infinite.
    """
    c = F.col(text) if isinstance(text, str) else text
    x = c.try_cast("double")
    digits = (c >= "0") & (c < ":") & F.right(c, F.lit(1)).between("0", "9") & ~c.contains("x") & ~c.contains("X")
    return F.when((digits | c.rlike(DECIMAL_CHARS)) & (F.abs(x) < float("inf")), x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL (never inf or NaN)."""
    return F.when(den != 0, num / den)
