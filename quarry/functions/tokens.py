"""Tokenising text columns into arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for the two token rules in use.
# Maximal runs of characters other than ASCII white space (space, \t, \n, \x0B, \f, \r).
ASCII_WHITESPACE_TOKEN = r"[^ \t\n\x0B\f\r]+"
# Maximal runs of characters other than a blank or a tab.
BLANK_TAB_TOKEN = r"[^ \t]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: str | Column, pattern: str = ASCII_WHITESPACE_TOKEN) -> Column:
    """Tokens in line order, repeats and case kept; an empty or blank line gives []."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(pattern), 0), F.array().cast("array<string>"))


def token_set(c: str | Column, pattern: str = ASCII_WHITESPACE_TOKEN) -> Column:
    """Distinct tokens in ascending code-point order: the basket as a set."""
    return F.sort_array(F.array_distinct(tokens(c, pattern)))
